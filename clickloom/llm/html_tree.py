"""Parse HTML into an element tree, inferring omitted optional tags the way a browser does."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

# As in a browser, elements nested beyond this depth are flattened into siblings. No text is lost.
MAX_DEPTH = 120

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form"
        " header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
)
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)

_TABLE_CONTAINERS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"caption", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"caption", "object"}
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_RULES = {
    "li": ({"li"}, _SCOPE | LISTS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE)),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"optgroup"}, _SCOPE),
    "a": ({"a"}, _SCOPE | BLOCKS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")


@dataclass(slots=True)
class Element:
    """An HTML element. It is laid out only if `displayed`, and its own text is rendered only if also `visible`."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    display: str = ""
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, str | None]:
    """Parse possibly malformed HTML and return its body (visible text only) and its title, if any."""
    builder = _TreeBuilder()
    for token_type, value, raw_attributes in _tokenize(html):
        if token_type == "text":
            builder.add_text(value)
        elif token_type == "start":
            builder.start(value, raw_attributes)
        else:
            builder.end(value)
    return builder.body, builder.title


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", _decode_entities(html[position : markup.start()]), ""
        position = markup.end()
        tag = (markup[2] or "").lower()
        if tag:
            yield "end" if markup[1] else "start", tag, markup[3]
        if tag in _RAW_TEXT and not markup[1]:
            raw = html[position : _RAW_TEXT_END[tag].search(html, position).start()]
            yield "text", (
                _decode_entities(raw) if tag in ("textarea", "title") else raw
            ), ""
            position += len(raw)
    yield "text", _decode_entities(html[position:]), ""


def _decode_entities(text: str) -> str:
    # Truncate numeric entities: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return (
        unescape(
            _LONG_NUMERIC_ENTITY.sub(
                lambda match: "&#0" + match[1].lstrip("0")[:8], text
            )
        )
        if "&" in text
        else text
    )


def _new_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    """Create an element from `raw_attributes`, deriving its visibility from them and from its parent."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    declarations = (
        part.partition(":")
        for part in attributes.get("style", "").lower().split(";")
        if part
    )
    style = {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }
    display = style.get("display", "none" if "hidden" in attributes else "")
    collapsed = (tag == "dialog" and "open" not in attributes) or (
        _is_closed_details(parent) and tag != "summary"
    )
    displayed = (
        parent.displayed
        and display != "none"
        and not collapsed
        and tag not in _HIDDEN_TAGS
    )
    visibility = style.get("visibility")
    visible = visibility == "visible" or (
        parent.visible and visibility not in ("hidden", "collapse")
    )
    return Element(tag, attributes, displayed, visible, display)


def _is_closed_details(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


class _TreeBuilder:
    """Builds the tree with a stack of open elements, indexed by tag to avoid scanning the stack."""

    def __init__(self) -> None:
        self.body, self.title = Element("body"), None
        self._open = [self.body]
        self._places: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag == "title" and self.title is None and "svg" not in self._places:
            self.title = text
        if (
            text
            and parent.displayed
            and parent.visible
            and not _is_closed_details(parent)
        ):
            self._holder().children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in ("html", "head", "body", "colgroup") or (
            tag in _TABLE_PARTS and not self._enter_table_part(tag)
        ):
            return
        if tag in _IMPLIED_END_RULES:
            self._close(*_IMPLIED_END_RULES[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag == "table":
            self._close({"table"}, CELLS | {"caption", "template"})
        self._push(tag, raw_attributes)
        in_foreign_content = "svg" in self._places or "math" in self._places
        if tag in _VOID or (in_foreign_content and raw_attributes.endswith("/")):
            self._truncate(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "template":
            self._close({tag}, ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag not in BLOCKS:
            self._end_inline(tag)
        elif (
            not self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
            and tag == "p"
        ):
            self._holder().children.append(Element("p"))

    def _end_inline(self, tag: str) -> None:
        """Handle an inline end tag. Only a hidden inline element may close blocks opened inside it."""
        if (index := self._innermost({tag})) > 0:
            element = self._open[index]
            self._close(
                {tag},
                _SCOPE | BLOCKS if element.displayed and element.visible else _SCOPE,
            )

    def _enter_table_part(self, tag: str) -> bool:
        """Close elements that cannot contain this table tag and open its implied parents.

        Returns False outside a table, where the tag is ignored.
        """
        table_index = self._innermost(_TABLE_SCOPE)
        parents, implied = (
            ({"tr"}, "tr")
            if tag in CELLS
            else (ROW_GROUPS, "tbody") if tag == "tr" else ((), None)
        )
        if table_index and implied and self._innermost(parents) < table_index:
            self.start(implied)
        if table_index:
            self._truncate(max(table_index, self._innermost(parents)) + 1)
        return table_index > 0

    def _holder(self) -> Element:
        return self._open[min(len(self._open) - 1, MAX_DEPTH)]

    def _push(self, tag: str, raw_attributes: str) -> None:
        element = _new_element(tag, raw_attributes, self._open[-1])
        if element.displayed:
            self._holder().children.append(element)
        self._places[tag].append(len(self._open))
        self._open.append(element)

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the stack index of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [self._places[tag][-1] for tag in tags if tag in self._places], default=0
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        index = self._innermost(tags)
        is_in_scope = index > 0 and (
            index == len(self._open) - 1 or index >= self._innermost(boundary_tags)
        )
        if is_in_scope:
            self._truncate(index)
        return is_in_scope

    def _truncate(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._places[tag].pop()
            if not self._places[tag]:
                del self._places[tag]
