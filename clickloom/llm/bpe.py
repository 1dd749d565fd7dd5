"""Byte-level BPE with tiktoken and a local rank file: encode text to token ids and decode ids to raw bytes."""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from clickloom.llm.tasks import add_columns, utf8
from clickloom.llm.vocabularies import make_worker_loader

# GPT-2 pre-tokenization pattern. Each match is encoded independently.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 2**15

# No PATTERN match contains whitespace after non-whitespace, or punctuation after a letter or digit, and no
# match ending at such a boundary uses lookahead. Splitting the text there leaves its matches unchanged.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})")
_MATCH = regex.compile(PATTERN)


def split_at_safe_boundaries(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Yield chunks of text, splitting at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """BPE encoder and decoder built from a rank file with one base64 token and its id per line."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS) -> None:
        entries = filter(None, map(bytes.split, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to token ids, treating special tokens as ordinary text."""
        return np.concatenate(
            [
                self._encode(chunk)
                for chunk in split_at_safe_boundaries(text, self._chunk_chars)
            ]
        ).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, which may not be valid UTF-8. Unknown ids raise KeyError."""
        return self._encoding(PATTERN).decode_bytes(ids.tolist())

    def _encode(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding(PATTERN).encode_to_numpy(chunk, disallowed_special=())
        # A long chunk with no safe boundary can overflow tiktoken's regex stack, so pre-tokenize it here.
        no_split = self._encoding(r"(?s).+")
        return np.concatenate(
            [
                no_split.encode_to_numpy(match, disallowed_special=())
                for match in _MATCH.findall(chunk)
            ]
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]


def encode_texts(
    docs_df: DataFrame, rank_path: str, with_decoded: bool = False
) -> DataFrame:
    """Replace `text` with the token `ids` of the full text, optionally adding their `decoded` bytes.

    Decoding in the same pass allows a round-trip check without sending the ids to Python a second time.
    Output columns overwrite existing ones of the same name. Other columns and all rows, including duplicates,
    are preserved. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = make_worker_loader(docs_df.sparkSession, rank_path, Codec)

    def encode_batch(texts: pa.Array) -> list[list]:
        codec = get_codec()
        ids = [
            codec.encode(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        return [ids, list(map(codec.decode, ids))] if with_decoded else [ids]

    schema = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return add_columns(docs_df, utf8(), schema, encode_batch, drop=["text"])


def decode_ids(df: DataFrame, rank_path: str) -> DataFrame:
    """Replace `ids` with their `decoded` bytes. A null array decodes to empty bytes, and null ids are skipped.

    The output stays binary because a truncated token sequence may end in the middle of a character.
    """
    get_codec = make_worker_loader(df.sparkSession, rank_path, Codec)

    def decode_batch(id_lists: pa.Array) -> list[list[bytes]]:
        return [
            [get_codec().decode(ids.values.drop_null().to_numpy()) for ids in id_lists]
        ]

    ids = coalesce("ids", array()).cast("array<int>")
    return add_columns(df, ids, "decoded binary", decode_batch, drop=["ids"])
