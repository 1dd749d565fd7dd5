"""Encode text as token ids with a `tokenizers` file, tokenizing each distinct word only once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickloom.llm.arrays import ArrowColumn, sizes_to_offsets, pack, unpack

ID_TYPE = np.dtype("<u4")
# Limits on the number and length of words whose ids each worker caches. A full cache takes about 100 MB.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_BYTES = 32


class WordTokenizer:
    """A caching tokenizer that returns the same ids as encoding each full text, without adding special tokens.

    A byte-level tokenizer never merges across matches of its pre-tokenizer regex, so texts are split at
    guaranteed match boundaries and the pieces are looked up. Any other kind of tokenizer receives full texts.
    Special token strings are encoded as plain text, so documents cannot inject special tokens.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._memo: dict[bytes, bytes] = {}

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Invalid UTF-8 is decoded as U+FFFD."""
        data, text_offsets = unpack(texts)
        is_boundary = (
            _match_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack(data, boundaries).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = unpack(
            pa.array(encoded_words, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded_words = list(map(self._memo.get, words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        texts = [words[i].decode(errors="replace") for i in cache_misses]
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        packed = pack(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
            sizes_to_offsets(np.fromiter(map(len, id_lists), int)),
        )
        for i, ids in zip(
            cache_misses, packed.to_numpy(zero_copy_only=False).tolist(), strict=True
        ):
            encoded_words[i] = ids
            if (
                len(self._memo) < MAX_CACHED_WORDS
                and len(words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self._memo[words[i]] = ids
        return encoded_words


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_unprefixed_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and not pre_tokenizer.get("add_prefix_space")
    only_special_tokens = all(
        token["special"] for token in config.get("added_tokens", [])
    )
    return (
        is_unprefixed_byte_level
        and pre_tokenizer.get("use_regex", True)
        and only_special_tokens
        and not config.get("normalizer")
    )


def _match_ends(data: np.ndarray) -> np.ndarray:
    """Flag where a space or newline follows a visible character, or an ASCII non-letter follows an ASCII letter."""
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Match the final byte of printable ASCII and of U+00C0 to U+07FF; neither range contains whitespace.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF) & (data[1:] >= 0x80)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_match_end = np.zeros(len(data) + 1, bool)
    is_match_end[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    return is_match_end
