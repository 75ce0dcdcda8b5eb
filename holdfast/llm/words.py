"""Vectorised word tokenisation for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.arrays import to_binary_array, get_string_buffers, lengths_to_offsets

# Word separator bytes. Non-ASCII bytes are never separators.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = NOT_ALPHANUMERIC + string.digits.encode()

_LOWER_CASE = bytes(range(256)).lower()


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )


def split_words(
    texts: pa.Array,
    separators: bytes,
    lower: bool = True,
    cuts: np.ndarray | None = None,
) -> Words:
    """Split texts into words on the separator bytes. ``lower`` lower-cases A-Z only.

    ``cuts`` gives additional word boundaries as byte offsets into the concatenated texts.
    """
    data, text_offsets = get_string_buffers(texts)
    data = data.tobytes()
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets if cuts is None else np.append(text_offsets, cuts)] = (
        False
    )
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(
        data.translate(_LOWER_CASE if lower else None, separators), np.uint8
    )
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def decode_utf8(strings: pa.Array) -> list[str]:
    """Decode an Arrow binary array as UTF-8, substituting the replacement character for invalid bytes."""
    return [value.decode(errors="replace") for value in strings.to_numpy(False)]
