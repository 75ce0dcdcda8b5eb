"""Text encoding with the ``tokenizers`` library, caching the token ids of each distinct word where possible."""

import itertools
import os
import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from holdfast.llm.arrays import get_string_buffers, lengths_to_offsets, concat_ranges
from holdfast.llm.words import WHITE_SPACE, Words, decode_utf8, split_words

REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 64
_WORD_END = "\n"
_PUNCTUATION = '.,;:!?"()-/%&*$#@='
# Latin, Greek and Cyrillic.
_PLAIN_CODE_POINTS = 0x500
# UTF-8 lead bytes of the combining diacritical marks.
_ACCENT_LEAD_BYTES = b"\xcc\xcd"


def _encode_each(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    id_arrays = [np.array(encoding.ids, np.uint32) for (encoding,) in encodings]
    return np.concatenate([np.zeros(0, np.uint32), *id_arrays]), lengths_to_offsets(
        [len(ids) for ids in id_arrays]
    )


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        return _encode_each(self._tokenizer, decode_utf8(texts))


def _character_mask(characters: str, data: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(chr(code) in characters for code in range(256))), bool
    )


class _AlphabeticWordEncoder:
    """Fast path for alphabetic words, which are the majority once punctuation is split off.

    Normalization and pre-tokenization cost twice as much as the BPE merges. For alphabetic words they reduce to a
    per-character mapping, so the mapping is precomputed and words are passed directly to the model. The fast path is
    enabled only if the model has an end-of-word suffix and a probe of every letter and punctuation mark produces the
    same ids as the full tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._pattern = None
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            not suffix
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return

        def pre_tokenize(text: str) -> list[str]:
            normalized = tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        letters = "".join(
            c
            for c in map(chr, range(_PLAIN_CODE_POINTS))
            if c.isalpha() and len(pre_tokenize(f"a{c}a")) == 1
        )
        self._spellings = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in letters
        } | {ord(" "): " "}
        self._last_ids = np.array(
            [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        )
        self._special = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        probe = [letters, *letters, *(f"Ab{mark}cd" for mark in _PUNCTUATION)]
        split_probe = [
            letters.encode().lower().decode(),
            *letters,
            *(f"ab {mark} cd" for mark in _PUNCTUATION),
        ]
        ids_match = np.array_equal(
            self.encode(split_probe)[0], _encode_each(tokenizer, probe)[0]
        )
        if ids_match and not any(token.decode().isalpha() for token in self._special):
            self._pattern = re.compile(f"[{letters}]+")

    def split(self, texts: pa.Array) -> Words:
        """Split texts into words, lowercasing and splitting off punctuation to reduce the number of distinct words.

        Both steps could corrupt a special token, so they are skipped if one is present.
        """
        data = get_string_buffers(texts)[0].tobytes().lower()
        if self._pattern is None or any(token in data for token in self._special):
            return split_words(texts, WHITE_SPACE, lower=False)
        punct_indices = np.flatnonzero(_character_mask(_PUNCTUATION, data))
        follows_letter = _character_mask(
            string.ascii_lowercase,
            np.frombuffer(data, np.uint8)[punct_indices - 1].tobytes(),
        )
        # A combining mark may compose with a lowercase letter but not with its uppercase form.
        has_combining_marks = any(lead in data for lead in _ACCENT_LEAD_BYTES)
        return split_words(
            texts,
            WHITE_SPACE,
            lower=not has_combining_marks,
            cuts=punct_indices[follows_letter],
        )

    def covers(self, words: list[str]) -> np.ndarray:
        if self._pattern is None:
            return np.zeros(len(words), bool)
        return np.fromiter(map(bool, map(self._pattern.fullmatch, words)), bool)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word end offsets for words accepted by ``covers``."""
        texts = (
            " ".join(batch).translate(self._spellings)
            for batch in itertools.batched(words, _WORDS_PER_CALL)
        )
        ids, _ = _encode_each(self._model, texts)
        return ids, np.flatnonzero(np.isin(ids, self._last_ids)) + 1


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that split on whitespace and discard it.

    Produces the same ids as ``TextEncoder`` several times faster.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()
        self._plain = _AlphabeticWordEncoder(self._tokenizer)
        probe = pa.array([b" One  two,\tthree's\r\n4\x0b5\x0c. "])
        expected, _ = super().encode(probe)
        # Words never contain whitespace, so a whitespace token can delimit words batched into one string.
        self._tokenizer.add_special_tokens([_WORD_END])
        if not np.array_equal(self.encode(probe)[0], expected):
            raise ValueError(
                "this tokenizer gives white space a meaning, so it cannot encode word by word"
            )

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            lengths_to_offsets([]),
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            _WORD_END.join([*batch, ""])
            for batch in itertools.batched(words, _WORDS_PER_CALL)
        )
        ids, _ = _encode_each(self._tokenizer, texts)
        delimiter_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_WORD_END)
        )
        return np.delete(ids, delimiter_indices), delimiter_indices - np.arange(
            len(words)
        )

    def _learn(self, new_words: pa.Array) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        texts = decode_utf8(new_words)
        group_indices = []
        ids = [self._ids]
        offsets = [self._offsets]
        use_fast_path = self._plain.covers(texts)
        for mask, encode in (
            (use_fast_path, self._plain.encode),
            (~use_fast_path, self._encode_words),
        ):
            group_indices.append(np.flatnonzero(mask))
            if mask.any():
                token_ids, ends = encode(list(itertools.compress(texts, mask.tolist())))
                ids.append(token_ids)
                offsets.append(offsets[-1][-1] + ends)
        order = np.concatenate(group_indices)
        cache_size = len(self._words)
        self._words = pa.concat_arrays([self._words, new_words.take(order)])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)
        return cache_size + np.argsort(order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        words = self._plain.split(texts)
        vocab_indices = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = self._learn(words.vocabulary.take(cache_misses))
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )
