"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for word-level sequence labelling."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_chunk_ranges,
    splitmix64,
)
from holdfast.llm.words import Words

FEATURE_BITS = 16
LEXICON_WORDS = 100
# Training batch size, measured as the number of words times the number of labels.
BATCH_CELLS = 2**21

_BOUNDARY = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts for a batch of sequences.

    Sequences are packed by position, longest first, so that each vectorised step advances all of them.
    """
    sequence_ids = offsets_to_row_indices(offsets)
    positions = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(positions, minlength=1))
    length_ranks = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
    packed_idx = step_offsets[positions] + length_ranks[sequence_ids]
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - np.maximum.reduce(tuple(scores.T))[:, None])
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones_like(transitions)

    bounds = step_offsets.tolist()
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    forward = emissions / (emissions @ ones)
    backward = np.ones_like(emissions)
    for prev, curr in step_slices:
        incoming = forward[prev] @ exp_transitions
        emissions[curr] /= (incoming * emissions[curr]) @ ones
        np.multiply(incoming, emissions[curr], out=forward[curr])
    for prev, curr in reversed(step_slices):
        np.matmul(
            emissions[curr] * backward[curr], exp_transitions.T, out=backward[prev]
        )

    to_idx = np.flatnonzero(positions)
    pair_sums = forward.take(packed_idx[to_idx - 1], axis=0).T @ (
        emissions * backward
    ).take(packed_idx[to_idx], axis=0)
    return (forward * backward).take(packed_idx, axis=0), exp_transitions * pair_sums


class Lexicon(NamedTuple):
    """Sorted hashes of each label's most frequent words, with a code identifying each word's set of labels."""

    hashes: np.ndarray
    listings: np.ndarray

    @classmethod
    def of(cls, words: Words, labels: np.ndarray) -> "Lexicon":
        hashes = words.hashes()
        label_set_codes = np.zeros(len(words.vocabulary), np.uint64)
        for label, code in enumerate(
            splitmix64(np.arange(1, labels.max() + 2, dtype=np.uint64))
        ):
            counts = np.bincount(words.codes[labels == label])
            top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
            label_set_codes[top_words[counts[top_words] > 0]] ^= code
        word_idx = np.flatnonzero(label_set_codes)
        word_idx = word_idx[np.argsort(hashes[word_idx])]
        return cls(hashes[word_idx], label_set_codes[word_idx])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return self.listings[indices] * (self.hashes[indices] == hashes)


class WordFeatures:
    """Hashed features for each word in a vocabulary.

    The features are character n-grams of length 1 to 3 (including word boundaries), prefixes and suffixes of length
    3 and 4, the word's lexicon entry, and the word itself.
    """

    def __init__(self, words: Words, lexicon: Lexicon):
        data, offsets = get_string_buffers(words.vocabulary)
        joined = (
            np.insert(data, offsets, _BOUNDARY)
            .tobytes()
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.flatnonzero(code_points == _BOUNDARY)
        self._starts = bounds[:-1]
        self._widths = np.diff(bounds)
        ends = bounds[1:]

        is_letter = np.bincount(code_points) > 0
        is_letter[is_letter] = [
            chr(code).isalpha() for code in np.flatnonzero(is_letter)
        ]
        self.letters = np.add.reduceat(
            is_letter[code_points], self._starts, dtype=np.int64
        )

        ngrams = {1: code_points * _MULTIPLIER}
        for n in range(2, 6):
            ngrams[n] = (
                ngrams[n - 1] + (ngrams[n - 1] >> 15) + np.roll(code_points, 1 - n)
            ) * _MULTIPLIER
        ngrams[3][ends - 1] = 0
        affixes = [
            ngrams[n].take(i, mode="clip") * (self._widths >= n)
            for n in (4, 5)
            for i in (self._starts, ends - n + 1)
        ]
        hashes, shift = words.hashes(), 32 - FEATURE_BITS
        self._by_character = [ngrams[n][:-1] >> shift for n in (1, 2, 3)]
        self._by_word = [
            codes.astype(np.uint32) >> shift
            for codes in (*affixes, lexicon.look_up(hashes), hashes)
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum each word's feature weights per label."""
        char_scores = sum(
            weights.take(features, axis=0) for features in self._by_character
        )
        word_scores = sum(weights.take(features, axis=0) for features in self._by_word)
        return np.add.reduceat(char_scores, self._starts) + word_scores

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """For each feature and label, sum ``word_values`` over the words that have the feature."""
        features = np.concatenate([*self._by_character, *self._by_word]).astype(np.intp)
        words = np.arange(len(word_values))
        word_idx = np.concatenate(
            [words.repeat(self._widths)] * len(self._by_character)
            + [words] * len(self._by_word)
        )
        return np.stack(
            [
                np.bincount(features, col[word_idx], 2**FEATURE_BITS)
                for col in word_values.T
            ],
            axis=1,
        )


class _TrainingBatch:
    """A mini-batch of consecutive sequences and their labels."""

    def __init__(
        self,
        sequences: Words,
        labels: np.ndarray,
        lexicon: Lexicon,
        first: int,
        end: int,
    ):
        offsets = sequences.offsets[first : end + 1]
        vocab_idx, self._codes = np.unique(
            sequences.codes[offsets[0] : offsets[-1]], return_inverse=True
        )
        self._labels = labels[offsets[0] : offsets[-1]]
        self._offsets = offsets - offsets[0]
        self._features = WordFeatures(
            Words(sequences.vocabulary.take(vocab_idx), self._codes, self._offsets),
            lexicon,
        )
        self._later = np.setdiff1d(np.arange(len(self._codes)), self._offsets)

    def gradient(self, transitions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected counts for transitions, then features."""
        marginals, expected = forward_backward(
            self._features.scores(weights)[self._codes], self._offsets, transitions
        )
        one_hot = np.eye(len(transitions), dtype=np.float32)[self._labels]
        errors = np.stack(
            [np.bincount(self._codes, error) for error in (one_hot - marginals).T],
            axis=1,
        )
        return np.vstack(
            [
                one_hot[self._later - 1].T @ one_hot[self._later] - expected,
                self._features.totals(errors),
            ]
        )


@dataclass(frozen=True)
class WordCrf:
    """A fitted CRF with feature and transition weights. Model size depends only on the number of labels."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Words,
        labels: np.ndarray,
        epochs: int = 40,
        lr: float = 0.2,
        l2: float = 5,
    ) -> "WordCrf":
        """Fit the model by maximising the L2-regularised conditional log-likelihood with AdaGrad."""
        lexicon = Lexicon.of(sequences, labels)
        n_labels = labels.max() + 1
        batch_ranges = iter_chunk_ranges(sequences.offsets, BATCH_CELLS // n_labels)
        batches = [
            _TrainingBatch(sequences, labels, lexicon, first, end)
            for first, end in batch_ranges
        ]
        parameters = np.zeros((n_labels + 2**FEATURE_BITS, n_labels), np.float32)
        transitions = parameters[:n_labels]
        weights = parameters[n_labels:]
        squared_grad_sum = np.ones_like(parameters)
        for batch in batches * epochs:
            gradient = (
                batch.gradient(transitions, weights) - l2 / len(batches) * parameters
            )
            squared_grad_sum += gradient**2
            parameters += lr * gradient / np.sqrt(squared_grad_sum)
        return cls(lexicon, weights, transitions)

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return label marginals, letter counts and per-text offsets for the words that contain a letter."""
        features = WordFeatures(words, self.lexicon)
        letter_counts = features.letters[words.codes]
        valid_idx = np.flatnonzero(letter_counts)
        offsets = np.searchsorted(valid_idx, words.offsets)
        scores = features.scores(self.weights)
        marginals, _ = forward_backward(
            scores.take(words.codes[valid_idx], axis=0), offsets, self.transitions
        )
        return marginals, letter_counts[valid_idx], offsets
