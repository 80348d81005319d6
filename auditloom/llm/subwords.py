"""A bag-of-subwords text classifier, trained in numpy.

Each word and its character n-grams are hashed to rows of an embedding table and summed. A text is
the mean of its word vectors, and a linear softmax layer predicts its class. The embeddings and the
softmax are trained jointly (Joulin et al., "Bag of tricks for efficient text classification",
2017). A misspelling unseen in training still shares most n-grams with the correct word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm import arrays

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~“”„‘’«»…¿¡"
_CHUNK_CHARACTERS = 1 << 17


class SparseBags(NamedTuple):
    """A sparse matrix in COO format, stored as chunks of (bag, member, weight) entries."""

    portions: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray | float]]
    shape: tuple[int, int]

    def gather(self, member_values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        totals = np.zeros(self.shape[0], member_values.dtype)
        for bag, member, weight in self.portions:
            np.add.at(totals, bag, member_values.take(member) * weight)
        return totals

    def scatter(self, bag_values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        transposed = ((member, bag, weight) for bag, member, weight in self.portions)
        return SparseBags(transposed, self.shape[::-1]).gather(bag_values)


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Maps words to rows of the embedding table using feature hashing."""

    shortest: int = 3
    longest: int = 7
    buckets: int = 1 << 21

    def of(self, vocabulary: pa.Array) -> SparseBags:
        """Return the subwords of each punctuation-trimmed word as a lazy, single-use matrix."""
        hashed = self._hashes(vocabulary)
        entries = (
            (word_ids, (hashes % self.buckets).astype(np.int32), 1.0)
            for word_ids, hashes in hashed
        )
        return SparseBags(entries, (len(vocabulary), self.buckets))

    def _hashes(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION)
        sizes = pc.utf8_length(trimmed).to_numpy() + 2
        chunk_offsets = arrays.run_offsets(
            arrays.sizes_to_offsets(sizes)[:-1] // _CHUNK_CHARACTERS
        )
        for start, end in pairwise(chunk_offsets):
            words, word_ids = trimmed[start:end], np.arange(start, end, dtype=np.int32)
            char_to_word = np.repeat(word_ids, sizes[start:end])
            delimited = "".join(
                f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
            )
            code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
            yield word_ids, arrays.hash_words(words)
            for length in range(self.shortest, self.longest + 1):
                hashes = arrays.window_hashes(code_points, length)
                valid_starts = np.flatnonzero(
                    char_to_word[: len(hashes)] == char_to_word[length - 1 :]
                )
                yield char_to_word[valid_starts], hashes[valid_starts]


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model. ``embeddings`` stores only the nonzero ``rows`` of the embedding table."""

    subwords: SubwordFeaturizer
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Texts without words are scored by the bias alone."""
        # The model is linear, so the softmax weights can be applied before averaging.
        subword_logits = np.zeros(self.subwords.buckets)
        subword_logits[self.rows] = self.embeddings @ _class_difference(self.weights)
        words = arrays.split_lowercase_words(texts)
        word_logits = self.subwords.of(words.vocabulary).gather(subword_logits)
        totals = np.bincount(
            arrays.offsets_to_group_ids(words.offsets),
            word_logits[words.indices],
            len(texts),
        )
        return _softmax(
            totals / np.maximum(np.diff(words.offsets), 1)
            + _class_difference(self.bias)
        )


@dataclass(frozen=True)
class Trainer:
    """Trains a classifier using full-batch Adam with balanced class weights.

    ``sparsity`` penalizes the L2 norm of each embedding (group lasso). This concentrates weight on
    the few subwords that predict the labels, instead of spreading it over the many that co-occur
    with them by chance.
    """

    subwords: SubwordFeaturizer = SubwordFeaturizer()
    dimensions: int = 8
    epochs: int = 100
    learning_rate: float = 0.3
    sparsity: float = 6e-3
    decay: float = 1e-4
    min_texts: int = 3
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        """Fit a classifier to 0/1 labels. With no training examples, every score is 0.5."""
        text_words, word_rows, rows = self._bags(texts)
        sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]
        # Sampling noise in a subword's frequency is roughly the square root of its mean frequency.
        penalty = (
            self.sparsity
            * np.sqrt(word_rows.scatter(text_words.scatter(sample_weights)))[:, None]
        )
        rng = np.random.default_rng(self.seed)
        embeddings = _Adam(np.zeros((len(rows), self.dimensions), np.float32))
        weights = _Adam(rng.normal(0, self.dimensions**-0.5, (2, self.dimensions)))
        bias = _Adam(np.zeros(2))
        for epoch in range(self.epochs):
            weight_diff = _class_difference(weights.value).astype(np.float32)
            subword_logits = (embeddings.value @ weight_diff).astype(np.float64)
            margins = text_words.gather(word_rows.gather(subword_logits))
            errors = sample_weights * (
                _softmax(margins + _class_difference(bias.value)) - labels
            )
            row_errors = word_rows.scatter(text_words.scatter(errors)).astype(
                np.float32
            )

            lr = self.learning_rate * (1 - epoch / self.epochs)
            class_signs = np.array([-1.0, 1.0])
            weight_gradient = (
                np.outer(class_signs, row_errors @ embeddings.value)
                + self.decay * weights.value
            )
            weights.step(weight_gradient, lr)
            bias.step(class_signs * errors.sum(), lr)
            embeddings.step(
                np.outer(row_errors, weight_diff), lr, penalty.astype(np.float32)
            )
        is_nonzero = embeddings.value.any(axis=1)
        params = embeddings.value[is_nonzero], weights.value, bias.value
        return SubwordClassifier(self.subwords, rows[is_nonzero], *params)

    def _bags(self, texts: pa.Array) -> tuple[SparseBags, SparseBags, np.ndarray]:
        """Build the text-word and word-subword matrices, dropping subwords below ``min_texts``."""
        words = arrays.split_lowercase_words(texts)
        shape = (len(texts), len(words.vocabulary))
        flat_indices = (
            arrays.offsets_to_group_ids(words.offsets) * shape[1] + words.indices
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_ids, word_ids = np.divmod(flat_indices, max(shape[1], 1))
        text_words = SparseBags(
            [(text_ids, word_ids, counts / np.diff(words.offsets)[text_ids])], shape
        )

        doc_freq = np.bincount(word_ids).astype(np.float64)
        is_common = (
            self.subwords.of(words.vocabulary).scatter(doc_freq) >= self.min_texts
        )
        rows = np.flatnonzero(is_common)
        compact_index = np.cumsum(is_common, dtype=np.int32) - 1
        entries = [
            (word_ids[is_common[row]], compact_index[row[is_common[row]]], weight)
            for word_ids, row, weight in self.subwords.of(words.vocabulary).portions
        ]
        return text_words, SparseBags(entries, (shape[1], len(rows))), rows


class _Adam:
    """Adam optimizer with a separate adaptive step size for each parameter row."""

    def __init__(self, value: np.ndarray):
        self.value, self._steps = value, 0
        self._mean = np.zeros_like(value)
        self._power = 0.0

    def step(
        self, gradient: np.ndarray, lr: float, penalty: np.ndarray | None = None
    ) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._power += 0.01 * (_squared_norms(gradient) - self._power)
        step_size = lr / (np.sqrt(self._power / (1 - 0.99**self._steps)) + 1e-12)
        self.value -= step_size / (1 - 0.9**self._steps) * self._mean
        if penalty is not None:
            norms = np.sqrt(_squared_norms(self.value))
            self.value *= np.maximum(norms - step_size * penalty, 0) / np.maximum(
                norms, 1e-12
            )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", rows, rows)[..., None]


def _class_difference(per_class: np.ndarray) -> np.ndarray:
    """Return class 1 minus class 0. A two-class softmax depends only on this difference."""
    return per_class[1] - per_class[0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
