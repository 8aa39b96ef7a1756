"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from claimspark.llm.tasks import sizes_to_offsets
from claimspark.llm.words import (
    Words,
    tokenize_without_punctuation,
    normalize_word,
    extend_hashes,
)

# Each word is hashed in full and by its four- and six-letter prefixes, so that inflected forms share
# embeddings. The three bucket ids are packed into one 64-bit integer.
_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BUCKET_SHIFTS = np.arange(3, dtype=np.uint64) * _BUCKET_BITS

_WINDOWS_PER_BATCH = 1 << 14
_COPY_SHINGLE_WORDS, _COPY_SKETCH_SIZE = 4, 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Embeddings are trained with plain SGD and shrunk towards zero, so only consistently useful words
    keep any weight. The other parameters are trained with Adam.
    """

    dims: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts_per_bucket: int = 3
    steps: int = 500
    texts_per_step: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 1.0
    shrinkage: float = 0.002
    word_dropout: float = 0.3
    seed: int = 0


def tokenize_and_hash(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts and hash each word to the packed bucket ids that the classifier expects."""
    return tokenize_without_punctuation(texts, _hash_to_packed_buckets)


class TextCnn:
    """Embeddings, convolutions of several widths, global max pooling and a logistic output.

    Each hash bucket in ``buckets`` has one row of ``embeddings``, starting at row 1. Row 0 is all
    zeros and is used for padding and for buckets too rare in the training data. ``filters`` has one
    column per filter, zero-padded beyond the filter's width.
    """

    def __init__(
        self, buckets: np.ndarray, training: TrainingConfig, rng: np.random.Generator
    ):
        widths = np.repeat(training.widths, training.filters_per_width)
        self.buckets = buckets
        self.width = max(training.widths)
        self.in_width = (
            np.arange(self.width * training.dims)[:, None] < widths * training.dims
        )
        self.embeddings = np.zeros((len(buckets) + 1, training.dims), np.float32)
        init_std = self.in_width / np.sqrt(widths * training.dims)
        self.filters = (rng.normal(size=init_std.shape) * init_std).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 0.1, np.float32)
        self.intercept = np.zeros(1, np.float32)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_rows"}

    def scores(self, texts: Words) -> np.ndarray:
        """Return the probability of label 1 for each full text from ``tokenize_and_hash``."""
        words, offsets = self._apart(texts)
        pooled = np.zeros((len(offsets) - 1, len(self.biases)), np.float32)
        for start in range(0, len(words), _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, len(words))
            windows = self._windows(self._rows_of(words[start : stop + self.width]))[
                : stop - start
            ]
            first, last = np.searchsorted(offsets, [start, stop - 1], side="right") - 1
            text_starts = np.maximum(offsets[first : last + 1] - start, 0)
            batch_max = np.maximum.reduceat(
                self.filters.T @ windows.T, text_starts, axis=1
            ).T
            pooled[first : last + 1] = np.maximum(pooled[first : last + 1], batch_max)
        return self._chances(np.maximum(pooled + self.biases, 0))

    def gradients(self, texts: Words, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss, keyed by parameter name.

        Because of max pooling, only each filter's highest-scoring window contributes.
        """
        words, offsets = self._apart(texts)
        rows = self._rows_of(words)
        windows = self._windows(rows)
        responses = self.filters.T @ windows.T
        max_idx = np.array(
            [a + responses[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
        )
        features = np.maximum(
            responses[np.arange(len(responses)), max_idx] + self.biases, 0
        )

        logit_grad = ((self._chances(features) - labels) / len(labels)).astype(
            np.float32
        )
        feature_grad = np.outer(logit_grad, self.weights) * (features > 0)
        word_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            max_idx.size * self.width, -1
        )
        embedding_grad = np.zeros_like(self.embeddings)
        for row_ids in rows.take(
            max_idx[:, :, None] + np.arange(self.width), axis=1, mode="clip"
        ):
            np.add.at(embedding_grad, row_ids.ravel(), word_grad)
        embedding_grad[0] = 0
        return {
            "embeddings": embedding_grad,
            "filters": np.einsum("tf,tfi->if", feature_grad, windows[max_idx])
            * self.in_width,
            "biases": feature_grad.sum(axis=0),
            "weights": logit_grad @ features,
            "intercept": logit_grad.sum(keepdims=True),
        }

    def _apart(self, texts: Words) -> Words:
        """Pad the texts so that no window contains words from two texts."""
        return texts.padded(self.width - 1, self.width)

    @cached_property
    def _rows(self) -> np.ndarray:
        """Bucket-to-embedding-row lookup table (8 MB), built lazily instead of being serialized."""
        rows = np.zeros(_NUM_BUCKETS, np.int32)
        rows[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return rows

    def _rows_of(self, words: np.ndarray) -> np.ndarray:
        return self._rows.take(_unpack_buckets(words))

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated word vectors of the sliding window starting at each word."""
        vectors = self.embeddings.take(rows, axis=0).sum(axis=0)
        window_idx = np.arange(len(vectors))[:, None] + np.arange(self.width)
        return vectors.take(window_idx, axis=0, mode="clip").reshape(len(vectors), -1)

    def _chances(self, features: np.ndarray) -> np.ndarray:
        logits = features.astype(np.float64) @ self.weights + self.intercept
        return np.exp(-np.logaddexp(0, -logits))


def fit_text_cnn(
    texts: Words,
    labels: np.ndarray,
    odds: float,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train on the output of ``tokenize_and_hash`` with 0/1 labels and prior ``odds`` of label 1.

    If either class has no examples, every score is determined by the prior alone.
    """
    rng = np.random.default_rng(training.seed)
    texts_by_class = [
        _drop_near_duplicate_texts(texts, np.flatnonzero(labels == label))
        for label in (0, 1)
    ]
    buckets, log_ratios = _select_frequent_buckets(
        texts_by_class, training.min_texts_per_bucket
    )
    model = TextCnn(buckets, training, rng)
    if all(texts_by_class):
        # Initialize the first dimension with naive Bayes log ratios, weighted 1 in every filter.
        model.embeddings[1:] = rng.normal(0, 0.01, model.embeddings[1:].shape)
        model.embeddings[1:, 0], model.filters[0] = log_ratios, 1
        _run_gradient_descent(model, texts_by_class, training, rng)
    model.intercept += np.log(odds)
    return model


def _run_gradient_descent(
    model: TextCnn,
    texts_by_class: list[list[np.ndarray]],
    training: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train on class-balanced batches, decaying the learning rate to zero over the second half."""
    per_class = training.texts_per_step // 2
    labels = np.repeat([0, 1], per_class)
    moment1 = {}
    moment2 = {}
    for step in range(training.steps):
        batch = [
            texts[i]
            for texts in texts_by_class
            for i in rng.integers(len(texts), size=per_class)
        ]
        words = np.concatenate(batch)
        words[rng.random(len(words)) < training.word_dropout] = 0
        gradients = model.gradients(
            Words(words, sizes_to_offsets(list(map(len, batch)))), labels
        )

        lr_scale = min(1, 2 * (1 - step / training.steps))
        model.embeddings -= (
            lr_scale * training.embedding_rate * gradients.pop("embeddings")
        )
        norms = np.sqrt(np.einsum("ij,ij->i", model.embeddings, model.embeddings))[
            :, None
        ]
        model.embeddings *= np.maximum(
            1 - lr_scale * training.shrinkage / (norms + 1e-9), 0
        )
        for name, gradient in gradients.items():
            moment1[name] = 0.9 * moment1.get(name, 0) + 0.1 * gradient
            moment2[name] = 0.99 * moment2.get(name, 0) + 0.01 * gradient**2
            param = getattr(model, name)
            param -= (
                lr_scale
                * training.learning_rate
                * moment1[name]
                / (np.sqrt(moment2[name]) + 1e-6)
            )


def _hash_to_packed_buckets(spelling: bytes) -> int:
    word = normalize_word(spelling)
    return (
        xxh3_64_intdigest(word.encode()) % _NUM_BUCKETS
        | xxh3_64_intdigest(word[:4].encode(), 4) % _NUM_BUCKETS << _BUCKET_BITS
        | xxh3_64_intdigest(word[:6].encode(), 6) % _NUM_BUCKETS << 2 * _BUCKET_BITS
    )


def _unpack_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> _BUCKET_SHIFTS[:, None] & _NUM_BUCKETS - 1).view(np.int64)


def _drop_near_duplicate_texts(texts: Words, indices: np.ndarray) -> list[np.ndarray]:
    """Return the words of each text in ``indices`` whose bottom-k sketch is at least half unseen.

    Without deduplication, many copies of one text would make all its words look predictive of its
    label.
    """
    seen, distinct = set(), []
    for idx in indices:
        shingles = words = texts.hashes[texts.bounds[idx] : texts.bounds[idx + 1]]
        for offset in range(1, _COPY_SHINGLE_WORDS):
            shingles = extend_hashes(shingles[:-1], words[offset:])
        sketch = set(np.sort(shingles)[:_COPY_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen) <= len(sketch):
            distinct.append(words)
        seen |= sketch
    return distinct


def _select_frequent_buckets(
    texts_by_class: list[list[np.ndarray]], min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in at least ``min_texts`` texts, and their class log ratios.

    Each log ratio of document frequencies is reduced by two standard errors and clipped at zero.
    """
    doc_counts = np.zeros((2, _NUM_BUCKETS), np.int32)
    for label, texts in enumerate(texts_by_class):
        for words in texts:
            doc_counts[label, _unpack_buckets(words)] += 1
    is_frequent = doc_counts[0] + doc_counts[1] >= min_texts
    is_frequent[0] = False
    buckets = np.flatnonzero(is_frequent).astype(np.int32)

    smoothed_counts = doc_counts[:, buckets] + 0.5
    freqs = smoothed_counts / [[len(texts) + 1] for texts in texts_by_class]
    log_ratio = np.log(freqs[1] / freqs[0])
    std_error = np.sqrt((1 / smoothed_counts).sum(axis=0))
    return buckets, np.maximum(log_ratio - 2 * std_error, 0)
