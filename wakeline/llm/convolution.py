"""A convolutional text classifier in NumPy (Kim 2014): hashed embeddings, filters of several widths, max pooling.

Each word vector is the sum of two embeddings, looked up by hashing the word and its prefix, so that
inflected forms share parameters. Only buckets seen in training get an embedding row; all others map to zero.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wakeline.llm.labelled import sigmoid
from wakeline.llm.words import (
    TokenizedTexts,
    from_raw_bytes,
    hash_strings,
    raw_bytes,
    split_words,
    iter_text_slices,
)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class NetworkSettings:
    n_buckets: int = 1 << 26
    stem_letters: int = 4
    min_documents: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


def _tokenize_and_hash(
    texts: pa.LargeStringArray, settings: NetworkSettings
) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts and hash each vocabulary entry to a word and a prefix bucket, ignoring case and punctuation."""
    data, offsets = raw_bytes(texts)
    tokens = split_words(
        from_raw_bytes(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets, pa.large_string()
        )
    )
    normalized = pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _OTHER_PUNCTUATION)
    hashes = [
        hash_strings(normalized),
        hash_strings(
            pc.utf8_slice_codeunits(normalized, 0, settings.stem_letters), seed=1
        ),
    ]
    return tokens, (np.column_stack(hashes) % np.uint64(settings.n_buckets)).astype(
        np.int64
    )


def _build_padded_windows(
    token_ids: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows over the concatenated texts, each padded with -1, and each text's window offset."""
    padding = max(window_size - 1, 1)
    starts = offsets + padding * np.arange(len(offsets))
    return (
        sliding_window_view(
            np.insert(token_ids, np.repeat(offsets, padding), -1), window_size
        )[: starts[-1]],
        starts,
    )


@dataclass
class TextNetwork:
    """A text CNN. ``embeddings[i]`` corresponds to ``buckets[i]``; the last row is the zero vector for unknown buckets.

    Each filter has one weight per dimension per token of the widest window; narrower filters are right-padded with zeros.
    """

    settings: NetworkSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.buckets, buckets)
        return np.where(
            np.append(self.buckets, -1)[rows] == buckets, rows, len(self.buckets)
        )

    def hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(
            (self.hidden(pooled).astype(float) * self.output_weights).sum(axis=1)
            + self.output_bias
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's probability of label 1. Windows are pooled in bounded batches regardless of text length."""
        scores = [np.empty(0)]
        for text_slice in filter(len, iter_text_slices(texts)):
            tokens, buckets = _tokenize_and_hash(text_slice, self.settings)
            vectors = np.vstack(
                [
                    self.embeddings[self.rows_of(buckets)].sum(axis=1),
                    self.embeddings[-1],
                ]
            )
            windows, starts = _build_padded_windows(
                tokens.codes, tokens.offsets, max(self.settings.widths)
            )
            pooled = np.full((len(text_slice), len(self.filters)), -np.inf, np.float32)
            for offset in range(0, len(windows), _WINDOW_BATCH_SIZE):
                batch = windows[offset : offset + _WINDOW_BATCH_SIZE]
                feature_maps = (
                    self.filters @ vectors.take(batch, axis=0).reshape(len(batch), -1).T
                )
                text_range = slice(
                    np.searchsorted(starts, offset, "right") - 1,
                    np.searchsorted(starts, offset + len(batch)),
                )
                batch_max = np.maximum.reduceat(
                    feature_maps, np.maximum(starts[text_range] - offset, 0), axis=1
                )
                np.maximum(pooled[text_range], batch_max.T, out=pooled[text_range])
            scores.append(self.chances(pooled))
        return np.concatenate(scores)


def _encode_examples(
    texts: pa.Array, settings: NetworkSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text as token ids in a shared vocabulary, along with that vocabulary's hash buckets."""
    tokenized_slices = [
        _tokenize_and_hash(text_slice, settings)
        for text_slice in iter_text_slices(texts)
    ]
    keys = [
        buckets[:, 0] * settings.n_buckets + buckets[:, 1]
        for _, buckets in tokenized_slices
    ]
    vocabulary = np.unique(np.concatenate(keys))
    examples = []
    for (tokens, _), slice_keys in zip(tokenized_slices, keys):
        token_ids = np.searchsorted(vocabulary, slice_keys).astype(np.int32)[
            tokens.codes
        ]
        examples += [token_ids[start:stop] for start, stop in pairwise(tokens.offsets)]
    return examples, np.column_stack(np.divmod(vocabulary, settings.n_buckets))


def _initialize_network(
    examples: list[np.ndarray],
    vocab_buckets: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings,
) -> TextNetwork:
    """Initialize the network from label statistics and random noise (after Li et al. 2017).

    Max pooling passes gradients to one window per filter, and random weights would rarely select an informative one.
    The first embedding dimension is therefore set from the lower confidence bound of how much a bucket raises the
    positive rate, and one filter of each width is set to read it. The remaining weights are random.
    """
    buckets, bucket_indices = np.unique(vocab_buckets, return_inverse=True)
    counts = np.zeros((2, len(buckets)))
    for example, label in zip(examples, labels):
        counts[label, bucket_indices[example]] += 1
    is_frequent = counts.sum(axis=0) >= settings.min_documents
    n_positive = counts[1, is_frequent]
    n_docs = counts[:, is_frequent].sum(axis=0)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (
        n_positive + 2 - 2 * np.sqrt(n_positive * (1 - n_positive / n_docs) + 1)
    ) / (n_docs + 4)

    rng = np.random.default_rng(settings.seed)
    window_size = max(settings.widths)
    embeddings = rng.normal(0, 0.02, (len(n_docs) + 1, settings.dimensions))
    embeddings[:-1, 0] = 2 * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    embeddings[-1] = 0
    n_filters = len(settings.widths) * settings.filters_per_width
    filters = rng.normal(
        0, 0.2, (n_filters, window_size * settings.dimensions)
    ) * _filter_mask(settings)
    output_weights = rng.normal(0, 0.2, n_filters)
    filters[:: settings.filters_per_width, 0] = output_weights[
        :: settings.filters_per_width
    ] = 1
    parameters = (
        embeddings,
        filters,
        np.zeros(n_filters),
        output_weights,
        np.array(-2.0),
    )
    return TextNetwork(
        settings,
        buckets[is_frequent],
        *(values.astype(np.float32) for values in parameters),
    )


def _filter_mask(settings: NetworkSettings) -> np.ndarray:
    widths = np.repeat(settings.widths, settings.filters_per_width)
    return (
        np.arange(max(settings.widths) * settings.dimensions)
        < widths[:, None] * settings.dimensions
    )


def compute_gradients(
    network: TextNetwork,
    examples: list[np.ndarray],
    vocab_rows: np.ndarray,
    labels: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return mean log loss gradients as (dense gradients by name, embedding row indices, embedding gradients)."""
    offsets = np.cumsum([0, *map(len, examples)])
    token_ids = np.concatenate(examples)
    positions, starts = _build_padded_windows(
        np.arange(len(token_ids)), offsets, max(network.settings.widths)
    )
    rows = np.vstack([vocab_rows[token_ids], [len(network.buckets)] * 2])
    vectors = network.embeddings.take(rows[:, 0], axis=0) + network.embeddings.take(
        rows[:, 1], axis=0
    )
    windows = vectors.take(positions, axis=0).reshape(len(positions), -1)
    feature_maps = network.filters @ windows.T
    max_indices = np.array(
        [
            start + feature_maps[:, start:stop].argmax(axis=1)
            for start, stop in pairwise(starts)
        ]
    )
    pooled = feature_maps[np.arange(len(feature_maps)), max_indices]

    logit_grads = (network.chances(pooled) - labels) / len(labels)
    hidden = network.hidden(pooled)
    pooled_grads = logit_grads[:, None] * network.output_weights * (hidden > 0)
    dense_grads = {
        "output_bias": logit_grads.sum(),
        "output_weights": logit_grads @ hidden,
        "filter_biases": pooled_grads.sum(axis=0),
        "filters": np.einsum("ef,efw->fw", pooled_grads, windows[max_indices])
        * _filter_mask(network.settings),
    }
    token_grads = (pooled_grads[:, :, None] * network.filters).reshape(
        -1, network.settings.dimensions
    )
    return (
        dense_grads,
        rows[positions[max_indices]].ravel(),
        np.repeat(token_grads, 2, axis=0),
    )


def train_network(
    texts: pa.Array, labels: np.ndarray, settings: NetworkSettings = NetworkSettings()
) -> TextNetwork:
    """Train on mini-batches, using Adam for the dense weights and plain SGD for the embeddings.

    With no training examples, every text scores about 0.12.
    """
    examples, vocab_buckets = _encode_examples(texts, settings)
    network = _initialize_network(examples, vocab_buckets, labels, settings)
    vocab_rows = network.rows_of(vocab_buckets)
    rng = np.random.default_rng(settings.seed)
    moments = {}
    for step in range(1, settings.steps + 1 if examples else 0):
        batch = rng.choice(
            len(examples), min(settings.batch_size, len(examples)), replace=False
        )
        dense_grads, rows, embedding_grads = compute_gradients(
            network, [examples[index] for index in batch], vocab_rows, labels[batch]
        )
        lr_scale = min(1.0, 2 * (1 - step / settings.steps))
        for name, gradient in dense_grads.items():
            exp_avg, exp_avg_sq = moments.get(name, (0.0, 0.0))
            exp_avg, exp_avg_sq = moments[name] = (
                0.9 * exp_avg + 0.1 * gradient,
                0.999 * exp_avg_sq + 0.001 * gradient**2,
            )
            direction = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-4)
            )
            getattr(network, name)[...] -= lr_scale * settings.learning_rate * direction
        np.subtract.at(
            network.embeddings,
            rows,
            (lr_scale * settings.embedding_rate * embedding_grads).astype(np.float32),
        )
        network.embeddings[-1] = 0
    return network
