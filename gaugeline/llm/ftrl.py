"""Sparse logistic regression on hashed n-grams, fitted by follow-the-regularised-leader updates.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Executors hash the labelled sample and prefilter its n-grams; the sequential updates then run
on all n-grams associated with the label. Scoring is a single pass without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from gaugeline.llm.batches import (
    map_texts,
    slices,
    make_struct_array,
    sanitize_text,
    with_struct_fields,
)
from gaugeline.llm.words import bucket_ngrams
from gaugeline.workspace import materialize_with_metrics, stage, temporary_stages

# N-gram keys are wide enough to make hash collisions with model features negligible, even for very
# long texts. A key's leading bits are its bucket, which is small enough to index a dense array.
KEY_BITS = 44
BUCKET_BITS = 22
_SCREENING_TASKS = 16
_BUCKET_RANGES = 64


class SparseRows(NamedTuple):
    """The non-zero entries of one vector per text, ordered by text and key."""

    rows: np.ndarray
    keys: np.ndarray
    values: np.ndarray


class Example(NamedTuple):
    coordinates: np.ndarray
    values: np.ndarray
    label: int


# Converts texts to sparse n-gram vectors. The second argument is a mask of the buckets to include.
Featurizer = Callable[[pa.Array, np.ndarray], SparseRows]


@dataclass(frozen=True)
class Training:
    """Sampling limits and training hyperparameters.

    ``max_rows`` and ``max_bytes`` limit the labelled sample. An n-gram is selected if its
    likelihood-ratio statistic against the label reaches ``min_evidence`` times the log of the
    sample size, as in the Bayesian information criterion, and its bucket's reaches half of that.
    ``alpha`` and ``beta`` set the per-coordinate learning rates, and ``l1`` and ``l2`` the
    regularisation strengths. ``dropout`` is the fraction of n-grams randomly dropped per update.
    Training runs for 2 to 30 epochs, chosen to make about ``updates`` updates.
    """

    max_rows: int = 50_000
    max_bytes: int = 256 * 2**20
    min_evidence: float = 2.0
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    dropout: float = 0.0
    updates: int = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: its featurizer, non-zero weights in ascending key order, and bias."""

    featurize: Featurizer
    keys: np.ndarray
    weights: np.ndarray
    bias: float


def _bucket(keys: np.ndarray) -> np.ndarray:
    return keys >> (KEY_BITS - BUCKET_BITS)


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(2**BUCKET_BITS, bool)
    mask[buckets] = True
    return mask


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


def count_ngrams(
    hashes: np.ndarray,
    rows: np.ndarray,
    shapes: Sequence[Sequence[int]],
    bucket_mask: np.ndarray,
) -> SparseRows:
    """Count n-gram occurrences per text, restricted to the buckets in ``bucket_mask``."""
    rows, keys = bucket_ngrams(hashes, rows, shapes, KEY_BITS)
    selected = bucket_mask[_bucket(keys)]
    entries, counts = np.unique(
        rows[selected] << KEY_BITS | keys[selected], return_counts=True
    )
    return SparseRows(entries >> KEY_BITS, entries & (2**KEY_BITS - 1), counts)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, training: Training
) -> DataFrame:
    """Deterministically sample distinct ``text`` and ``label`` pairs within the training limits."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        training.max_rows
    )
    examples = documents.select("doc_id", sanitize_text("text").alias("text"))
    examples = (
        examples.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .distinct()
    )
    examples, metrics = materialize_with_metrics(
        examples, stage, text_bytes="sum(octet_length(text))"
    )
    fraction = training.max_bytes / (metrics["text_bytes"] or 1)
    return examples.filter(pmod(xxhash64("text"), lit(2**30)) < fraction * 2**30)


def _normalized_g_statistic(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return the G statistic of each row of class counts, divided by the log of the sample size."""
    expected = (
        counts.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    ratios = np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
    return 2 * (counts * np.log(ratios)).sum(axis=1) / np.log(class_sizes.sum() + 2)


def _select_candidate_buckets(
    sample: DataFrame, featurize: Featurizer, training: Training
) -> np.ndarray:
    """Select the buckets associated with the label.

    The threshold is halved because other n-grams in the same bucket dilute the signal.
    """
    range_size = 2**BUCKET_BITS // _BUCKET_RANGES

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_buckets = np.ones(2**BUCKET_BITS, bool)
        counts = np.zeros(2 * 2**BUCKET_BITS, np.int32)
        class_sizes = np.zeros(2, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            class_sizes += np.bincount(labels, minlength=2)
            for row_slice in slices(batch["text"]):
                rows, keys, _ = featurize(batch["text"][row_slice], all_buckets)
                np.add.at(
                    counts, 2 * _bucket(keys) + labels[row_slice][rows], np.int32(1)
                )
        for i, row_slice in enumerate(np.split(counts, _BUCKET_RANGES)):
            columns = {
                "first": i * range_size,
                "counts": row_slice.tobytes(),
                "sizes": class_sizes,
            }
            yield pa.RecordBatch.from_pylist([columns])

    def filter_buckets(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(chunk.as_buffer(), np.int32) for chunk in partials["counts"]
        )
        g_scores = _normalized_g_statistic(
            counts.reshape(-1, 2), np.sum(partials["sizes"].to_pylist(), axis=0)
        )
        selected_offsets = np.flatnonzero(g_scores >= training.min_evidence / 2)
        return pa.table({"bucket": partials["first"][0].as_py() + selected_offsets})

    candidates_df = (
        sample.coalesce(_SCREENING_TASKS)
        .mapInArrow(count_buckets, "first long, counts binary, sizes array<long>")
        .groupBy("first")
        .applyInArrow(filter_buckets, "bucket long")
    )
    return candidates_df.toArrow()["bucket"].to_numpy()


def _vectorize_texts(featurize: Featurizer, buckets: np.ndarray) -> Column:
    def vectorize(texts: pa.Array) -> pa.Array:
        rows, keys, values = featurize(texts, _build_bucket_mask(buckets))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, make_struct_array(key=keys, value=values.astype("f4"))
        )

    return map_texts("text", vectorize, "array<struct<key: long, value: float>>")


def _select_features(
    vectors: pa.Table, training: Training
) -> tuple[np.ndarray, list[Example]]:
    """Return all sorted n-gram keys, and the examples in a deterministic order.

    Each example keeps only the features that meet the ``min_evidence`` threshold.
    """
    labels = vectors["label"].to_numpy()
    entries = pc.list_flatten(vectors["vector"])
    keys = np.sort(pc.unique(pc.struct_field(entries, "key")))
    counts = np.zeros((len(keys), 2), np.int32)
    examples = []
    for vector, label in zip(vectors["vector"], labels):
        vector_keys, values = (field.to_numpy() for field in vector.values.flatten())
        coordinates = np.searchsorted(keys, vector_keys).astype(np.int32)
        counts[coordinates, label] += 1
        examples.append(Example(coordinates, values, label))

    is_informative = (
        _normalized_g_statistic(counts, np.bincount(labels, minlength=2))
        >= training.min_evidence
    )
    for i, (coordinates, values, label) in enumerate(examples):
        keep_mask = is_informative[coordinates]
        examples[i] = Example(coordinates[keep_mask], values[keep_mask], label)
    return keys, [
        examples[index] for index in np.lexsort([labels, vectors["order"].to_numpy()])
    ]


def fit_ftrl(
    examples: Sequence[Example], num_features: int, training: Training
) -> np.ndarray:
    """Run FTRL-Proximal and return ``num_features`` weights followed by the bias."""
    z = np.zeros(num_features + 1)
    grad_sq_sum = np.zeros(num_features + 1)

    def compute_weights(z_values: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z_values.clip(-training.l1, training.l1) - z_values
        return soft_thresholded / (
            (training.beta + grad_norms) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(min(max(training.updates // max(len(examples), 1), 2), 30)):
        for i in rng.permutation(len(examples)):
            coordinates, values, label = examples[i]
            keep_mask = rng.random(len(values)) >= training.dropout
            coordinates = np.append(coordinates[keep_mask], num_features)
            values = np.append(values[keep_mask], 1.0)
            grad_norms = np.sqrt(grad_sq_sum[coordinates])
            weights = compute_weights(z[coordinates], grad_norms)
            gradient = (_sigmoid(weights @ values) - label) * values
            grad_sq_sum[coordinates] = new_sq_sum = grad_norms**2 + gradient**2
            z[coordinates] += (
                gradient - (np.sqrt(new_sq_sum) - grad_norms) / training.alpha * weights
            )
    return compute_weights(z, np.sqrt(grad_sq_sum))


@temporary_stages()
def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    featurize: Featurizer,
    training: Training,
) -> LinearModel:
    """Train a binary classifier to predict the ``label`` column from ``text``, joined on ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored, conflicting labels for an id resolve to 1,
    and duplicate examples count once. With no examples, every text scores 0.5. The model does not
    depend on row order or partitioning.
    """
    labels = labels.select("doc_id", col(label).cast("int").alias("label"))
    sample = sample_labelled_texts(documents, labels, training)
    vector = _vectorize_texts(
        featurize, _select_candidate_buckets(sample, featurize, training)
    )
    vectors = sample.select(
        xxhash64("text").alias("order"), "label", vector.alias("vector")
    )
    keys, examples = _select_features(vectors.toArrow(), training)
    weights = fit_ftrl(examples, len(keys), training)
    nonzero = np.flatnonzero(weights[:-1])
    return LinearModel(featurize, keys[nonzero], weights[nonzero], float(weights[-1]))


def classify(
    documents: DataFrame, model: LinearModel, threshold: float, text_column: str
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``)."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.keys, model.weights)
    )
    featurize, bias = model.featurize, model.bias

    def score_texts(texts: pa.Array) -> pa.Array:
        model_keys, weights = broadcast_model.value
        rows, keys, values = featurize(texts, _build_bucket_mask(_bucket(model_keys)))
        indices = np.searchsorted(model_keys, keys).clip(max=len(model_keys) - 1)
        products = np.where(model_keys[indices] == keys, weights[indices] * values, 0.0)
        scores = _sigmoid(bias + np.bincount(rows, products, len(texts)))
        return make_struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        documents, map_texts(text_column, score_texts, "score double, predicted int")
    )
