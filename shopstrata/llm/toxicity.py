"""Score toxicity with a bag of subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' hashed character n-grams, so an unseen
misspelling shares most of its embeddings with the original word. The embeddings and the classifier are
trained jointly on a bounded sample of the labelled documents. Scoring is a single scan with no shuffle.

A few words can make a long text toxic, but mean pooling dilutes their signal. To compensate, updates to
each n-gram's embedding are scaled by how far its association with the toxic class exceeds chance in the
sample. Most embeddings stay at zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.arrays import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from shopstrata.llm.batches import (
    map_texts,
    pieces,
    slice_by_bytes,
    to_struct_array,
    valid_text,
)
from shopstrata.llm.saving import load_arrays, save_arrays
from shopstrata.llm.sums import BLOCK_SCHEMA, split_into_blocks, collect_sums
from shopstrata.llm.words import character_ngrams, split_normalised_words
from shopstrata.session import materialise

_NGRAM_SIZES = range(3, 7)
_BITS = 21
_DIMENSIONS = 8
_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.001
# Expanding texts into n-grams takes up to 100 times their size in memory.
_CHUNK_BYTES = 1 << 19
# An embedding with an update scale below this threshold cannot affect any score.
_MIN_UPDATE_SCALE = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: the selected hash ``buckets`` (ascending), their ``embeddings`` and a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_bytes: int = 128 << 20,
    ):
        """Train on a sample of ``labels`` (``doc_id``, ``toxic``), selected by a hash of the id.

        At most ``max_examples`` documents are sampled. Their n-gram bags are collected to the driver for
        training, in hash order, up to a total of ``max_bytes``. Long texts are chunked, not truncated.

        Every n-gram associated with the toxic class in the sample gets an embedding. Null ids and labels other
        than 0 and 1 are ignored. An id with both labels is treated as toxic, and an id with several texts is
        deduplicated to one example. Unless both classes are present, every text scores the smoothed fraction
        of toxic examples, which is about 0 if there are none.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        sampled_labels = F.broadcast(
            valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        examples = (
            docs.select("doc_id", valid_text())
            .join(sampled_labels, "doc_id")
            .groupBy("doc_id", "label")
        )
        examples = materialise(examples.agg(F.max("text").alias("text")), "examples")

        counts = collect_sums(
            examples.select("text", "label").mapInArrow(
                _count_bucket_frequencies, BLOCK_SCHEMA
            ),
            2,
            1 << _BITS,
        )
        buckets, update_scales = _select_toxic_buckets(*counts)
        bag = map_texts(
            partial(_build_ngram_bags, buckets=buckets),
            "slots array<int>, shares array<float>",
            "text",
        )
        bags = examples.select("doc_id", "label", bag.alias("bag")).select(
            "doc_id", "label", "bag.*"
        )
        return cls(
            buckets,
            *_train(_collect_bags(materialise(bags, "bags"), max_bytes), update_scales),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, so that later jobs can score without the labels."""
        save_arrays(spark, folder, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        return cls(**load_arrays(spark, folder))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

        The score depends only on the text, so identical texts score the same. Null and empty texts are scored
        from the bias alone. Long texts are chunked, not truncated; a word is split only in a megabyte-long run
        without whitespace. Empty input returns no rows.
        """
        return docs.withColumn("score", self._probability(docs))

    def reject(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter out toxic documents, returning the rows that score below ``threshold`` unchanged."""
        return docs.filter(self._probability(docs) < threshold)

    def _probability(self, docs: DataFrame) -> Column:
        # A two-class softmax depends only on the logit difference, which is linear in the embeddings.
        margins = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        model = docs.sparkSession.sparkContext.broadcast(
            (self.buckets, margins, self.bias[1] - self.bias[0])
        )
        return map_texts(
            lambda texts: _predict_scores(texts, *model.value), "double", valid_text()
        )


class _Subwords:
    """Character n-grams for a chunk of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = split_normalised_words(texts)
        vocabulary, self.codes = words.distinct()
        self.texts = len(texts)
        self.words = len(vocabulary)
        self.rows = sizes_to_segment_ids(words.per_text)
        self.sources, self.buckets = map(
            np.concatenate, zip(*character_ngrams(vocabulary, _NGRAM_SIZES, _BITS))
        )

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the n-gram ``values`` for each text, or count its n-grams if no values are given."""
        return np.bincount(
            self.rows,
            np.bincount(self.sources, values, self.words)[self.codes],
            self.texts,
        )

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """For each n-gram in ``buckets``, count the occurrences of its source word in the selected texts."""
        return np.bincount(self.codes, text_mask[self.rows], self.words)[self.sources]

    def occurrences(self, ngram_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every occurrence of the selected n-grams."""
        word_ids = self.sources[ngram_mask]
        buckets = self.buckets[ngram_mask][np.argsort(word_ids)]
        sizes = np.bincount(word_ids, minlength=self.words)
        starts = sizes_to_offsets(sizes)[self.codes]
        sizes = sizes[self.codes]
        return np.repeat(self.rows, sizes), buckets[concat_ranges(starts, sizes)]


def _extract_subwords(texts: pa.Array) -> Iterator[tuple[_Subwords, np.ndarray]]:
    """Extract n-grams in chunks of bounded size, along with the source row index of each text fragment."""
    return (
        (_Subwords(chunk), rows)
        for chunk, rows in pieces(texts, _CHUNK_BYTES, cut_words=True)
    )


def _count_bucket_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count n-gram occurrences per class and hash bucket."""
    counts = np.zeros((2, 1 << _BITS))
    for batch in batches:
        for texts, labels in slice_by_bytes(*batch.columns):
            for subwords, rows in _extract_subwords(texts):
                for label, class_counts in enumerate(counts):
                    np.add.at(
                        class_counts,
                        subwords.buckets,
                        subwords.uses(labels.to_numpy()[rows] == label),
                    )
    yield from (split_into_blocks(label, row) for label, row in enumerate(counts))


def _select_toxic_buckets(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with the toxic class and their update scales, from 0 to 1.

    The association score is ``log(1 + r)``, where ``r`` is the ratio of a bucket's frequency in toxic texts to
    its frequency in clean texts, reduced by two standard errors. The scale drops steeply below the top score,
    so that the model cannot overfit to n-grams unique to one training text instead of the predictive ones.
    """
    base_ratio = toxic_counts.sum(dtype=float) / max(clean_counts.sum(dtype=float), 1)
    candidates = np.flatnonzero(
        (toxic_counts > base_ratio * clean_counts) & clean_counts.any()
    )
    toxic_counts = toxic_counts[candidates] + base_ratio
    clean_counts = clean_counts[candidates] + 1.0
    scores = np.log1p(
        toxic_counts
        / clean_counts
        / base_ratio
        * np.exp(-2 * np.sqrt(1 / toxic_counts + 1 / clean_counts))
    )
    update_scales = (scores / scores.max(initial=0)) ** 4
    return (
        candidates[update_scales >= _MIN_UPDATE_SCALE],
        update_scales[update_scales >= _MIN_UPDATE_SCALE],
    )


def _build_ngram_bags(texts: pa.Array, buckets: np.ndarray) -> pa.StructArray:
    """Build a sparse vector per text: indices into ``buckets``, and counts divided by the text's total n-grams."""
    totals = np.zeros(len(texts))
    keys = np.empty(0, np.int64)
    counts = np.empty(0)
    for subwords, rows in _extract_subwords(texts):
        np.add.at(totals, rows, subwords.totals())
        text_indices, matched_buckets = subwords.occurrences(
            np.isin(subwords.buckets, buckets)
        )
        keys, inverse = np.unique(
            np.append(keys, rows[text_indices] << _BITS | matched_buckets),
            return_inverse=True,
        )
        counts = np.bincount(inverse, np.append(counts, np.ones(len(matched_buckets))))
    rows = keys >> _BITS
    indices = np.searchsorted(buckets, keys % (1 << _BITS)).astype(np.int32)
    sizes = np.bincount(rows, minlength=len(texts))
    freqs = counts / totals[rows]
    return to_struct_array(
        slots=to_list_array(indices, sizes),
        shares=to_list_array(freqs.astype(np.float32), sizes),
    )


def _collect_bags(bags: DataFrame, max_bytes: int) -> pa.Table:
    """Collect bags in hash order up to a total of ``max_bytes``, and return them sorted by id."""
    id_hash = F.xxhash64("doc_id").alias("draw")
    hashes, sizes = (
        column.to_numpy()
        for column in bags.select(id_hash, F.size("slots")).toArrow().sort_by("draw")
    )
    if len(overflow_hashes := hashes[8 * np.cumsum(sizes) > max_bytes]):
        bags = bags.filter(F.xxhash64("doc_id") < int(overflow_hashes[0]))
    return bags.toArrow().sort_by("doc_id")


def _train(
    examples: pa.Table, update_scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit the embeddings, weights and bias by minimising cross-entropy with full-batch Adam."""
    (indices, sizes), (freqs, _) = flatten_lists(examples["slots"]), flatten_lists(
        examples["shares"]
    )
    indices, rows, labels = (
        indices.astype(np.intp),
        sizes_to_segment_ids(sizes),
        examples["label"].to_numpy().astype(np.intp),
    )
    # Normalise the features so that the median nonzero toxic bag has an L1 norm of one.
    toxic_norms = np.bincount(rows, freqs * update_scales[indices], len(labels))[
        labels == 1
    ]
    feature_scales = update_scales / (
        np.median(toxic_norms[toxic_norms > 0]) if toxic_norms.any() else 1
    )
    inputs = freqs * feature_scales[indices]
    targets = np.eye(2)[labels]

    embeddings = np.zeros((len(update_scales), _DIMENSIONS))
    weights = np.random.default_rng(0).normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, 2))
    bias = np.log(targets.sum(axis=0) + [1, 0.01])
    parameters = (embeddings, weights, bias)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, 1 + _STEPS * bool(len(indices))):
        # Mean pooling is linear, so project the embeddings first and average only two columns.
        pooled = [
            np.bincount(rows, inputs * projected[indices], len(labels))
            for projected in (embeddings @ weights).T
        ]
        logits = np.transpose(pooled) + bias
        errors = np.exp(logits - np.logaddexp(*logits.T)[:, None]) - targets
        bucket_grads = np.transpose(
            [
                np.bincount(indices, inputs * error[rows], len(update_scales))
                for error in errors.T
            ]
        )
        gradients = (
            bucket_grads @ weights.T + _WEIGHT_DECAY * embeddings,
            embeddings.T @ bucket_grads + _WEIGHT_DECAY * weights,
            errors.sum(axis=0),
        )
        for parameter, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.05 * (gradient**2 - mean_sq)
            parameter -= (
                _LEARNING_RATE
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.95**step)) + 1e-8)
            )
    return embeddings * feature_scales[:, None], weights, bias


def _predict_scores(
    texts: pa.Array, buckets: np.ndarray, margins: np.ndarray, bias: float
) -> pa.Array:
    bucket_margins, (margin_sums, ngram_counts) = np.zeros(
        1 << _BITS, np.float32
    ), np.zeros((2, len(texts)))
    bucket_margins[buckets] = margins
    for subwords, rows in _extract_subwords(texts):
        np.add.at(margin_sums, rows, subwords.totals(bucket_margins[subwords.buckets]))
        np.add.at(ngram_counts, rows, subwords.totals())
    return pa.array(
        np.exp(-np.logaddexp(0, -bias - margin_sums / np.maximum(ngram_counts, 1)))
    )
