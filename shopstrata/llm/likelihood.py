"""Score text likelihood with a hashed maximum-entropy language model and a unigram baseline.

Texts are tokenised by splitting on ASCII whitespace, lower-casing A to Z and appending an end token.
Tokens are identified by 64-bit hashes, which :mod:`shopstrata.llm.maxent` uses directly as both targets
and context, so training needs no vocabulary lookup. A slot's probability is divided among its tokens by
their exact counts, and one unknown token covers all out-of-vocabulary words. Probabilities sum to one.

Every training text contributes to the counts and the weights. The count table grows with the corpus and
stays distributed. Only the fixed-size weights and slot frequencies are collected or broadcast.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.arrays import to_binary_array, to_list_array
from shopstrata.llm.batches import map_texts, pieces, slice_by_bytes, to_struct_array
from shopstrata.llm.maxent import FEATURES, MaxEnt, tokens_to_slots
from shopstrata.llm.saving import load_arrays, save_arrays
from shopstrata.llm.sums import BLOCK_SCHEMA, split_into_blocks, collect_sums
from shopstrata.llm.words import raw_bytes, split_at_white_space
from shopstrata.operators.joins import unique_column_name
from shopstrata.session import materialise, get_shuffle_partitions

END_TOKEN, UNKNOWN_TOKEN = 0, -1

_LEARNING_RATE = 4
_INITIAL_EVIDENCE = 20
_CHUNK_BYTES = 1 << 20
_BLOCK_BYTES = 32 << 20
# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class TextModel:
    """Language model holding the training token ``counts`` (``token``, ``count``), their totals and the weights."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    maxent: MaxEnt

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 16,
        bits: int = 17,
        slot_bits: int = 20,
        mixes: int = 3,
        tokens_per_learner: int = 4_000_000,
    ) -> "TextModel":
        """Train on every ``text``, without truncation or deduplication. Null texts are treated as empty.

        Training uses iterative parameter mixing (McDonald et al., 2010). Texts are hash-partitioned into ``mixes``
        shards, and each shard is split among learners of about ``tokens_per_learner`` tokens. Learners take gradient
        steps from shared weights, and their updates, weighted by evidence, initialise the weights for the next shard.

        The softmax has ``classes`` outputs, each feature has ``2**bits`` rows of weights, and there are
        ``2**slot_bits`` slots: 33 MB in total by default. Training on an empty table gives every text probability one.
        """
        if classes < 2:
            raise ValueError("A softmax needs at least two classes.")
        with _eager_shuffle_cleanup(docs.sparkSession):
            # The counts are already partially aggregated, so another map-side combine would save little.
            partial_counts = (
                docs.select("text")
                .mapInArrow(_count_tokens, "token long, count long")
                .repartition("token")
            )
            counts = materialise(
                partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
                "counts",
            )
            total_tokens, distinct_tokens = counts.selectExpr(
                "zeroifnull(sum(count))", "count(*)"
            ).first()
            maxent = MaxEnt.from_frequencies(
                _slot_frequencies(counts, slot_bits), classes, bits
            )

            evidence = np.full(len(maxent.weights), _INITIAL_EVIDENCE, np.float32)
            hashed_docs = docs.select(
                "text", F.xxhash64("doc_id", "text").alias("draw")
            )
            for shard_id in range(mixes if total_tokens else 0):
                shard = hashed_docs.filter(F.pmod("draw", F.lit(mixes)) == shard_id)
                _merge_learner_updates(
                    shard,
                    maxent,
                    evidence,
                    learners=math.ceil(total_tokens / mixes / tokens_per_learner),
                )
        return cls(counts, total_tokens, distinct_tokens, maxent)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. Weights are written last, so an interrupted save cannot be loaded."""
        self.counts.write.parquet(f"{path}/counts")
        totals = [self.train_tokens, self.distinct_tokens]
        save_arrays(spark, f"{path}/arrays", totals=totals, **self.maxent._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        arrays = load_arrays(spark, f"{path}/arrays")
        maxent = MaxEnt(*(arrays[name] for name in MaxEnt._fields))
        return cls(
            spark.read.parquet(f"{path}/counts"), *arrays["totals"].tolist(), maxent
        )

    def score(self, docs: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is the same
        for a unigram model with add-one smoothing. A null or empty text is scored as just the end token, and an
        empty table returns no rows. Rows are scored independently of each other and of their IDs; other columns
        pass through unless they have one of those five names.

        Texts are processed in blocks of up to ``block_bytes`` plus one text. Each block looks up only its distinct
        tokens in the count table, so frequent tokens do not skew the join. Block size does not affect the results.
        """
        row_col, struct_col = (
            unique_column_name(docs, name) for name in ("row", "found")
        )
        encoded = map_texts(
            _dictionary_encode,
            "place long, codes binary, tokens array<long>",
            "text",
            size=block_bytes,
        )
        encoded_docs = (
            docs.withColumn(struct_col, encoded)
            .drop("text")
            .withColumn(row_col, F.monotonically_increasing_id())
        )
        encoded_docs = materialise(encoded_docs, "tokens", compression="zstd")

        texts = encoded_docs.select(
            F.col(row_col).alias("row"), f"{struct_col}.*"
        ).withColumn("block", F.expr("row - place"))
        block_tokens = texts.select(
            F.col("row").alias("block"), F.posexplode("tokens").alias("code", "token")
        )
        blocks = _group_by_block(texts.select("block", "row", "codes")).cogroup(
            _group_by_block(block_tokens.join(self.counts, "token"))
        )
        model = docs.sparkSession.sparkContext.broadcast(
            (self.train_tokens, self.distinct_tokens, *self.maxent)
        )
        scores = blocks.applyInArrow(
            lambda rows, counts: _score(rows, counts, *model.value),
            f"row long, {_SCORES_SCHEMA}",
        )

        scored = encoded_docs.drop(struct_col).join(
            scores.select("row", F.struct("*")).toDF(row_col, struct_col), row_col
        )
        return scored.withColumns(
            {name: F.col(struct_col)[name] for name in scores.columns[1:]}
        ).drop(row_col, struct_col)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts as one flat array, along with the token count of each text."""
    hashes = []
    words_per_text = np.zeros(len(texts), np.int64)
    for chunk, rows in pieces(texts, _CHUNK_BYTES):
        words = split_at_white_space(chunk, lower_ascii=True)
        hashes.append(words.hashes().view(np.int64))
        np.add.at(words_per_text, rows, words.per_text)
    hashes = np.concatenate(hashes)
    return np.insert(hashes, np.cumsum(words_per_text), END_TOKEN), words_per_text + 1


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it ends, instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (texts,) in slice_by_bytes(batch["text"], size=_BLOCK_BYTES):
            yield pa.record_batch(
                pa.array(tokenise(texts)[0]).value_counts().flatten(),
                ["token", "count"],
            )


def _slot_frequencies(counts: DataFrame, slot_bits: int) -> np.ndarray:
    """Sum the add-one smoothed token counts for each slot, including the unknown token."""
    slots = (
        counts.groupBy(F.shiftrightunsigned("token", 64 - slot_bits))
        .agg(F.expr("sum(count + 1)"))
        .toArrow()
    )
    frequencies = np.bincount(
        *(column.to_numpy() for column in slots), 1 << slot_bits
    ).astype(float)
    frequencies[tokens_to_slots(np.array([UNKNOWN_TOKEN]), slot_bits)] += 1
    return frequencies


def _merge_learner_updates(
    shard: DataFrame, maxent: MaxEnt, evidence: np.ndarray, learners: int
) -> None:
    """Train the learners on ``shard`` and merge their updates into the weights and ``evidence``, in place.

    A learner's update to a weight row is weighted by its total evidence for that row, as when combining
    Gaussian posteriors with a shared prior (Tresp, 2000). A row seen by only one learner therefore gets its
    full update, and a row seen often by all learners gets their mean update, however many learners there are.
    """
    broadcast_state = shard.sparkSession.sparkContext.broadcast(
        (tuple(maxent), evidence)
    )

    def train_learner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prior_model = MaxEnt(*broadcast_state.value[0])
        prior_evidence = broadcast_state.value[1]
        model = prior_model.copy()
        local_evidence = prior_evidence.copy()
        for batch in batches:
            for (texts,) in slice_by_bytes(batch["text"]):
                model.learn(*tokenise(texts), local_evidence, _LEARNING_RATE)
        by_feature = (
            np.split(array, len(FEATURES))
            for array in (
                model.weights,
                prior_model.weights,
                local_evidence,
                prior_evidence,
            )
        )
        for feature, (
            new_weights,
            old_weights,
            new_evidence,
            old_evidence,
        ) in enumerate(zip(*by_feature)):
            yield split_into_blocks(
                feature,
                np.column_stack(
                    [
                        (new_weights - old_weights) * new_evidence[:, None],
                        new_evidence - old_evidence,
                    ]
                ),
            )

    assigned = shard.withColumn("learner", F.pmod(F.hash("draw"), F.lit(learners)))
    sorted_docs = assigned.repartitionById(learners, "learner").sortWithinPartitions(
        "learner", "draw"
    )
    updates = sorted_docs.groupBy("learner").applyInArrow(train_learner, BLOCK_SCHEMA)
    sums = collect_sums(
        updates, len(FEATURES), (maxent.weights.size + evidence.size) // len(FEATURES)
    )
    broadcast_state.destroy()

    sums = sums.reshape(len(evidence), -1)
    evidence += sums[:, -1]
    sums /= evidence[:, None]
    maxent.weights[:] += sums[:, :-1]


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, partitioned by source partition ID. Blocks are few and large, so hashing would cause skew."""
    with_source = df.withColumn("source", F.shiftright("block", _ROW_BITS).cast("int"))
    return with_source.repartitionById(
        get_shuffle_partitions(df.sparkSession), "source"
    ).groupBy("source", "block")


def _dictionary_encode(texts: pa.Array) -> pa.StructArray:
    """Dictionary-encode the tokens of each text in a block, storing the dictionary on the block's first row."""
    tokens, tokens_per_text = tokenise(texts)
    encoded = pa.array(tokens).dictionary_encode()
    positions = np.arange(len(texts))
    return to_struct_array(
        place=positions,
        codes=to_binary_array(encoded.indices.to_numpy(), tokens_per_text),
        tokens=to_list_array(
            encoded.dictionary, (positions == 0) * len(encoded.dictionary)
        ),
    )


def _score(
    texts: pa.Table,
    known_tokens: pa.Table,
    train_tokens: int,
    distinct_tokens: int,
    *model_arrays: np.ndarray,
) -> pa.Table:
    maxent = MaxEnt(*model_arrays)
    known_codes = known_tokens["code"].to_numpy()
    # The last entry is the unknown-token fallback for all codes above the largest known code.
    tokens, counts = (
        np.full(known_codes.max(initial=-1) + 2, default)
        for default in (UNKNOWN_TOKEN, 0)
    )
    tokens[known_codes], counts[known_codes] = (
        known_tokens["token"].to_numpy(),
        known_tokens["count"].to_numpy(),
    )
    unigram_log_probs = np.log10((counts + 1) / (train_tokens + distinct_tokens + 1))

    def score_batch(encoded: pa.Array, row_ids: pa.Array) -> pa.RecordBatch:
        data, offsets = raw_bytes(encoded)
        codes = data.view(np.int32).clip(max=len(tokens) - 1)
        starts = offsets[:-1] // codes.itemsize
        tokens_per_text = np.diff(offsets) // codes.itemsize
        base_scores = np.add.reduceat(unigram_log_probs[codes], starts)
        results = {
            "row": row_ids,
            "n_tokens": tokens_per_text,
            "n_known": np.add.reduceat(counts[codes] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(row_ids), train_tokens),
            "base_score": base_scores,
            "score": base_scores
            + np.add.reduceat(maxent.log_gains(tokens[codes], tokens_per_text), starts)
            / math.log(10),
        }
        return pa.record_batch(results)

    columns = (texts[name].combine_chunks() for name in ("codes", "row"))
    return pa.Table.from_batches(
        [score_batch(*batch) for batch in slice_by_bytes(*columns)]
    )
