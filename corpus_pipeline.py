"""Turn raw documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage except the
last preserves its input columns, including any extra ones, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm import decontamination, queries, simhash, substrings
from shopstrata.operators.joins import unique_column_name
from shopstrata.session import SMALL_ARROW_BATCH_CONFIG, default_settings, materialise


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a stage to use small Arrow batches, unless the session already has a batch size configured.

    Sessions from ``get_or_create_session`` already have one, and :func:`run` sets one temporarily. Calling a stage
    directly in any other session leaves the setting in place, because the result is evaluated lazily.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SMALL_ARROW_BATCH_CONFIG.items():
            spark.conf.set(key, spark.conf.get(key, value))
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text only; null text is treated as empty.

    Long texts are scored in full, by averaging over all their words.
    """
    return queries.train_toxicity_model(spark, sf_dir).reject(
        docs, queries.TOXICITY_THRESHOLD
    )


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster.

    A long text gets a single fingerprint, computed from all its shingles.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars`` for changed rows.

    Long texts are searched in full. A document is dropped if all its words are removed. Documents with no words
    or no id are left unchanged. So are documents where the removal would leave a partial benchmark item, which
    the decontamination stage could no longer detect.
    """
    helper_cols = ("n_words", "n_removed", "removed_spans", "has_remnant")
    temp_names = {
        name: unique_column_name(docs, name)
        for name in docs.columns
        if name.lower() in helper_cols
    }
    original_col = unique_column_name(docs, "uncut")
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    deduped = substrings.remove_repeats(
        docs.withColumnsRenamed(temp_names), queries.PASSAGE_WORDS, keep_as=original_col
    )
    # sample(1.0) keeps every row but blocks predicate pushdown, which would recompute the removal for the filter.
    result = deduped.sample(1.0, seed=0).filter("n_removed = 0 OR n_removed < n_words")
    result = decontamination.mark_residual_leaks(
        result, original_col, benchmark, queries.LEAK_ERROR_RATE
    )
    result = result.withColumn(
        "text",
        F.when(F.col("has_remnant"), F.col(original_col)).otherwise(F.col("text")),
    )
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars",
            F.expr("if(n_removed > 0 AND NOT has_remnant, length(text), n_chars)"),
        )
    return result.drop(*helper_cols, original_col).toDF(*docs.columns)


@in_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item at any position, regardless of document length.

    Each row is checked independently; null and empty texts are kept.
    """
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.LEAK_ERROR_RATE
    )


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    Every row is packed, including duplicates. A null or empty text yields only the end token, and a long text
    spans as many sequences as needed.
    """
    return queries.tokenise_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory.

    The session configuration is restored afterwards.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with default_settings(spark, SMALL_ARROW_BATCH_CONFIG):
        for name, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
