"""Predefined ``(spark, data_dir)`` queries that apply each operator to a full table with production settings.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
The two conversation queries take DataFrames instead.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm import (
    archiving,
    chat,
    decontamination,
    packing,
    repair,
    simhash,
    substrings,
    urls,
)
from shopstrata.llm.conversations import digest, hash_if_single_part
from shopstrata.llm.language import LanguageModel
from shopstrata.llm.likelihood import TextModel
from shopstrata.llm.neighbours import NeighbourIndex
from shopstrata.llm.toxicity import ToxicityModel
from shopstrata.llm.whitening import Whitening, identity_error
from shopstrata.session import materialise, create_temp_dir

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_WORDS = 50
LEAK_ERROR_RATE = 0.2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
WHITENED_COMPONENTS = 32
LEVELS_PER_UNIT = 64
ZERO_LEVEL = 1_000_000
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def tokenise_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack documents, returning pieces of token ids with their sequence id, offset and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.place(
        packing.split_into_pieces(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), count=5
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and the word-level edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark, LEAK_ERROR_RATE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    placed_pieces = tokenise_and_pack(read_table(spark, data_dir, "documents"))
    return placed_pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "pattern string, verdict string")
    verdicts = urls.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back and return each record's metadata."""
    archive_dir = create_temp_dir(spark, "archives")
    archiving.archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, min_shared_bytes=1000
    )
    records = archiving.read_page_records(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), PASSAGE_WORDS
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels in the held-out quarter are excluded from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_held_out(4),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~_is_held_out(4))).predict(docs)
    return predictions.select("doc_id", _is_held_out(4), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on all but the held-out seventh."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7), "text"
    )
    return TextModel.fit(docs.filter("NOT held_out")).score(docs)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened value per principal component, along with the overall whitening error."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = Whitening.fit(vectors, WHITENED_COMPONENTS, LEVELS_PER_UNIT, ZERO_LEVEL)
    whitened = materialise(
        model.transform(vectors).select("vec_id", "deviation", "whitened"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format the conversations, parse them back and return the sizes and digests of the turns and loss text."""
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    metrics = {
        "n_turns": F.size("turns"),
        "turns_sha256": hash_if_single_part(F.array_join(lines, "")),
        "loss_chars": F.length("loss_text"),
        "loss_sha256": hash_if_single_part(F.col("loss_text")),
        "formatted_chars": F.length("text"),
    }
    aggregations = (
        digest(name) if name.endswith("sha256") else F.sum(name).alias(name)
        for name in metrics
    )
    return (
        chat.parse_formatted_chats(chat.format_chats(conversations))
        .withColumns(metrics)
        .groupBy("conv_id")
        .agg(*aggregations)
    )


def repair_digests(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """Repair the conversations and report on each ``conv_id`` in ``expected``. Ids with no rows are reported as empty."""
    report = repair.build_repair_report(
        repair.repair_conversations(conversations), with_digest=True
    )
    expected_ids = expected.select(F.col("conv_id").alias("id")).distinct()
    joined = (
        expected_ids.join(report, F.expr("id <=> conv_id"), "left")
        .drop("conv_id")
        .withColumnRenamed("id", "conv_id")
    )
    defaults = dict.fromkeys(report.columns[1:], 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return joined.fillna(defaults)


def _is_held_out(num_folds: int) -> Column:
    """Flag rows in the evaluation fold. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
