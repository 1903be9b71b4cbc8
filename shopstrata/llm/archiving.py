"""Store web pages as WARC records, deduplicating large payloads."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.warc_source import read_warc, write_warc
from shopstrata.operators.joins import lookup_join
from shopstrata.session import materialise

# The WARC 1.1 profile URI for revisits of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_RECORD_SCHEMA = (
    "page_id long, target_uri string, record_type string, refers_to_page_id long, "
    "payload_digest string, http_content_length long, payload binary"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_shared_bytes: int = 1000,
    captured_at: datetime | None = None,
    **options
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``), with the UTF-8 encoded html as its payload.

    Among identical payloads of at least ``min_shared_bytes``, the one with the largest id is a ``response``,
    and the others are ``revisit`` records that refer to it and have no payload. Rows that tie for that id
    are all responses, and null ids sort first. A null html is written as empty and a null url as
    ``about:blank``. Other columns are ignored, and empty input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha1("payload"))
    by_digest = df.filter(F.length("payload") >= min_shared_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    duplicates = materialise(duplicates.drop("copies"), "shared")
    df = lookup_join(df, duplicates, "digest", "left", spread_by="page_id")

    is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(warc_date, "page_id").alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, _record_id(warc_date, "original")).alias("refers_to"),
        "page_id",
        F.when(is_revisit, F.col("original")).alias("refers_to_page_id"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, path, **options)


def read_page_records(
    spark: SparkSession,
    path: str,
    record_types: Sequence[str] = ("response", "revisit"),
) -> DataFrame:
    """Read the output of :func:`archive_pages`: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full payload. For a response they are
    computed from the bytes read; for a revisit, whose ``payload`` is null, they come from the headers.
    """
    records = read_warc(
        spark, path, _PAGE_RECORD_SCHEMA, where=F.col("record_type").isin(*record_types)
    )
    records = records.withColumn(
        "payload", F.expr("if(record_type = 'response', payload, NULL)")
    )
    return records.selectExpr(
        "page_id",
        "target_uri AS url",
        "nvl(length(payload), http_content_length) AS payload_bytes",
        "nvl(sha1(payload), substring_index(payload_digest, ':', -1)) AS payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
        "payload",
    )


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return the archived pages (``page_id``, ``url``, ``html``), resolving each revisit to its response's payload."""
    responses, revisits = (
        read_page_records(spark, path, [record_type])
        for record_type in ("response", "revisit")
    )
    revisits = materialise(revisits, "revisits")
    payloads = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = payloads.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved = lookup_join(
        revisits.drop("payload"),
        payloads,
        "payload_digest",
        "left",
        spread_by="page_id",
    )
    return responses.unionByName(resolved).selectExpr(
        "page_id", "url", "cast(payload AS string) html"
    )


def _record_id(warc_date: str, id_column: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id and a retried task writes the same ids."""
    digest = F.md5(F.concat_ws(" ", F.lit(warc_date), id_column, "digest"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
