import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, In, Not, StringEndsWith

from shopstrata.llm.archiving import archive_pages, read_page_records, restore_pages
from shopstrata.llm.warc_format import encode_record, gzip_member
from shopstrata.llm.warc_source import WarcReader, qualify_path, read_warc
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = pa.schema(
    [("record_type", pa.string()), ("page_id", pa.int64()), ("payload", pa.binary())]
)
RANDOM_BYTES = random.Random(0).randbytes(200_000)
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "members with lengths": lambda records: b"".join(
        gzip_member(record, 6) for record in records
    ),
    "whole file": lambda records: gzip.compress(b"".join(records)),
}


def make_warc_record(
    record_type: str,
    page_id,
    block: bytes,
    content_type: str = "application/http; msgtype=response",
) -> bytes:
    return encode_record(
        {
            "WARC-Type": record_type,
            "WARC-Page-Id": page_id,
            "Content-Type": content_type,
        },
        block,
    )


# Synthetic crawl data for the tests.
CRAWL_RECORDS = [
    make_warc_record(
        "warcinfo", None, b"software: none\r\n", "application/warc-fields"
    ),
    make_warc_record("response", 1, b"HTTP/1.1 404 Gone\r\n\r\n" + RANDOM_BYTES),
    make_warc_record(
        "response",
        2,
        b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
    ),
    make_warc_record(
        "response",
        3,
        b"HTTP/1.1 200 OK\r\ncontent-encoding:\r\n gzip\r\n\r\n"
        + gzip.compress(b"zipped"),
    ),
    make_warc_record(
        "resource",
        "four",
        make_warc_record("response", 5, b"inner"),
        "application/warc",
    ),
    make_warc_record("revisit", 6, b""),
]
EXPECTED_ROWS = [
    ("warcinfo", None, b"software: none\r\n"),
    ("response", 1, RANDOM_BYTES),
    ("response", 2, b"abc"),
    ("response", 3, b"zipped"),
    ("resource", None, make_warc_record("response", 5, b"inner")),
    ("revisit", 6, b""),
]


def make_random_records(count: int) -> list[bytes]:
    return [
        make_warc_record(
            "resource",
            page_id,
            RANDOM_BYTES[page_id * 1000 : (page_id + 1) * 1000],
            "image/png",
        )
        for page_id in range(count)
    ]


def scan_warc(path: Path, *predicates, shape=RECORD_SCHEMA, **options) -> list[tuple]:
    reader = WarcReader(shape, {"path": str(path), **options})
    assert list(reader.pushFilters(list(predicates))) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_reads_and_filters_records_in_every_archive_format(tmp_path, packing):
    (tmp_path / "crawl").write_bytes(ARCHIVE_ENCODERS[packing](CRAWL_RECORDS))
    assert scan_warc(tmp_path) == EXPECTED_ROWS
    assert scan_warc(tmp_path, Not(EqualTo(("record_type",), "response"))) == [
        EXPECTED_ROWS[0],
        *EXPECTED_ROWS[4:],
    ]
    assert scan_warc(tmp_path, Not(In(("page_id",), (1, 3)))) == [
        EXPECTED_ROWS[2],
        EXPECTED_ROWS[5],
    ]
    assert scan_warc(tmp_path, Not(In(("page_id",), (1, None)))) == []


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_truncated_file_raises_unless_on_damage_is_skip(tmp_path, packing):
    (tmp_path / "crawl").write_bytes(ARCHIVE_ENCODERS[packing](CRAWL_RECORDS)[:100_000])
    for predicates in ([], [EqualTo(("page_id",), 6)]):
        with pytest.raises(ValueError, match="crawl: The archive ends inside a record"):
            scan_warc(tmp_path, *predicates)
    assert scan_warc(tmp_path, on_damage="skip") == EXPECTED_ROWS[:1]


def test_filtered_or_pruned_payload_is_not_decompressed(tmp_path):
    # Deliberately corrupt one payload in a way that only decompression can detect.
    archive = bytearray(ARCHIVE_ENCODERS["members with lengths"](CRAWL_RECORDS))
    archive[100_000] ^= 0xFF
    (tmp_path / "crawl").write_bytes(archive)
    assert (
        scan_warc(tmp_path, EqualTo(("record_type",), "revisit")) == EXPECTED_ROWS[5:]
    )
    assert scan_warc(tmp_path, shape=RECORD_SCHEMA.remove(2)) == [
        row[:2] for row in EXPECTED_ROWS
    ]
    with pytest.raises(ValueError, match="damaged"):
        scan_warc(tmp_path)


def test_files_are_packed_into_partitions_by_size_and_pruned_by_name(tmp_path):
    for name, size in {"a": 500, "b": 60, "c": 50, "d": 40, "_unfinished": 1}.items():
        (tmp_path / name).write_bytes(b"\n" * size)
    reader = WarcReader(
        RECORD_SCHEMA, {"path": str(tmp_path), "partition_bytes": "100"}
    )
    file_names = [
        [Path(split.path).name for split in partition.value]
        for partition in reader.partitions()
    ]
    assert file_names == [["a"], ["b"], ["c", "d"]]
    reader.pushFilters([StringEndsWith(("file",), "/c")])
    assert [partition.value for partition in reader.partitions()] == [
        [(str(tmp_path / "c"), 0, 50)]
    ]


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
@pytest.mark.parametrize("partition_bytes", [97, 65_536, 200_100])
def test_split_file_yields_each_record_exactly_once(tmp_path, packing, partition_bytes):
    (tmp_path / "crawl.warc.gz").write_bytes(
        ARCHIVE_ENCODERS[packing](2 * CRAWL_RECORDS)
    )
    assert scan_warc(tmp_path, partition_bytes=partition_bytes) == 2 * EXPECTED_ROWS
    assert (
        scan_warc(tmp_path, EqualTo(("page_id",), 6), partition_bytes=partition_bytes)
        == 2 * EXPECTED_ROWS[5:]
    )


def test_file_can_be_split_at_any_byte_offset(tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        ARCHIVE_ENCODERS["members"](CRAWL_RECORDS[2:])
    )
    assert scan_warc(tmp_path, partition_bytes=1) == EXPECTED_ROWS[2:]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("inner_records", [3, 200])
def test_nested_archive_is_not_mistaken_for_split_boundary(
    tmp_path, level, inner_records
):
    inner_archive = ARCHIVE_ENCODERS["members"](make_random_records(inner_records))
    outer_archive = b"".join(
        gzip.compress(
            make_warc_record("resource", page_id, inner_archive, "application/gzip"),
            level,
        )
        for page_id in range(3)
    )
    assert level > 0 or inner_archive[:1000] in outer_archive
    (tmp_path / "crawl.warc.gz").write_bytes(outer_archive)
    assert scan_warc(tmp_path, partition_bytes=1500) == [
        ("resource", page_id, inner_archive) for page_id in range(3)
    ]


def test_corruption_is_detected_across_file_splits(tmp_path):
    # Deliberately corrupt one payload.
    archive = bytearray(ARCHIVE_ENCODERS["members"](make_random_records(200)))
    archive[archive.index(RANDOM_BYTES[100_500:100_510])] ^= 0xFF
    (tmp_path / "crawl.warc.gz").write_bytes(archive)
    with pytest.raises(ValueError, match="damaged"):
        scan_warc(tmp_path, partition_bytes=10_000)
    assert scan_warc(tmp_path, partition_bytes=10_000, on_damage="skip") == scan_warc(
        tmp_path, on_damage="skip"
    )


def test_large_file_is_split_evenly_across_partitions(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        ARCHIVE_ENCODERS["members"](make_random_records(200))
    )
    records_df = read_warc(spark, str(tmp_path), "page_id long", partition_bytes=30_000)
    page_ids, partition_ids = zip(
        *collect_sorted_rows(records_df.selectExpr("page_id", "spark_partition_id()"))
    )
    assert sorted(page_ids) == list(range(200))
    assert max(map(partition_ids.count, partition_ids)) <= 30


def test_header_predicates_are_pushed_down(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(ARCHIVE_ENCODERS["members"](CRAWL_RECORDS))
    filtered_df = read_warc(
        spark, str(tmp_path), where="record_type = 'response' AND http_status < 400"
    ).select("payload")
    assert collect_sorted_rows(filtered_df) == [(b"abc",), (b"zipped",)]
    assert "Filter " not in get_executed_plan(filtered_df)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(CRAWL_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.filter("record_type = 'revisit'").count() == 1
    assert records_df.count() == 6
    assert (
        records_df.filter("record_type = 'revisit'")
        .union(records_df.filter("record_type = 'response'"))
        .count()
        == 4
    )


def test_archive_round_trip_preserves_pages_and_deduplicates_large_payloads(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(0, 200_000) + "\r\n\r\nWARC/1.1\r\n"
    pages = [
        (1, "a", large_html),
        *2 * [(9, "b", large_html)],
        (None, "c", large_html),
        (2, "d", small_html),
        (3, "e", small_html),
    ]
    pages += [(4, "f", ""), (5, "g", long_html)]
    edge_case_pages = [(6, None, None), (7, "h\r\nWARC-Type: x", "")]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages + edge_case_pages), "digest", "block"
    )
    archive_pages(pages_df, archive_dir := str(tmp_path / "with space"), file_bytes=600)

    metadata_df = read_page_records(spark, archive_dir).drop("url", "payload")
    assert collect_sorted_rows(metadata_df) == sort_rows(
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        + (("revisit", 9) if page_id in (1, None) else ("response", None))
        for page_id, _, html in [*pages, (6, "", ""), (7, "", "")]
    )
    expected_pages = [*pages, (6, "about:blank", ""), (7, "h%0D%0AWARC-Type: x", "")]
    assert collect_sorted_rows(restore_pages(spark, archive_dir)) == sort_rows(
        expected_pages
    )
    decompressed_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(archive_dir).iterdir()
    )
    assert decompressed_bytes.count(large_html.encode()) == 2


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert read_page_records(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(
    "location, default, expected",
    [
        ("/user/x/ck", "hdfs://names:8020", "hdfs://names:8020/user/x/ck"),
        ("hdfs:/ck/a", "hdfs://names:8020/", "hdfs://names:8020/ck/a"),
        ("hdfs://other/ck", "hdfs://names:8020", "hdfs://other/ck"),
        ("file:/mnt/a b", "hdfs://names:8020", "file:///mnt/a b"),
        ("/mnt/a:b", "file:///", "file:///mnt/a:b"),
        ("s3a://bucket/ck", "file:///", "s3://bucket/ck"),
    ],
)
def test_paths_are_qualified_against_default_filesystem(location, default, expected):
    # The hosts and bucket are placeholders; no connections are made.
    assert qualify_path(location, default) == expected


@pytest.mark.parametrize(
    "location, default",
    [("other:/ck", "file:///"), ("hdfs:/ck", "file:///"), ("ck", "hdfs://n")],
)
def test_unresolvable_path_raises_instead_of_falling_back_to_local(location, default):
    with pytest.raises(ValueError, match=location):
        qualify_path(location, default)


def test_data_source_uses_session_default_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "other://cluster")
    with pytest.raises(Exception, match="cannot be reached by other:"):
        read_warc(session, str(tmp_path)).count()
