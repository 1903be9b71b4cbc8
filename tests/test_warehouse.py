from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstrata.sources.warehouse import ConcurrentWriteError, Warehouse
from shopstrata.tables import ID, ORDERS, Field, Table
from tests.support import collect_sorted_rows

LEFT = Table("left_ids", Field("id", ID))
RIGHT = Table("right_ids", Field("id", ID))


def ids(rows) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(rows)]


def one_part_per_id(rows, folder: str) -> None:
    rows.withColumn("part", F.col("id")).write.partitionBy("part").parquet(folder)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.orders.schema == ORDERS.schema
    assert warehouse.orders.isEmpty()


def test_writes_are_visible_only_after_commit(spark, warehouse):
    txn = warehouse.change()
    txn.replace({LEFT: spark.range(2)})
    assert (ids(txn.read(LEFT)), ids(warehouse.read(LEFT))) == ([0, 1], [])

    txn.commit()
    assert ids(Warehouse(spark, warehouse.root).read(LEFT)) == [0, 1]


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace({LEFT: spark.range(1), RIGHT: spark.range(1)})
    failing_df = spark.range(9).select(
        F.expr("if(id = 8, raise_error('disk full'), id) id")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace({LEFT: spark.range(5), RIGHT: failing_df})

    assert (ids(warehouse.read(LEFT)), ids(warehouse.read(RIGHT))) == ([0], [0])


def test_overwriting_part_preserves_other_parts(spark, warehouse):
    for part, df in [
        ("a", spark.range(2)),
        ("b", spark.range(5, 6)),
        ("a", spark.range(1)),
    ]:
        with warehouse.change() as txn:
            txn.put(LEFT, df, part)

    assert ids(warehouse.read(LEFT)) == [0, 5]
    assert ids(warehouse.read(LEFT, ["b", "absent"])) == [5]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    warehouse.replace({LEFT: spark.range(3)})
    snapshot_df = warehouse.read(LEFT)
    warehouse.replace({LEFT: snapshot_df.filter("id > 0")})
    assert (ids(snapshot_df), ids(warehouse.read(LEFT))) == ([0, 1, 2], [1, 2])


def test_stale_commit_raises_concurrent_write_error(spark, warehouse):
    stale_txn = warehouse.change()
    stale_txn.replace({LEFT: spark.range(9)})
    warehouse.replace({LEFT: spark.range(1)})
    with pytest.raises(ConcurrentWriteError):
        stale_txn.commit()
    assert ids(warehouse.read(LEFT)) == [0]


def test_replaced_and_uncommitted_folders_are_listed_as_unused(spark, warehouse):
    assert warehouse.unused_folders() == []
    warehouse.replace({LEFT: spark.range(1)})
    (replaced_folder,) = warehouse.current().parts(LEFT)["base"]
    with warehouse.change() as txn:
        txn.drop(LEFT)
        txn.put_split(LEFT, spark.range(2), one_part_per_id)
    uncommitted_txn = warehouse.change()
    uncommitted_txn.put(RIGHT, spark.range(1), "late")

    assert warehouse.unused_folders() == [
        replaced_folder,
        *uncommitted_txn.parts(RIGHT)["late"],
    ]


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, warehouse):
    warehouse.replace({LEFT: spark.range(1)})
    for file in Path(warehouse.root).glob("tables/*/*/*.parquet"):
        # Deliberately corrupt the file with arbitrary bytes.
        file.write_bytes(b"this is no Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read(LEFT).collect()


def test_published_results_preserve_sort_order_and_register_as_views(spark, warehouse):
    warehouse.publish({"countdown": spark.range(100).orderBy(F.desc("id"))})
    warehouse.register_views()
    files = sorted(spark.table("countdown").inputFiles())
    assert [
        row.id for file in files for row in spark.read.parquet(file).collect()
    ] == list(range(99, -1, -1))


def test_reads_tolerate_unrelated_and_pruned_commit_log_files(spark, warehouse):
    for num_rows in (1, 2, 3):
        warehouse.replace({LEFT: spark.range(num_rows)})
    commits_dir = Path(warehouse.root) / "commits"
    (commits_dir / "notes.txt").touch()
    assert ids(warehouse.read(LEFT)) == [0, 1, 2]

    for old_commit in sorted(commits_dir.glob("0*.json"))[:2]:
        old_commit.unlink()
    assert (warehouse.current().number, ids(warehouse.read(LEFT))) == (3, [0, 1, 2])
