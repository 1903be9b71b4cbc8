"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from shopstrata.operators import rfm
from shopstrata.operators.maintenance import merge_order_changes
from shopstrata.plans import streams, streams_sql
from shopstrata.session import CHECKPOINT_DIR_KEY
from shopstrata.sources.shop import Export
from shopstrata.sources.warehouse import Warehouse
from shopstrata.streaming import orders, scores
from shopstrata.streaming.intake import IngestedTable
from shopstrata.streaming.sink import IncrementalTable
from shopstrata.streaming.standing import join_static
from shopstrata.tables import (
    COUNT,
    CUSTOMERS,
    ID,
    LOOKUP_RESPONSES,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    Field,
    Table,
)
from tests import worked_example
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    rows_per_task,
    get_scan_metrics,
    settings,
    stopping_at_commit,
    write_export,
)

STREAMED_TABLES = {
    streams.stream_rfm_metrics: [ORDERS],
    streams.stream_rfm_snapshot: [ORDER_CHANGES],
    streams.stream_order_state: [ORDER_CHANGES],
    streams.stream_order_activity: [ORDER_CHANGES],
    streams.stream_order_totals: [ORDERS, ORDER_LINES],
    streams.stream_city_sales: [ORDER_LINES],
    streams.stream_product_enrichment: [LOOKUP_RESPONSES],
}


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_matches_sql_after_out_of_order_batches_and_replay(spark, tmp_path, query):
    tables = generate_edge_case_tables(seed=2)
    shuffled = {
        table: random.Random(0).sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[query]
    }
    output_dir = str(tmp_path / "warehouse")

    export_dir = write_export(
        tmp_path, tables | {table: rows[::2] for table, rows in shuffled.items()}
    )
    query(spark, export_dir, output_dir)

    # Stop after the second batch is committed but before Spark checkpoints it, forcing a replay on restart.
    write_export(tmp_path, {table: rows[1::2] for table, rows in shuffled.items()})
    with stopping_at_commit(output_dir, committed=True):
        query(spark, export_dir, output_dir)

    assert_matches_sql(
        query(spark, export_dir, output_dir),
        getattr(streams_sql, query.__name__.upper()),
        export_dir,
    )


@pytest.mark.parametrize("sink_had_committed", [True, False])
def test_replayed_order_batch_is_ingested_exactly_once(
    spark, tmp_path, warehouse, sink_had_committed
):
    tables = generate_edge_case_tables(seed=2)
    shuffled = random.Random(0).sample(tables[ORDERS.batch], len(tables[ORDERS.batch]))
    export_dir = write_export(tmp_path, tables | {ORDERS.batch: shuffled[::2]})
    streams.stream_order_quarantine(spark, export_dir, warehouse.root)
    write_export(tmp_path, {ORDERS.batch: shuffled[1::2]})
    streams.stream_order_quarantine(spark, export_dir, warehouse.root)

    # Delete the second batch's commit log entries to simulate a crash after its data files were written.
    ingested = IngestedTable(warehouse, ORDERS)
    log_dirs = [
        f"{warehouse.root}/checkpoints/landed_orders/commits",
        f"{ingested.folder}/_spark_metadata",
    ]
    for log_dir in log_dirs[: 1 if sink_had_committed else 2]:
        for filename in ("1", ".1.crc"):
            Path(log_dir, filename).unlink()
    visible_rows = shuffled if sink_had_committed else shuffled[::2]
    assert ingested.landed().count() + ingested.quarantined().count() == len(
        visible_rows
    )

    replayed_df = streams.stream_order_quarantine(spark, export_dir, warehouse.root)
    assert_matches_sql(replayed_df, streams_sql.STREAM_ORDER_QUARANTINE, export_dir)
    input_rows = {row[0]: row for row in shuffled}
    assert all(
        tuple(row) == tuple(input_rows[row.row_no])
        for row in ingested.quarantined().drop("reason").collect()
    )
    assert warehouse.current().number == 0


def test_streaming_ingestion_supports_other_batch_tables(spark, tmp_path, warehouse):
    # The names and addresses are synthetic.
    emails = {1: "new@shop.test", 2: "new@shop.test", 3: "C1@shop.test ", 4: None}
    rows = [
        (row_no, None, "Roy", "Ana", email, None, "East", None, "2030-01-31")
        for row_no, email in emails.items()
    ]
    shop = Export(
        spark, write_export(tmp_path, worked_example.TABLES | {CUSTOMERS.batch: rows})
    )
    ingested = IngestedTable(warehouse, CUSTOMERS)
    assert (
        ingested.landed().isEmpty()
        and ingested.quarantined().schema == CUSTOMERS.quarantine.schema
    )

    ingested.follow(shop.stream(CUSTOMERS.batch), shop).awaitTermination()
    assert collect_sorted_rows(ingested.landed().select("row_no", "signup_date")) == [
        (row_no, worked_example.AS_OF) for row_no in (1, 2)
    ]
    assert collect_sorted_rows(ingested.quarantined()) == [
        (*rows[2], "unique"),
        (*rows[3], "not_null"),
    ]


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    order_rows = worked_example.TABLES[ORDERS]
    shop = Export(spark, write_export(tmp_path, {ORDERS: order_rows[:2]}))
    query = scores.start_buyer_measures_stream(
        shop.stream(ORDERS), warehouse, every="100 milliseconds"
    )
    try:
        frequencies = []
        for new_rows in (order_rows[2:3], order_rows[3:5]):
            write_export(tmp_path, {ORDERS: new_rows})
            query.processAllAvailable()
            measures_df = scores.BUYER_MEASURES.read(warehouse.current())
            frequencies.append(
                collect_sorted_rows(measures_df.select("customer_id", "frequency"))
            )
    finally:
        query.stop()
    assert frequencies == [[(1, 3)], [(1, 4), (2, 1)]]


def test_stream_relists_commits_only_after_concurrent_commit(
    spark, tmp_path, warehouse
):
    order_rows = worked_example.TABLES[ORDERS]
    shop = Export(spark, write_export(tmp_path, {ORDERS: order_rows[:1]}))
    with patch.object(warehouse, "change", wraps=warehouse.change) as change_spy:
        query = scores.start_buyer_measures_stream(
            shop.stream(ORDERS), warehouse, every="100 milliseconds"
        )
        try:
            for index in (1, 2, 3):
                query.processAllAvailable()
                if index == 2:
                    Warehouse(spark, warehouse.root).publish({"report": spark.range(1)})
                write_export(tmp_path, {ORDERS: [order_rows[index]]})
            query.processAllAvailable()
        finally:
            query.stop()
    assert change_spy.call_count == 2
    assert "report" in warehouse.current().table_names
    assert collect_sorted_rows(
        scores.BUYER_MEASURES.read(warehouse.current()).select("frequency")
    ) == [(4,)]


def test_city_sales_reloads_static_tables_on_restart(spark, tmp_path, warehouse):
    tables = worked_example.TABLES
    export_dir = write_export(
        tmp_path,
        tables
        | {ORDER_LINES: [(1, 1, 1, 1, 10), (2, 50, 1, 20, 10), (3, 13, 1, 5, 10)]},
    )
    assert collect_sorted_rows(
        streams.stream_city_sales(spark, export_dir, warehouse.root)
    ) == [("East", 1, "Bath", 1, 10)]

    new_customer = (
        10,
        "Last10",
        "First10",
        "c10@shop.test",
        None,
        "EAST",
        None,
        worked_example.AS_OF,
    )
    new_order = (50, 10, worked_example.AS_OF, 200, "pending")
    new_lines = [(4, 50, 1, 300, 10), (5, 50, 99, 7, 10)]
    write_export(
        tmp_path,
        {CUSTOMERS: [new_customer], ORDERS: [new_order], ORDER_LINES: new_lines},
    )
    with stopping_at_commit(warehouse.root, committed=False):
        streams.stream_city_sales(spark, export_dir, warehouse.root)
    assert collect_sorted_rows(
        streams.stream_city_sales(spark, export_dir, warehouse.root)
    ) == [("EAST", 1, "Bath", 301, 3010)]


def test_city_sales_joins_bucketed_tables_instead_of_source_tables(
    spark, example, warehouse
):
    with settings(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        query = orders.start_city_sales_stream(
            example.stream(ORDER_LINES), example, warehouse
        )
        query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert set(re.findall(r"shop_\w+", plan)) == {"shop_order_lines"}
    assert "StateStoreSave" in plan and plan.count("Bucketed: true") == 2
    # The batch is sorted and shuffled per join, then shuffled for the aggregation. The bucketed tables need neither.
    assert (plan.count("Sort ["), plan.count("Exchange")) == (2, 3)


def test_static_join_distributes_skewed_and_null_keys_across_buckets(spark):
    batch_df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END key"
    )
    static_df = spark.range(4000).selectExpr("id key", "id * 2 doubled")
    with settings(spark, NO_BROADCAST_CONFIG | {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_static(
            batch_df,
            static_df,
            "key",
            "left",
            spread_by="id",
            profile=batch_df.dropna(),
        )
        with rows_per_task(spark) as max_task_rows:
            actual_rows = collect_sorted_rows(joined_df)
    assert actual_rows == collect_sorted_rows(batch_df.join(static_df, "key", "left"))
    assert max(max_task_rows) < 0.12 * len(actual_rows)


@pytest.mark.parametrize(
    "name", ["stream_order_quarantine", "stream_city_sales", "stream_rfm_snapshot"]
)
def test_stream_removes_temp_dirs_and_restores_config(
    spark, awkward_export, warehouse, tmp_path, name
):
    checkpoint_dir = tmp_path / "shared"
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(checkpoint_dir)}):
            original_config = spark.conf.getAll
            getattr(streams, name)(spark, awkward_export, warehouse.root)
            assert spark.conf.getAll == original_config
    assert list(checkpoint_dir.iterdir()) == []


@pytest.mark.parametrize(
    ("summed", "expected"), [((), [(0, 3), (1, 4)]), (("amount",), [(0, 4), (1, 6)])]
)
def test_upsert_with_compaction_is_idempotent_on_replay(
    spark, warehouse, summed, expected
):
    table = Table("sums", Field("key", ID), Field("amount", COUNT))
    sink = IncrementalTable(table, keys=("key",), summed=summed, most_parts=2)
    for batch_id in (0, 1, 2, 2, 3, 3):
        with warehouse.change() as txn:
            sink.upsert(
                txn,
                make_df(spark, sink.table, [(batch_id % 2, batch_id + 1)]),
                batch_id,
            )

    version = warehouse.current()
    assert collect_sorted_rows(sink.read(version)) == expected
    assert len(version.parts(version.table("sums_updates"))) == 2


def test_compaction_bounds_part_count_over_many_batches(spark, warehouse):
    sink = IncrementalTable(
        Table("sums", Field("key", ID), Field("amount", COUNT)),
        keys=("key",),
        summed=("amount",),
    )
    txn = warehouse.change()
    for batch_id in range(100):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        with txn:
            sink.upsert(txn, batch_df.selectExpr("id % 2 key", "id amount"), batch_id)
        assert len(txn.parts(txn.table("sums_updates"))) <= sink.most_parts

    assert collect_sorted_rows(sink.read(warehouse.current())) == [(0, 2450), (1, 2500)]


def test_changed_order_lookup_prunes_static_order_partitions(
    spark, tmp_path, warehouse
):
    order_exprs = [
        "pmod(hash(id), 9000) customer_id",
        "date_add(DATE '2029-01-01', int(id / 200)) order_date",
    ]
    static_df = spark.range(64_000).selectExpr(
        "id * id order_id", *order_exprs, "id % 90 total_amount", "'shipped' status"
    )
    # 1,000 changes: new orders, updates and deletes of the most recent orders, and three changes to old orders.
    ids_df = spark.range(63_503, 64_500).union(spark.range(500, 60_000, 20_000))
    changes_df = ids_df.selectExpr(
        "id change_id",
        "if(id % 7 = 0, 'delete', 'update') op",
        "id * id order_id",
        *order_exprs,
    )
    changes_df = changes_df.selectExpr(
        "*",
        "5 total_amount",
        "'pending' status",
        "now() changed_at",
        "now() received_at",
    )
    changes_df.to(ORDER_CHANGES.schema).write.parquet(
        str(tmp_path / "order_changes.parquet")
    )
    static_df = static_df.to(ORDERS.schema)
    shop = Export(spark, str(tmp_path))
    scans = []

    def changed_orders_spy(*dfs):
        result_df = original_changed_orders(*dfs)
        assert "dynamicpruningexpression(order_range" in get_executed_plan(result_df)
        scans.extend(get_scan_metrics(result_df, scores.STANDING_ORDERS.name))
        return result_df

    original_changed_orders = scores.changed_orders
    with patch.object(scores, "changed_orders", changed_orders_spy), settings(
        spark, NO_BROADCAST_CONFIG
    ):
        query = scores.start_scores_stream(
            shop.stream(ORDER_CHANGES),
            static_df,
            warehouse,
            worked_example.AS_OF,
            ranges=64,
        )
        query.awaitTermination()

    assert [scan["numFiles"] for scan in scans] == [4]
    assert len(warehouse.read(scores.STANDING_ORDERS).inputFiles()) == 64
    expected_df = rfm.build_snapshot(
        merge_order_changes(static_df, shop.order_changes), worked_example.AS_OF
    )
    assert collect_sorted_rows(
        scores.current_scores(warehouse.current())
    ) == collect_sorted_rows(expected_df)
