"""Test that repeated passages are deduplicated within each task where possible, without missing any duplicates."""

import pyarrow as pa

from shopstrata.llm import substrings
from tests.llm.samples import documents, generate_text
from tests.support import collect_sorted_rows, settings

ROWS_PER_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_record_batch(*rows: tuple[str, int, int]) -> pa.RecordBatch:
    struct_type = pa.struct(
        [("text", pa.string()), ("owner", pa.int64()), ("variant", pa.int32())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))


def test_task_emits_common_passage_once_across_batches():
    passage = generate_text(0, 50)
    batches = [
        make_record_batch((passage, first_id, 0), (passage, first_id + 1, 0))
        for first_id in range(0, 200, 2)
    ]
    occurrences = pa.Table.from_batches(
        substrings._emit_occurrences(iter(batches), length=50, window=50)
    )
    assert sorted(occurrences["owner"].to_pylist()) == list(range(200))
    assert len(occurrences["hash"].unique()) == 200


def test_shared_spans_include_all_variants_of_duplicate_id_across_tasks(spark):
    # The texts differ only in their last word, so they have the same seed.
    text_a, text_b = (f"{generate_text(0, 49)} {suffix}" for suffix in ("one", "other"))
    task_batches = [
        make_record_batch((text_a, 1, 10), (text_b, 2, 20)),
        make_record_batch((text_b, 1, 20)),
    ]
    output_batches = [
        output
        for batch in task_batches
        for output in substrings._emit_occurrences(iter([batch]), length=13, window=50)
    ]
    shared_spans_df = substrings._find_shared_spans(
        spark.createDataFrame(pa.Table.from_batches(output_batches))
    )
    assert collect_sorted_rows(shared_spans_df.select("owner", "variant")) == [
        (1, 10),
        (1, 20),
        (2, 20),
    ]


def test_only_smallest_id_keeps_passage_regardless_of_batch(spark):
    doc_ids = [(i * 37) % 101 for i in range(1, 101)]
    docs_df = documents(
        spark,
        [
            (doc_id, f"before{doc_id} {generate_text(0, 60)} after{doc_id}")
            for doc_id in doc_ids
        ],
    )
    with settings(spark, {ROWS_PER_BATCH_KEY: "3"}):
        removed_counts = collect_sorted_rows(
            substrings.remove_repeats(docs_df).select("doc_id", "n_removed")
        )
    assert removed_counts == [(1, 0), *((doc_id, 60) for doc_id in range(2, 101))]
