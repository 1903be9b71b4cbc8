from pyspark.sql import functions as F

import corpus_pipeline
from shopstrata.llm.queries import read_table
from shopstrata.session import SMALL_ARROW_BATCH_CONFIG, materialise
from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def iter_stage_results(spark, docs, export_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs := materialise(stage(spark, docs, export_dir), name))


def test_each_stage_processes_previous_stage_output(spark, medium_export):
    benchmark_text = (
        read_table(spark, medium_export, "benchmark")
        .orderBy(F.length("text"))
        .first()
        .text
    )
    labelled_df = read_table(spark, medium_export, "documents").join(
        read_table(spark, medium_export, "labels"), "doc_id"
    )
    toxic_text = (
        labelled_df.filter("toxic = 1 AND lang = 'en'").orderBy("doc_id").first().text
    )
    original = generate_text(1, 30_000)
    passage = generate_text(2, 60)
    texts = [
        (1, original),
        (2, toxic_text),
        (3, original + " more"),
        (4, f"{generate_text(4, 200)} {passage}"),
        *2 * [(5, f"{passage}\n{generate_text(5, 200)}")],
        (6, f"{generate_text(6, 100)} {benchmark_text}"),
        (7, " ".join(original.split()[100:200])),
        (8, None),
        (9, ""),
        (None, generate_text(10, 80)),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "identity",
        "N_words",
        "n_removed",
        "leaks",
        "length",
    )
    *filtered_dfs, packed_df = iter_stage_results(spark, docs, medium_export)

    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]
        for df in filtered_dfs
    ] == [
        [None, 1, 3, 4, 5, 5, 6, 7, 8, 9],
        [None, 1, 4, 5, 6, 7, 8],
        [None, 1, 4, 5, 6, 8],
        [None, 1, 4, 5, 8],
    ]
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    remaining_text = generate_text(5, 200)
    assert collect_sorted_rows(filtered_dfs[-1].filter("doc_id = 5")) == [
        (5, remaining_text, None, None, len(remaining_text), *docs.columns[5:])
    ]
    assert collect_sorted_rows(
        packed_df.select("doc_id").distinct()
    ) == collect_sorted_rows(filtered_dfs[-1].select("doc_id"))


def test_passage_deduplication_does_not_mask_benchmark_leaks(spark, tmp_path):
    boilerplate = generate_text(1, 60)
    benchmark_text = generate_text(2, 59)
    export_dir = str(tmp_path)
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{export_dir}/benchmark.parquet"
    )
    first_text = f"{boilerplate} {' '.join(benchmark_text.split()[:15])}"
    unique_text = generate_text(3, 30)
    rows = [
        (1, first_text),
        (2, f"{boilerplate} {benchmark_text}"),
        (3, f"{benchmark_text} {unique_text}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "uncut", "has_remnant")

    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, export_dir)
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, deduplicated_df, export_dir
    )
    assert collect_sorted_rows(decontaminated_df) == [
        (1, first_text, *docs.columns[2:]),
        (3, unique_text, *docs.columns[2:]),
    ]


def test_all_stages_handle_empty_input(spark, small_export):
    assert [
        df.count()
        for df in iter_stage_results(
            spark, make_df(spark, DOCUMENTS_SCHEMA, []), small_export
        )
    ] == 5 * [0]


def test_pipeline_packs_most_documents_and_leaves_session_config_unchanged(
    spark, small_export
):
    session = spark.newSession()
    for key in SMALL_ARROW_BATCH_CONFIG:
        session.conf.unset(key)
    original_config = session.conf.getAll
    packed_df = corpus_pipeline.run(session, small_export)
    assert session.conf.getAll == original_config
    retention_rate = (
        packed_df.select("doc_id").distinct().count()
        / read_table(spark, small_export, "documents").count()
    )
    assert 0.7 < retention_rate < 0.95
    assert packed_df.filter(
        "length(ids) <> 4 * length OR offset + length > 4096"
    ).isEmpty()
