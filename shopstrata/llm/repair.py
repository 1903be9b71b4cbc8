"""Repair the structure of conversations: an optional system turn, then alternating user and assistant turns.

A turn has at most one fault, the first that applies. It is ``blank`` if its text is only ASCII whitespace,
a ``duplicate`` if an earlier turn has the same role and text, and ``truncated`` unless it ends in ``.``, ``!`` or
``?``. Blank and duplicate turns are always dropped. :mod:`shopstrata.llm.alignment` finds the remaining edits at
minimum cost. It receives one character per turn, so the texts stay in the JVM during a repair. Roles are
identified by their first letter.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.alignment import Aligner, find_min_cost_path
from shopstrata.llm.conversations import (
    TURNS_PER_PART,
    conversation_key,
    split_into_parts,
)

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_OPTIONS_SCHEMA = "array<struct<cost: long, audit: string, roles: string, before: string, after: string>>"
_OPTION_ARROW_TYPE = pa.struct(
    {"cost": pa.int64()}
    | dict.fromkeys(("audit", "roles", "before", "after"), pa.string())
)


def repair_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the repaired ``turns``, ``audit``, ``cost`` and ``findings`` for each ``conv_id`` and ``part``.

    A repaired turn has its original ``turn`` number, ``role``, ``text`` and the ``edit`` that produced it; an inserted
    turn has a null number and empty text. The findings hold each input turn's ``turn``, ``initial`` and ``fault``.

    See :func:`split_into_parts` for how nulls, ties, duplicate rows and extra columns are handled. A null text is
    blank, a null role is never valid, and a repeated row is a duplicate. Long texts are compared in full, and empty
    input returns no rows. The parts of a long conversation are aligned in parallel without affecting the result.
    """
    parts = split_into_parts(turns_df, turns_per_part)
    single_part = _align_parts(
        parts.filter("parts = 1").withColumn(
            "said_before", F.lit(None).cast("array<int>")
        )
    )
    multi_part = _align_parts(
        _mark_cross_part_duplicates(
            parts.filter("parts > 1").select("*", conversation_key())
        )
    )
    selected = single_part.withColumn("choice", F.lit(0)).unionByName(
        multi_part.join(_choices(multi_part), ["key", "part"]).drop("key")
    )
    selected = selected.withColumn("edits", F.col("options")[F.col("choice")])
    return selected.select(
        "conv_id",
        "part",
        "parts",
        _apply_edits().alias("turns"),
        "edits.audit",
        "edits.cost",
        "findings",
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, ``turn`` (renumbered from 0), ``role``, ``text`` and ``edit``."""
    keyed = repaired.select("*", conversation_key())
    turn_count = F.size("turns")
    turn_offset = (
        F.sum(turn_count).over(Window.partitionBy("key").orderBy("part")) - turn_count
    )
    part_offsets = keyed.filter("parts > 1").select(
        "key", "part", turn_offset.alias("start")
    )
    multi_part = keyed.filter("parts > 1").join(part_offsets, ["key", "part"])
    parts = (
        keyed.filter("parts = 1").withColumn("start", F.lit(0)).unionByName(multi_part)
    )
    turns = parts.select(
        "conv_id", "start", F.posexplode("turns").alias("place", "said")
    )
    return turns.selectExpr(
        "conv_id", "start + place turn", "said.role", "said.text", "said.edit"
    )


def build_repair_report(repaired: DataFrame, with_digest: bool = False) -> DataFrame:
    """Summarise each conversation: counts of ``gaps``, ``FAULTS`` and ``illegal`` role pairs, ``cost`` and ``audit``.

    Gaps are the turn numbers missing between the first and last turn. ``with_digest`` adds ``repaired_sha256``,
    computed over one ``role:text`` line per repaired turn. Multi-part conversations are hashed incrementally, so
    their full text is never held in memory.
    """
    findings = F.col("findings")
    adjacent_pairs = F.arrays_zip(
        findings.alias("earlier"), F.slice(findings, 2, F.size(findings)).alias("later")
    )
    pair_metrics = {"gaps": _count_missing_turns, "illegal": _flag_illegal_pair}

    def sum_within_part(metric: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            adjacent_pairs,
            F.expr("0L"),
            lambda acc, pair: acc + metric(pair.earlier, pair.later),
        )

    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)),
        "\n",
    )
    parts = repaired.withColumns(
        {
            fault: F.size(findings) - F.size(F.array_remove(findings.fault, fault))
            for fault in FAULTS
        }
        | {name: sum_within_part(metric) for name, metric in pair_metrics.items()}
        | {"first": findings[0], "last": F.element_at(findings, -1)}
        | {"hash": F.when(F.col("parts") == 1, F.sha2(lines, 256))}
    )
    parts = parts.withColumn(
        "previous", F.lag("last").over(Window.partitionBy("conv_id").orderBy("part"))
    )
    metrics_with_boundaries = {
        name: F.col(name) + metric(F.col("previous"), F.col("first"))
        for name, metric in pair_metrics.items()
    }
    agg_exprs = [
        F.sum(name).alias(name) for name in ("gaps", *FAULTS, "illegal", "cost")
    ]
    agg_exprs.append(F.expr("listagg(audit) WITHIN GROUP (ORDER BY part) audit"))
    conversations = parts.withColumns(metrics_with_boundaries).groupBy("conv_id")
    if not with_digest:
        return conversations.agg(*agg_exprs)

    digests = _streamed_digests(repaired.filter("parts > 1"), lines)
    report = conversations.agg(*agg_exprs, F.max("hash").alias("hash")).join(
        digests, F.expr("conv_id <=> id"), "left"
    )
    return report.withColumn("repaired_sha256", F.coalesce("hash", "streamed")).drop(
        "hash", *digests.columns
    )


def _streamed_digests(parts: DataFrame, lines: Column) -> DataFrame:
    """Return each conversation's ``id`` and, as ``streamed``, the SHA-256 of the ``lines`` of its non-empty parts.

    SHA-256 is sequential, so one task must process a conversation's parts in order. Spark sorts them on disk,
    and the task holds one batch at a time.
    """

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
            hasher, separator = hashlib.sha256(), b""
            for text in filter(len, (scalar.as_buffer() for _, scalar in conv_rows)):
                hasher.update(separator)
                hasher.update(text)
                separator = b"\n"
            yield pa.record_batch(
                {"id": pa.repeat(conv_id, 1), "streamed": [hasher.hexdigest()]}
            )

    texts = parts.select(F.col("conv_id").alias("id"), "part", lines.alias("streamed"))
    sorted_texts = (
        texts.repartition("id").sortWithinPartitions("id", "part").drop("part")
    )
    return sorted_texts.mapInArrow(hash_conversations, sorted_texts.schema)


def _count_missing_turns(earlier: Column, later: Column) -> Column:
    return F.greatest(later.turn - earlier.turn - 1, F.lit(0))


def _flag_illegal_pair(earlier: Column, later: Column) -> Column:
    return F.when(
        ~F.concat(earlier.initial, later.initial).isin("su", "ua", "au"), 1
    ).otherwise(0)


def _mark_cross_part_duplicates(parts: DataFrame) -> DataFrame:
    """Add the positions where a part first duplicates a turn from an earlier part. Texts are compared by SHA-256."""
    turns = parts.select("key", "part", F.posexplode("turns").alias("place", "said"))
    turns = turns.withColumns(
        {"role": F.col("said.role"), "hash": F.sha2("said.text", 256)}
    )
    first_occurrences = turns.groupBy("key", "part", "role", "hash").agg(
        F.min("place").alias("place")
    )
    earliest_part = F.min("part").over(Window.partitionBy("key", "role", "hash"))
    duplicates = (
        first_occurrences.withColumn("earliest", earliest_part)
        .filter("part > earliest")
        .groupBy("key", "part")
    )
    return parts.join(
        duplicates.agg(F.collect_list("place").alias("said_before")),
        ["key", "part"],
        "left",
    )


def _align_parts(parts: DataFrame) -> DataFrame:
    """Add each part's ``findings`` and repair ``options``."""

    def validate_turn(turn: Column, index: Column) -> Column:
        last_char = F.right(F.rtrim(turn.text, F.lit(_WHITE_SPACE)), F.lit(1))
        is_duplicate = (
            F.array_position("said", turn.dropFields("turn")) <= index
        ) | F.array_contains("said_before", index)
        fault = (
            F.when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(".", "!", "?"), "truncated")
        )
        return F.struct(
            turn.turn.alias("turn"),
            F.left(turn.role, F.lit(1)).alias("initial"),
            fault.alias("fault"),
        )

    def encode_finding(finding: Column) -> Column:
        initial = F.when(
            finding.initial.isin("s", "u", "a"), finding.initial
        ).otherwise("x")
        return (
            F.when(finding.fault.isNull(), initial)
            .when(finding.fault == "truncated", F.upper(initial))
            .otherwise("-")
        )

    parts = parts.withColumn(
        "said", F.transform("turns", lambda turn: turn.dropFields("turn"))
    )
    parts = parts.withColumn("findings", F.transform("turns", validate_turn)).drop(
        "said", "said_before"
    )
    shape = F.array_join(F.transform("findings", encode_finding), "")
    align_udf = F.arrow_udf(_compute_repair_options, _OPTIONS_SCHEMA)
    return parts.withColumn(
        "options", align_udf(shape, F.expr("part = 0"), F.expr("part = parts - 1"))
    )


def _compute_repair_options(
    shapes: pa.Array, opens: pa.Array, closes: pa.Array
) -> pa.Array:
    parts = list(zip(shapes.to_pylist(), opens.to_pylist(), closes.to_pylist()))
    aligner = Aligner()
    part_to_index = {part: index for index, part in enumerate(dict.fromkeys(parts))}
    return pa.array(
        [aligner.options(*part) for part in part_to_index], pa.list_(_OPTION_ARROW_TYPE)
    ).take([*map(part_to_index.get, parts)])


def _choices(parts: DataFrame) -> DataFrame:
    """Return the index of each part's selected option as ``choice``. Only a dozen costs per part are aggregated."""

    def find_min_cost_paths(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_min_cost_path(conversation.as_py())
                for conversation in conversations
            ],
            pa.list_(pa.int32()),
        )

    costs = F.struct(
        "part",
        F.transform(
            "options", lambda option: option.dropFields("audit", "roles")
        ).alias("costs"),
    )
    conversation_costs = parts.groupBy("key").agg(
        F.sort_array(F.collect_list(costs)).costs.alias("costs")
    )
    paths = conversation_costs.select(
        "key", F.arrow_udf(find_min_cost_paths, "array<int>")("costs").alias("route")
    )
    return paths.select("key", F.posexplode_outer("route").alias("part", "choice"))


def _apply_edits() -> Column:
    """Return an expression that applies ``edits`` to ``turns``."""

    def attach_source_turn(edit: Column, index: Column) -> Column:
        source_index = F.length(F.replace(F.left("edits.audit", index), F.lit("I")))
        return F.struct(
            edit.alias("edit"),
            F.when(edit != "I", F.get("turns", source_index)).alias("was"),
        )

    def build_repaired_turn(step: Column, index: Column) -> Column:
        new_role = F.when(
            F.substring("edits.roles", index + 1, 1) == "u", "user"
        ).otherwise("assistant")
        role = F.when(step.edit == "K", step.was.role).otherwise(new_role)
        text = F.coalesce(step.was.text, F.lit(""))
        return F.struct(
            step.was.turn.alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step.edit.alias("edit"),
        )

    steps = F.transform(F.split("edits.audit", ""), attach_source_turn)
    return F.transform(
        F.filter(steps, lambda step: step.edit != "D"), build_repaired_turn
    )
