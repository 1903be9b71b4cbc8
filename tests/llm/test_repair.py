"""Conversation repair tests. All conversations are synthetic and deliberately corrupted."""

import random
import re
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.alignment import Aligner, cheapest_edits
from shopstrata.llm.queries import repair_digests
from shopstrata.llm.repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from shopstrata.session import default_settings, materialise
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TURNS_SCHEMA,
    sha256,
    group_turns_by_conversation,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    make_df,
    sort_rows,
    collect_rows,
    collect_sorted_rows,
)

ROLES = {"u": "user", "a": "assistant"}


def list_candidate_edits(role_code: str) -> list[tuple[int, str, str]]:
    """Return (cost, edit code, resulting role initial) for each possible edit of a turn."""
    penalty = 3 * role_code.isupper()
    non_delete_edits = [
        (penalty, "K", role_code.lower()),
        (3 + penalty, "R", "u"),
        (3 + penalty, "R", "a"),
    ]
    return [(4, "D", ""), *non_delete_edits * (role_code != "-")]


def inserts(max_inserts: int) -> list[tuple[int, str, str]]:
    role_sequences = (
        "".join(roles)
        for count in range(max_inserts + 1)
        for roles in product("ua", repeat=count)
    )
    return [(3 * len(roles), "I" * len(roles), roles) for roles in role_sequences]


def joined(steps) -> tuple[int, str, str]:
    costs, edits, roles = zip(*steps)
    return sum(costs), "".join(edits), "".join(roles)


def reference_edits(role_codes: str) -> tuple[int, str, str]:
    """Find the minimum-cost edits by extending valid prefixes turn by turn, keeping the best per final role."""
    best = [(0, "", "")]
    for role_code in role_codes:
        candidates = sorted(
            map(joined, product(best, inserts(2), list_candidate_edits(role_code))),
            reverse=True,
        )
        best = {
            edits[2][-1:]: edits
            for edits in candidates
            if re.fullmatch("s?(ua)*u?", edits[2])
        }.values()
    return min(
        edits
        for edits in map(joined, product(best, inserts(2)))
        if re.fullmatch("(s?(ua)+)?", edits[2])
    )


def reference_report(conv_id: int | None, turns: list[tuple]) -> tuple:
    defects, role_codes = [], ""
    for index, (_, role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        initial = role[0] if role[:1] in ("s", "u", "a") else "x"
        is_duplicate = (role, text) in [turn[1:] for turn in turns[:index]]
        defects.append(
            "blank"
            if not last_char
            else "duplicate" if is_duplicate else "truncated" * (last_char not in ".!?")
        )
        role_codes += {"": initial, "truncated": initial.upper()}.get(defects[-1], "-")

    (cost, audit, roles), lines = reference_edits(role_codes), []
    input_turns, initials = iter(turns), iter(roles)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(input_turns)
        if edit != "D":
            initial = next(initials)
            lines.append(f"{role if edit == 'K' else ROLES[initial]}:{text}")

    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
        for previous, current in pairwise(turns)
    )
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        conv_id,
        gaps,
        *defect_counts,
        invalid_transitions,
        cost,
        audit,
        sha256("\n".join(lines)),
    )


@pytest.mark.parametrize("length", range(4))
def test_short_sequence_alignment_matches_brute_force(length):
    aligner = Aligner()
    for role_codes in map("".join, product("suaxSA-", repeat=length)):
        edit_paths = product(
            *(
                steps
                for role_code in role_codes
                for steps in (inserts(1), list_candidate_edits(role_code))
            ),
            inserts(2),
        )
        best = min(
            edits
            for edits in map(joined, edit_paths)
            if re.fullmatch("(s?(ua)+)?", edits[2])
        )
        assert (
            [option[:3] for option in aligner.options(role_codes, True, True)]
            == [best]
            == [reference_edits(role_codes)]
        )


@settings(deadline=None, database=None)
@given(st.text("uuuaaasxUAS-", max_size=45))
def test_blockwise_and_banded_alignment_match_reference(role_codes):
    assert Aligner().options(role_codes, True, True)[0][:3] == reference_edits(
        role_codes
    )
    assert cheapest_edits(
        retained_codes := role_codes.replace("-", "")
    ) == reference_edits(retained_codes)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello! \n"),
        (1, 3, "user", "Hello?"),
        (1, 6, "user", "And then"),
        (1, 7, "assistant", " \t"),
    ]
    repaired_df = repair_conversations(make_df(spark, TURNS_SCHEMA, rows))
    assert collect_rows(repaired_df.selectExpr("inline(turns)")) == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (2, "assistant", "Hello! \n", "R"),
    ]
    assert collect_rows(build_repair_report(repaired_df)) == [
        (1, 2, 1, 1, 1, 3, 15, "KKRDDD")
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_reports_match_reference_with_and_without_splitting(spark, turns_per_part):
    rng = random.Random(0)
    roles = [*4 * ["user", "assistant"], "system", "tool", "admin", "User", "", None]
    texts = [
        *(
            f"Line {number}{suffix}"
            for number in range(40)
            for suffix in ("", ".", "?", "!\r\n")
        ),
        *EDGE_CASE_TEXTS,
    ]
    conv_ids = (rng.choice([None, *range(1, 13), index]) for index in range(900))
    rows = [
        (conv_id, index // 2, rng.choice(roles), rng.choice(texts))
        for index, conv_id in enumerate(conv_ids)
    ]
    rows += [*rows[:20], (1, None, "user", "First."), (0, None, None, None)]
    rows += [
        *((-1, turn, "user", "") for turn in range(20)),
        (-1, 20, "system", "Late."),
        (-1, 21, "user", "Why?"),
    ]

    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows),
        "key",
        "turns",
        "part",
        "said",
        "options",
        "position",
    )
    report_df = build_repair_report(
        repair_conversations(turns_df, turns_per_part), with_digest=True
    )
    assert collect_sorted_rows(report_df) == sort_rows(
        reference_report(*conversation)
        for conversation in group_turns_by_conversation(rows).items()
    )


def test_long_conversation_digest_is_streamed_across_batches_and_empty_parts(spark):
    turns = [
        (turn, ROLES["ua"[turn % 2]], "" if 4 <= turn < 8 else f"Lïne {turn}.")
        for turn in range(14)
    ]
    rows = [
        *((conv_id, *turn) for conv_id in (None, 1) for turn in turns),
        *((2, n, "user", "") for n in range(6)),
    ]
    repaired_df = materialise(
        repair_conversations(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=4),
        "repaired",
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        report_df = build_repair_report(repaired_df, with_digest=True)
        assert collect_sorted_rows(report_df) == sort_rows(
            reference_report(*conversation)
            for conversation in group_turns_by_conversation(rows).items()
        )
        assert "collect_list" not in get_executed_plan(report_df)


def test_repaired_turns_are_numbered_consecutively_and_alternate_roles_across_parts(
    spark,
):
    rows = [
        *((None, turn, "user", f"Line {turn}.") for turn in range(9)),
        (2, 5, "assistant", "Alone."),
    ]
    actual = collect_sorted_rows(
        explode_repaired_turns(
            repair_conversations(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=4)
        )
    )
    assert [row[:3] for row in actual[:-2]] == [
        (None, turn, ROLES["ua"[turn % 2]]) for turn in range(10)
    ]
    assert [row[3] for row in actual if row[3]] == [row[3] for row in rows]
    assert actual[-2:] == [(2, 0, "user", "", "I"), (2, 1, "assistant", "Alone.", "K")]


def test_missing_conversation_is_reported_as_empty(spark):
    empty_df = make_df(spark, TURNS_SCHEMA, [])
    expected_ids_df = make_df(spark, "conv_id long", [(4,), (4,)])
    assert repair_conversations(empty_df).count() == 0
    assert collect_rows(repair_digests(empty_df, expected_ids_df)) == [
        (4, 0, 0, 0, 0, 0, 0, "", sha256(""))
    ]
