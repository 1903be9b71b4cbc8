"""Find the minimum-cost edits that make roles match the grammar ``(s?(ua)+)?`` of system, user and assistant.

Turns are encoded as a *shape*, one character each: the role's initial (``x`` for any other role), uppercase if
the text is truncated, or ``-`` for a turn that must be deleted. The shape is aligned with the valid role strings
of each feasible length (Wagner and Fischer, 1974). The best cost so far prunes the candidate lengths and limits
each DP table to a diagonal band (Ukkonen, 1985). Ties are broken by the lexicographically smallest audit string.

This takes cubic time, so a long shape is aligned in blocks, once for each pair of preceding and final roles.
The last role is the grammar's only state, so chaining the blocks is exact and takes linear time.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from typing import NamedTuple

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

#: Grammar states: the last role seen (empty at the start), and the accepting state of a complete conversation.
_LAST_ROLES, _ENDED = ("", "s", "u", "a"), "."
_TURNS_PER_BLOCK = 10
# Pruning bound: a continuation from one state costs at most this much more from any other state.
_MAX_COST_GAP = 2 * INSERT_COST + DELETE_COST


class Edits(NamedTuple):
    """An edit script. ``audit`` holds the initials of Keep, Rerole, Delete and Insert; ``roles``, the output roles."""

    cost: float
    audit: str
    roles: str

    def then(self, other: "Edits") -> "Edits":
        return Edits(
            self.cost + other.cost, self.audit + other.audit, self.roles + other.roles
        )


_INFEASIBLE_EDITS = Edits(math.inf, "", "")


class Aligner:
    """Aligns shapes block by block, caching the result for each block."""

    def __init__(self) -> None:
        self._cheapest = cache(cheapest_edits)

    def options(self, shape: str, is_first: bool, is_last: bool) -> list[tuple]:
        """Return a part's best :class:`Edits` for each pair of preceding and final roles, sorted by audit string.

        A part that is both the first and the last of its conversation has exactly one option.
        """
        retained = shape.replace("-", "")
        blocks = [
            retained[start : start + _TURNS_PER_BLOCK]
            for start in range(0, len(retained) or 1, _TURNS_PER_BLOCK)
        ]
        candidates = []
        for before in _LAST_ROLES[: 1 if is_first else None]:
            frontier = {before: Edits(0, "", "")}
            for block_num, block in enumerate(blocks, 1):
                frontier = self._extended(
                    frontier,
                    block,
                    [_ENDED] if is_last and block_num == len(blocks) else _LAST_ROLES,
                )
            candidates += (
                (*_add_forced_deletes(edits, shape), before, after)
                for after, edits in frontier.items()
            )
        return sorted(candidates, key=lambda option: option[1])

    def _extended(
        self, frontier: dict[str, Edits], block: str, end_states: Sequence[str]
    ) -> dict[str, Edits]:
        best = {
            end: min(
                frontier[role].then(self._cheapest(block, role, end))
                for role in frontier
            )
            for end in end_states
        }
        max_cost = min(best.values()).cost + _MAX_COST_GAP
        return {end: edits for end, edits in best.items() if edits.cost <= max_cost}


def find_min_cost_path(parts: Sequence[Sequence[dict]]) -> list[int]:
    """Return the index of each part's first option (``cost``, ``before``, ``after``) that minimises the total cost."""
    remaining_cost, choices = {_ENDED: 0}, []
    for options in reversed(parts):
        totals = (
            (option["cost"] + remaining_cost.get(option["after"], math.inf), i)
            for i, option in enumerate(options)
        )
        best = {
            options[i]["before"]: (total, i)
            for total, i in sorted(totals, reverse=True)
        }
        remaining_cost = {role: total for role, (total, _) in best.items()}
        choices.append(best)
    role, path = "", []
    for options, best in zip(parts, reversed(choices)):
        path.append(best[role][1])
        role = options[path[-1]]["after"]
    return path


def cheapest_edits(shape: str, before: str = "", after: str = _ENDED) -> Edits:
    """Return the minimum-cost edits from state ``before`` to state ``after``. The shape must not contain ``-``."""
    # A truncated turn always costs at least its penalty, so deleting it adds only the difference.
    base_cost = TRUNCATED_COST * sum(map(str.isupper, shape))
    delete_costs = list(
        accumulate(
            sorted(DELETE_COST - TRUNCATED_COST * turn.isupper() for turn in shape),
            initial=0,
        )
    )

    def lower_bound(delta: int) -> float:
        return (
            INSERT_COST * delta
            if delta >= 0
            else delete_costs[-delta] if -delta < len(delete_costs) else math.inf
        )

    best = _INFEASIBLE_EDITS
    for delta in sorted(range(-len(shape), len(shape) + 3), key=lower_bound):
        if base_cost + lower_bound(delta) > best.cost:
            break
        for target in _generate_valid_targets(len(shape) + delta, before, after):
            diagonals = range(-len(shape), len(target) + 1)
            band = [
                diag
                for diag in diagonals
                if base_cost + lower_bound(diag) + lower_bound(delta - diag)
                <= best.cost
            ]
            best = min(best, _align(shape, target, band, may_append=after == _ENDED))
    return best


def _generate_valid_targets(length: int, before: str, after: str) -> Iterator[str]:
    """Yield the role strings of the given length that the grammar allows between the two states."""
    prefixes = ["a"] if before == "u" else [""] if before or not length else ["", "s"]
    for target in ((prefix + "ua" * length)[:length] for prefix in prefixes):
        if (before + target)[-1:] in (("", "a") if after == _ENDED else (after,)):
            yield target


def _align(shape: str, target: str, band: Sequence[int], may_append: bool) -> Edits:
    """Fill the banded DP table of remaining costs, and trace the optimal path with the smallest audit string.

    An insert between two blocks belongs to the later one, so only the last block may have trailing inserts.
    """

    def iter_transitions(
        i: int, j: int
    ) -> Iterator[tuple[float, str, tuple[int, int]]]:
        actual = shape[i : i + 1]
        expected = target[j : j + 1]
        is_match = actual.lower() == expected
        can_create = expected in ("u", "a")
        penalty = TRUNCATED_COST * actual.isupper()
        for allowed, cost, edit, cell in (
            (actual, DELETE_COST, "D", (i + 1, j)),
            (can_create and (actual or may_append), INSERT_COST, "I", (i, j + 1)),
            (actual and is_match, penalty, "K", (i + 1, j + 1)),
            (actual and can_create, REROLE_COST + penalty, "R", (i + 1, j + 1)),
        ):
            if allowed and cell in dp_table:
                yield cost + dp_table[cell][0], edit, cell

    dp_table = {(len(shape), len(target)): (0, "", None)}
    for i in reversed(range(len(shape) + 1)):
        for j in (i + diag for diag in reversed(band)):
            if 0 <= j <= len(target) and (
                transition := min(iter_transitions(i, j), default=None)
            ):
                dp_table[i, j] = transition
    if (cell := (0, 0)) not in dp_table:
        return _INFEASIBLE_EDITS
    audit = ""
    while cell:
        _, edit, cell = dp_table[cell]
        audit += edit
    return Edits(dp_table[0, 0][0], audit, target)


def _add_forced_deletes(edits: Edits, shape: str) -> Edits:
    """Add a delete for each ``-`` turn. Deletes precede inserts at the same position, since D sorts before I."""
    delete_runs = iter(re.split("[^-]", shape))
    audit = next(delete_runs) + "".join(
        edit if edit == "I" else edit + next(delete_runs) for edit in edits.audit
    )
    return Edits(
        edits.cost + DELETE_COST * shape.count("-"),
        audit.replace("-", "D"),
        edits.roles,
    )
