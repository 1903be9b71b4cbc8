"""Exact quantile buckets without a global sort.

Splitting rows into five buckets by rank does not need every rank. It needs only the four rows at
the bucket boundaries, the *cut points*; every other row is bucketed by comparing it with those.

The cut points are found by iterative histogram refinement, with minimal shuffling:

1. Rows are counted into bins of nearby values. The bin that contains a cut's rank is its *bracket*.
2. While a bracket is large, only its rows are counted again, into finer bins: by value, or by id
   once they all have the same value.
3. The few remaining rows are sorted, and the cut point is the one at the target rank.

Each task pre-aggregates its own rows, and no task sorts more than about ``MAX_SORT_ROWS`` bins or
rows per cut, regardless of group size or the number of ties. Measures must be non-null integers.
Ties are broken by a numeric id that is unique within a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.session import materialise

QUINTILES = 5

_BIN_BITS = 16
MAX_SORT_ROWS = 1 << _BIN_BITS

_CUT_POINTS_SQL = "sort_array(collect_list(struct(measure, cut, (low AS value, first_id AS id) AS point))).point"


@dataclass(frozen=True)
class CutRule:
    """Rule for dividing ranks 1 to ``population`` into buckets.

    ``last_rank`` is a SQL expression for the last rank of bucket ``cut`` out of ``buckets``.
    """

    last_rank: str
    reverses_lone_row: bool

    def reversed_score(self, bucket_col: str) -> Column:
        """Return the score for measures where lower is better: 5 for bucket 1, and so on."""
        inverted = QUINTILES + 1 - F.col(bucket_col)
        return (
            inverted
            if self.reverses_lone_row
            else F.when(F.col("population") == 1, 1).otherwise(inverted)
        )


# SQL's NTILE: equal sizes, with the remainder in the first buckets. Seven rows get 1 1 2 2 3 4 5.
EQUAL_COUNT = CutRule(
    "cut * (population div buckets) + least(cut, population % buckets)", True
)
# Edges interpolated between the first and the last rank. Seven rows get 1 1 2 3 4 5 5.
INTERPOLATED = CutRule("cut * (population - 1) div buckets + 1", False)


@dataclass(frozen=True)
class GroupSpec:
    """The grouping columns within which rows are ranked.

    Set ``few`` when the number of groups does not grow with the data, as with a list of dates.
    Per-group statistics are then broadcast directly; otherwise their size is checked first.
    """

    columns: tuple[str, ...] = ()
    few: bool = False

    def hold(self, stats: DataFrame) -> DataFrame:
        """Materialise statistics with a fixed number of rows per group, so they are computed only once."""
        return (
            stats.sparkSession.createDataFrame(stats.toArrow())
            if self.few
            else materialise(stats, "groups")
        )

    def attach(
        self, df: DataFrame, stats: DataFrame, spread_by: str, *extra_keys: str
    ) -> DataFrame:
        """Join statistics materialised by :meth:`hold` to all rows of their group."""
        join_keys = [*self.columns, *extra_keys]
        if self.few:
            return df.join(F.broadcast(stats), join_keys)
        return lookup_join(df, stats, join_keys, spread_by=spread_by)


WHOLE_TABLE = GroupSpec(few=True)


def with_quintiles(
    df: DataFrame,
    measures: Sequence[str],
    tie_breaker: str,
    rule: CutRule,
    groups: GroupSpec = WHOLE_TABLE,
) -> DataFrame:
    """Add ``<measure>_bucket`` (1 to 5) for each measure, and the group's size as ``population``.

    ``df`` is scanned several times, so it should be a stored or materialised table.
    """
    cuts = compute_cut_points(df, measures, tie_breaker, rule, QUINTILES, groups)
    if not groups.columns:
        df = df.withColumns(_cuts_to_literals(cuts))
    else:
        df = groups.attach(df, groups.hold(cuts), tie_breaker)
    return df.selectExpr("* EXCEPT (cuts)", _bucket_columns_sql(measures, tie_breaker))


def with_quintiles_sql(
    table: str, measures: Sequence[str], tie_breaker: str, rule: CutRule
) -> str:
    """Build ungrouped :func:`with_quintiles` as one SQL query, for views that must reflect their source tables.

    A query cannot loop, so it always refines three times, enough to bound ties over any 64-bit ids.
    It cannot materialise results either, so the passes reuse one shuffle of the measures instead of
    each recomputing ``table``.
    """
    columns = ", ".join(f"`{name}`" for name in (tie_breaker, *measures))
    shuffled = f"(SELECT /*+ REBALANCE(`{tie_breaker}`) */ {columns} FROM {table})"
    values = (
        f"(SELECT {', '.join(_unpivot_exprs(measures, tie_breaker))} FROM {shuffled})"
    )
    brackets = _initial_brackets_sql(values, (), rule, QUINTILES)
    for is_final in (False, False, False, True):
        joined = f"(SELECT /*+ BROADCAST(brackets) */ * FROM {values} JOIN ({brackets}) brackets USING (measure))"
        brackets = _refine_brackets_sql(joined, (), is_final)
    cuts = f"(SELECT {_CUT_POINTS_SQL} FROM ({brackets}))"
    return f"SELECT * EXCEPT (cuts), {_bucket_columns_sql(measures, tie_breaker)} FROM (SELECT *, {cuts} cuts FROM {table})"


def with_scores(
    df: DataFrame, measure: str, tie_breaker: str, rule: CutRule
) -> DataFrame:
    """Add the quintile of one measure over the whole table as ``score``, and its ``reversed_score``."""
    ranked = with_quintiles(df, [measure], tie_breaker, rule).withColumnRenamed(
        f"{measure}_bucket", "score"
    )
    return ranked.withColumn("reversed_score", rule.reversed_score("score")).drop(
        "population"
    )


def lower_median(
    df: DataFrame, measure: str, tie_breaker: str, groups: GroupSpec
) -> DataFrame:
    """Return the exact lower ``median`` per group: the value at rank ceiling(n/2) in ascending order."""
    cuts = compute_cut_points(df, [measure], tie_breaker, EQUAL_COUNT, 2, groups)
    return cuts.select(*groups.columns, F.expr("cuts[0].value median"))


def compute_cut_points(
    df: DataFrame,
    measures: Sequence[str],
    tie_breaker: str,
    rule: CutRule,
    buckets: int,
    groups: GroupSpec,
) -> DataFrame:
    """Return one row per group with its ``population`` and cut points.

    ``cuts`` lists the ``value`` and ``id`` of the last row in every bucket except the highest,
    ordered by measure and then by ascending cut.
    """
    group_cols = groups.columns
    sql = df.sparkSession.sql
    values = df.selectExpr(*group_cols, *_unpivot_exprs(measures, tie_breaker))
    brackets = sql(
        _initial_brackets_sql("{rows}", group_cols, rule, buckets), rows=values
    )
    is_final = False
    while not is_final:
        brackets = groups.hold(brackets)
        is_final = brackets.filter(
            f"members > {MAX_SORT_ROWS} AND (low < high OR first_id < last_id)"
        ).isEmpty()
        brackets = sql(
            _refine_brackets_sql("{rows}", group_cols, is_final),
            rows=groups.attach(values, brackets, "id", "measure"),
        )
    return brackets.groupBy(*group_cols, "population").agg(
        F.expr(_CUT_POINTS_SQL).alias("cuts")
    )


def _unpivot_exprs(measures: Sequence[str], tie_breaker: str) -> list[str]:
    values = ", ".join(f"bigint(`{measure}`)" for measure in measures)
    return [
        f"bigint(`{tie_breaker}`) id",
        f"posexplode(array({values})) AS (measure, value)",
    ]


def _bins_sql(source: str, keys: Sequence[str], bin_expr: str) -> str:
    """Build histogram SQL: each bin's row count (``members``), value and id ranges, and row offset (``before``)."""
    keys = ", ".join(keys)
    return f"""(
        SELECT *, sum(members) OVER (PARTITION BY {keys} ORDER BY low, first_id) - members AS before
        FROM (
            SELECT {keys}, count(*) members, min(value) low, max(value) high, min(id) first_id, max(id) last_id
            FROM {source} GROUP BY {keys}, {bin_expr}
        )
    )"""


def _brackets_sql(bins: str, group_cols: Sequence[str]) -> str:
    """Build SQL that selects the bin containing each cut's ``rank`` and makes the rank relative to that bin."""
    return f"""
        SELECT {", ".join([*group_cols, "measure"])}, cut, population, rank - before rank, members, low, high, first_id, last_id
        FROM {bins} WHERE rank BETWEEN before + 1 AND before + members
    """


def _initial_brackets_sql(
    source: str, group_cols: Sequence[str], rule: CutRule, buckets: int
) -> str:
    """Build SQL for the first pass. The value range is unknown, so it uses log-scale bins of 0.1% relative width."""
    keys = [*group_cols, "measure"]
    bins = _bins_sql(
        source, keys, "int(signum(value) * log1p(abs(double(value))) * 1000)"
    )
    bins_with_totals = f"(SELECT *, sum(members) OVER (PARTITION BY {', '.join(keys)}) population FROM {bins})"
    bins_per_cut = f"(SELECT *, {buckets:d} buckets, explode(sequence(1, {buckets - 1:d})) cut FROM {bins_with_totals})"
    return _brackets_sql(
        f"(SELECT *, {rule.last_rank} rank FROM {bins_per_cut})", group_cols
    )


def _refine_brackets_sql(source: str, group_cols: Sequence[str], is_final: bool) -> str:
    """Build SQL that counts each bracket's rows into finer bins. The final pass uses one bin per row."""

    def build_bin_expr(column: str, low: str, high: str) -> str:
        # Halve both longs before subtracting to avoid overflow.
        range_bits = (
            f"ceil(log2(double(shiftright({high}, 1) - shiftright({low}, 1)) + 1)) + 1"
        )
        return f"shiftright({column}, int(greatest({range_bits} - {_BIN_BITS}, 0)))"

    bin_expr = f"if(low < high, {build_bin_expr('value', 'low', 'high')}, {build_bin_expr('id', 'first_id', 'last_id')})"
    bracket_rows = f"(SELECT * FROM {source} WHERE value BETWEEN low AND high AND id BETWEEN first_id AND last_id)"
    return _brackets_sql(
        _bins_sql(
            bracket_rows,
            [*group_cols, "measure", "cut", "population", "rank"],
            "value, id" if is_final else bin_expr,
        ),
        group_cols,
    )


def _bucket_columns_sql(measures: Sequence[str], tie_breaker: str) -> str:
    """Build a SQL expression that assigns each measure's bucket by comparison with ``cuts``.

    The ``inline`` generator evaluates each bucket once. Plain column expressions would be copied into every
    downstream filter on a score or segment, until the generated code is too large for the JVM to compile.
    """

    def build_bucket_expr(index: int, measure: str) -> str:
        sort_key = f"(bigint(`{measure}`) AS value, bigint(`{tie_breaker}`) AS id)"
        offset = index * (QUINTILES - 1)
        branches = " ".join(
            f"WHEN {sort_key} <= get(cuts, {offset + i}) THEN {i + 1}"
            for i in range(QUINTILES - 1)
        )
        return f"CASE {branches} ELSE {QUINTILES} END AS `{measure}_bucket`"

    return f"inline(array(struct({', '.join(build_bucket_expr(index, measure) for index, measure in enumerate(measures))})))"


def _cuts_to_literals(cuts: DataFrame) -> dict[str, Column]:
    """Collect the single row of ungrouped cut points as literal columns, using zeros for an empty table."""
    population, points = next(iter(cuts.collect()), (0, [(0, 0)]))
    points_sql = ", ".join(
        f"({value}L AS value, {row_id}L AS id)" for value, row_id in points
    )
    return {
        "population": F.expr(f"{population}L"),
        "cuts": F.expr(f"array({points_sql})"),
    }
