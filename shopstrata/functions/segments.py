"""Map a total RFM score to its segment, as a column expression or a SQL function."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# (segment label, minimum total score) pairs, highest first. The last segment is the default.
Bands = Sequence[tuple[str, int | None]]
BANDS: Bands = (
    ("Champions", 13),
    ("Loyaux", 10),
    ("Potentiels", 7),
    ("A risque", 5),
    ("Inactifs", None),
)

SEGMENTS = tuple(label for label, _ in BANDS)
BEST_SEGMENTS = SEGMENTS[:2]
LAPSED_SEGMENTS = SEGMENTS[-2:]

SEGMENT_FUNCTION = "rfm_segment"


def _quote_sql_string(label: str) -> str:
    return "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"


def segment_sql(score: str, bands: Bands = BANDS) -> str:
    """Build a SQL CASE expression that maps the column ``score`` to its segment."""
    *upper_bands, (default_label, _) = bands
    branches = " ".join(
        f"WHEN `{score}` >= {min_score:d} THEN {_quote_sql_string(label)}"
        for label, min_score in upper_bands
    )
    return f"CASE {branches} ELSE {_quote_sql_string(default_label)} END"


def segment(score: str = "rfm_score", bands: Bands = BANDS) -> Column:
    """Map the column ``score`` to its segment. Null scores map to the lowest segment."""
    return F.expr(segment_sql(score, bands))


def register_segment_function(
    spark: SparkSession, name: str = SEGMENT_FUNCTION, bands: Bands = BANDS
) -> None:
    """Register the temporary SQL function ``name(score)`` for queries and views. Spark inlines it into their plans."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(score INT) RETURNS STRING DETERMINISTIC "
        f"RETURN {segment_sql('score', bands)}"
    )
