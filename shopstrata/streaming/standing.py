"""Stream-static joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import unique_column_name, get_salt_factor
from shopstrata.session import materialise_bucketed


def join_static(
    stream: DataFrame,
    static_df: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: str,
    profile: DataFrame | None
) -> DataFrame:
    """Inner- or left-join ``stream`` with ``static_df``, which is eagerly materialised once for all micro-batches.

    The static side is written to the shared directory, bucketed and sorted by ``key``. If it is small, Spark
    broadcasts it. Otherwise each batch is shuffled to match the buckets, which need no further shuffle or sort.

    To avoid skew, null join keys are salted with a hash of ``spread_by``. So are the hot keys in
    ``profile``, a static DataFrame representative of the stream, such as the rows ingested so far.
    """
    n_salts = None if profile is None else get_salt_factor(profile, [key])
    n_salts = F.lit(1) if n_salts is None else n_salts
    salt = unique_column_name(stream, "_salt")
    salted = stream.withColumn(
        salt, F.nvl2(F.col(key), F.pmod(F.hash(spread_by), n_salts), F.hash(spread_by))
    )
    exploded = static_df.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(
        materialise_bucketed(exploded, [key, salt], "standing", sort=True),
        [key, salt],
        how,
    ).drop(salt)
