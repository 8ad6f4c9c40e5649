"""Many-to-one lookup joins for data with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfmark.plans.joins import get_shuffle_partitions


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: Column | str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` without a broadcast, salting every key with a hash of ``spread_by``.

    Lookup rows are replicated only for the salts that actually occur with their key: once for a rare key, and at
    most once per partition for a hot key. ``df`` is scanned twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")
