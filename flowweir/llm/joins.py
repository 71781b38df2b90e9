"""Join a large table to a narrow, materialized lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.operators.joins import salted_lookup_join

# With a few numeric columns, this many rows take tens of megabytes per executor.
BROADCAST_ROWS = 500_000


def join_by_size(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one narrow, fixed-width row per key.

    Counts the lookup table and broadcasts it if it is small enough. Otherwise, uses a shuffle join with hot keys
    salted.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    # Pack non-key columns into a struct to avoid name collisions with the salt column.
    packed = df.select(key, F.struct(df.drop(key)["*"]).alias("row"))
    joined = salted_lookup_join(packed, lookup_df, [key], how)
    return joined.select(key, "row.*", *joined.columns[2:])
