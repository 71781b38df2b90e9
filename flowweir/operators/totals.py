"""Aggregate and unpivot measure columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.functions.numeric import zero_if_null


def sum_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by ``key_cols`` and sum every other column, preserving column names."""
    return df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key_cols)
    )


def with_total_row(counts_df: DataFrame, key_col: str) -> DataFrame:
    """Append a grand total row with a null key. Unlike a rollup, this adds the row even for empty input."""
    total_df = counts_df.agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in counts_df.columns
            if name != key_col
        )
    )
    return counts_df.unionByName(total_df, allowMissingColumns=True)


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot features to long format: ``id_cols``, the ``feature`` name and its ``value`` as a double."""
    numeric_df = df.select(
        *id_cols, *(F.col(name).cast("double") for name in feature_cols)
    )
    return numeric_df.unpivot(list(id_cols), list(feature_cols), "feature", "value")
