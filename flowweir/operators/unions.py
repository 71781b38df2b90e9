"""Union the train and test splits of a dataset."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowweir.errors import InputRefused


def tag_split(df: DataFrame, split: str) -> DataFrame:
    """Add a ``dataset_split`` column containing the split name."""
    return df.withColumn("dataset_split", F.lit(split))


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union two extracts by position, using the train column names and tagging each row with its split."""
    if len(train_df.columns) != len(test_df.columns):
        raise InputRefused(
            f"the train extract has {len(train_df.columns)} columns, the test extract {len(test_df.columns)}"
        )
    return tag_split(train_df, "train").union(
        tag_split(test_df.toDF(*train_df.columns), "test")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A column that is a string in any input is cast to string in all of them. Otherwise Spark would coerce it to
    the other input's numeric type and fail on values such as '-'.
    """
    string_cols = {
        name for df in dfs for name, data_type in df.dtypes if data_type == "string"
    }
    aligned_dfs = [
        df.withColumns(
            {
                name: F.col(f"`{name}`").cast("string")
                for name in string_cols.intersection(df.columns)
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )
