"""Parquet readers and writers for the partitioned flow lake and other datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowweir.errors import MissingInputError
from flowweir.schema import LAKE_PARTITIONS
from flowweir.sources import storage


def read_parquet_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    **partition_spec: str,
) -> DataFrame:
    """Read all ``*.parquet`` files under a folder into one DataFrame, ignoring other files.

    Partition columns are discovered from the ``name=value`` folder names. Specifying leading partitions, such as
    ``dataset_split="train"``, avoids listing the other partitions. With a schema, columns missing from
    the files are null, and a folder without files yields an empty DataFrame. A missing or
    partially written folder raises ``MissingInputError``.
    """
    read_path = "/".join(
        [path, *(f"{name}={value}" for name, value in partition_spec.items())]
    )
    storage.require_path_exists(spark, read_path, "Parquet folder")
    if storage.exists(spark, f"{path}/_temporary") and not storage.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise MissingInputError(
            f"Parquet folder is still being written, or its writer stopped: {path}"
        )
    reader = spark.read.options(pathGlobFilter="*.parquet")
    if partition_spec:
        reader = reader.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(read_path)


def get_parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the Parquet files directly in a folder, or an empty list if there are none."""
    return (
        read_parquet_folder(spark, path).columns
        if storage.glob_paths(spark, f"{path}/*.parquet")
        else []
    )


def overwrite_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire dataset, including partitions absent from ``df``, and read it back."""
    storage.require_safe_to_overwrite(df.sparkSession, path, df)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_parquet_folder(df.sparkSession, path, df.schema).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite). The write is idempotent."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def overwrite_lake(flows: DataFrame, path: str) -> DataFrame:
    """Overwrite the flow lake, partitioned by dataset split and then traffic volume, and read it back.

    Each task writes its own files to the six partitions. Repartitioning by these columns would leave six write tasks.
    """
    return overwrite_folder(flows, path, LAKE_PARTITIONS)
