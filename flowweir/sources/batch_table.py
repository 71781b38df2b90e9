"""Plain Parquet tables with idempotent writes per batch ID, so an interrupted batch can be retried.

Both table types assume a single writer that finishes each batch before starting the next. Partition values are
dates or plain words, passed as strings.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowweir.operators.cleaning import conform_to_schema
from flowweir.operators.totals import sum_by_key
from flowweir.schema import BIGINT, columns, types_of
from flowweir.sources import storage
from flowweir.sources.lake import overwrite_partitions
from flowweir.sources.tables import create_small_dataframe

BATCH_ID = "batch_id"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {
            row[0]
            for row in df.select(F.col(self.partition).cast("string"))
            .distinct()
            .collect()
        }

    def _folders(
        self, partitions: Collection[str] | None, glob_suffix: str = ""
    ) -> list[str]:
        """List existing folders of the given partitions (all if None), or their subpaths matching ``glob_suffix``."""
        if partitions is not None and not partitions:
            return []
        value_glob = "*" if partitions is None else "{" + ",".join(partitions) + "}"
        parent = (
            f"{self.path}/{self.partition}={value_glob}"
            if self.partition
            else self.path
        )
        return storage.glob_paths(self.spark, parent + glob_suffix)

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(*schema.names)
        )


class BatchLog(_Table):
    """Append-only table partitioned as ``<partition>=<value>/batch_id=<n>``."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as one batch. Retrying a batch overwrites its previous attempt."""
        partition_by = [name for name in (self.partition, BATCH_ID) if name]
        overwrite_partitions(
            conform_to_schema(df, self.schema).withColumn(BATCH_ID, F.lit(batch_id)),
            self.path,
            partition_by,
        )

    def history(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all batches, or those preceding ``before``, with ``batch_id``. Lists only the requested partitions."""
        df = self._read(self._folders(partitions), self._layout)
        return df if before is None else df.filter(F.col(BATCH_ID) < before)

    def batch(
        self, batch_id: int, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read one batch without listing the folders of other batches."""
        return self._read(
            self._folders(partitions, f"/{BATCH_ID}={batch_id}"), self._layout
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest non-empty batch. Lists every batch folder, so it is best for infrequent appends."""
        batch_ids = (
            int(_parse_partition_value(folder))
            for folder in self._folders(None, f"/{BATCH_ID}=*")
        )
        return self.batch(
            max(
                (
                    batch_id
                    for batch_id in batch_ids
                    if before is None or batch_id < before
                ),
                default=-1,
            )
        )

    @property
    def _layout(self) -> StructType:
        return columns(**types_of(self.schema), **{BATCH_ID: BIGINT})


class StateTable(_Table):
    """Current-state table whose ``<partition>=<value>`` folders are overwritten by batches. No history is kept.

    New rows usually derive from the existing ones, so they are first written in full to a staging folder. A batch
    retried after staging completes only copies the staged rows into the table again.
    """

    def current(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._read(self._folders(partitions), self.schema)

    def partitions(self) -> set[str]:
        """Return the values of all partitions ever written."""
        return set(map(_parse_partition_value, self._folders(None)))

    def replace(
        self, df: DataFrame, partitions: Collection[str], batch_id: int
    ) -> set[str]:
        """Overwrite the partitions in ``df``, truncate any others in ``partitions``, and return all affected ones."""
        staged = StateTable(
            self.spark, f"{self.path}.staged", self.schema, self.partition
        )
        if not storage.exists(self.spark, staged._marker(batch_id)):
            writer = conform_to_schema(df, self.schema).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(staged.path, "overwrite", self.partition)
            for value in set(partitions) - staged.partitions():
                storage.touch(self.spark, f"{staged.path}/_emptied={value}")
            staged._commit(batch_id)

        overwrite_partitions(staged.current(), self.path, [self.partition])
        to_truncate = set(
            map(
                _parse_partition_value,
                storage.glob_paths(self.spark, f"{staged.path}/_emptied=*"),
            )
        )
        for value in to_truncate:
            self.current(()).drop(self.partition).write.parquet(
                f"{self.path}/{self.partition}={value}", "overwrite"
            )
        return staged.partitions() | to_truncate

    def accumulate(
        self, increments: DataFrame, key: Sequence[str], batch_id: int
    ) -> None:
        """Upsert sums: add the increments to the rows with the same key, and insert those with a new key."""
        partitions = self.partitions_of(increments)
        self.replace(
            sum_by_key(self.current(partitions).unionByName(increments), key),
            partitions,
            batch_id,
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_complete_{batch_id}"

    def _commit(self, batch_id: int) -> None:
        storage.touch(self.spark, self._marker(batch_id))
