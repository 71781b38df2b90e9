"""Parallel JDBC reads and writes for a relational warehouse such as PostgreSQL."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowweir.errors import InputRefused
from flowweir.operators.quality import overlong_values
from flowweir.schema import TEXT_LIMITS


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse accessed through a JDBC URL and connection properties (user, password).

    ``connections`` limits the number of tasks connected to the warehouse concurrently.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 1_000

    def options(self, table: str) -> dict[str, str]:
        """Return the data source options shared by reads and writes."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
            "fetchsize": str(self.batch_size),
        }

    def reload_options(self, table: str, cols: list[str]) -> dict[str, str]:
        """Return write options that truncate an existing table or set the VARCHAR lengths of a new one."""
        column_types = ", ".join(
            f"{name} VARCHAR({TEXT_LIMITS[name]})"
            for name in cols
            if name in TEXT_LIMITS
        )
        create_options = (
            {"createTableColumnTypes": column_types} if column_types else {}
        )
        return {**self.options(table), "truncate": "true", **create_options}

    def read(
        self, spark: SparkSession, table: str, partition_col: str = "id"
    ) -> DataFrame:
        """Read a table or a parenthesized, aliased subquery in parallel, range-partitioned on a numeric column."""
        bounds_options = self.options(
            f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) extent"
        )
        low, high = spark.read.format("jdbc").load(**bounds_options).first()
        range_options = (
            {}
            if low is None
            else {
                "partitionColumn": partition_col,
                "lowerBound": low,
                "upperBound": high,
            }
        )
        return spark.read.format("jdbc").load(**self.options(table), **range_options)

    def reload(self, df: DataFrame, table: str) -> None:
        """Truncate and reload a table, preserving its definition.

        String lengths are validated first, because the insert would otherwise fail after the truncate.
        """
        overlong_cols = (
            overlong_values(df, keep=()).agg(F.collect_set("column_name")).first()[0]
        )
        if overlong_cols:
            raise InputRefused(
                f"text is too long for {table}: {', '.join(sorted(overlong_cols))}"
            )
        df.write.save(
            format="jdbc", mode="overwrite", **self.reload_options(table, df.columns)
        )

    def replace(self, df: DataFrame, table: str) -> None:
        """Drop and recreate a table from ``df``."""
        df.write.save(format="jdbc", mode="overwrite", **self.options(table))
