"""Readers for CSV deliveries: small sets of flow files, each with its own header.

A delivery is read either directly from the files or from the landing tables that hold their raw lines.
Only the headers are collected to the driver; the lines stay distributed and are parsed in one pass over all files.
"""

import csv
import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from flowweir.errors import MissingInputError
from flowweir.functions.text import split_csv_line, parse_as
from flowweir.operators.cleaning import normalize_name
from flowweir.schema import FLOW_FIELDS, SPLITS, STRING
from flowweir.sources import storage
from flowweir.sources.tables import read_table

# Spark CSV data source options that match the delivery format.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvFile:
    """Metadata for one file in a delivery: its ID, dataset split and header line."""

    file_id: int
    dataset_split: str | None
    header_line: str

    @cached_property
    def header(self) -> list[str]:
        """The raw column names from the header line."""
        return next(
            csv.reader([self.header_line.removeprefix("\N{BYTE ORDER MARK}")])
        ) or [""]

    @cached_property
    def names(self) -> list[str]:
        """The normalized column names."""
        return [normalize_name(name) for name in self.header]

    @cached_property
    def positions(self) -> dict[str, int]:
        """Column positions by name. Duplicate names are disambiguated as 'name 2', 'name 3', etc."""
        name_counts, positions = Counter(), {}
        for position, name in enumerate(self.names):
            name_counts[name] += 1
            positions[
                name if name_counts[name] == 1 else f"{name} {name_counts[name]}"
            ] = position
        return positions


@dataclass(frozen=True)
class Delivery:
    """The files of a delivery and their data lines (``line_id``, ``file_id``, ``line_text``)."""

    files: Sequence[CsvFile]
    lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the ``lines`` DataFrame."""
        return self.lines.sparkSession

    @cached_property
    def _layouts(self) -> list[list[CsvFile]]:
        """Files grouped by header and dataset split. Files in a group are parsed the same way."""
        groups = defaultdict(list)
        for file in self.files:
            groups[file.header_line, file.dataset_split].append(file)
        return list(groups.values())

    def require_splits(self) -> None:
        """Raise ``MissingInputError`` unless there is a train file and a test file."""
        for split in SPLITS:
            if all(file.dataset_split != split for file in self.files):
                raise MissingInputError(f"the delivery has no {split} file")

    def per_file(self, value_fn: Callable[[CsvFile], object], type_name: str) -> Column:
        """Build a column of ``value_fn(file)`` for each line. The value must depend only on the header and split."""
        values_json = json.dumps([value_fn(files[0]) for files in self._layouts])
        return F.get(F.from_json(F.lit(values_json), f"array<{type_name}>"), "layout")

    def split_lines(self) -> DataFrame:
        """Split non-empty lines into a ``fields`` array and add their file's ``layout`` and ``dataset_split``."""
        layout_exprs = (
            F.when(
                F.col("file_id").isin([file.file_id for file in files]), layout_index
            )
            for layout_index, files in enumerate(self._layouts)
        )
        lines = self.lines.withColumn(
            "layout", F.coalesce(*layout_exprs, F.lit(None).cast("int"))
        )
        # Exploding a single-element array blocks predicate pushdown, which would re-split the line for each field.
        return (
            lines.filter(F.col("layout").isNotNull() & (F.col("line_text") != ""))
            .withColumn(
                "fields", F.explode(F.array(split_csv_line(F.col("line_text"))))
            )
            .withColumn(
                "dataset_split",
                self.per_file(lambda file: file.dataset_split, "string"),
            )
        )

    def typed_fields(
        self, types: Mapping[str, DataType], *passthrough_cols: Column | str
    ) -> DataFrame:
        """Parse the named fields of each line into the given types and return them with ``passthrough_cols``.

        A field is null if it is empty, cannot be parsed, or its file has no such column.
        """
        names_by_type = defaultdict(list)
        for name, data_type in types.items():
            names_by_type[data_type].append(name)
        # One loop per type is three times as fast as a parser per column, whose generated code is too large to JIT.
        arrays = {
            f"_{dtype.simpleString()}": self._pick(names, dtype)
            for dtype, names in names_by_type.items()
        }
        field_exprs = {
            name: F.get(f"_{dtype.simpleString()}", names_by_type[dtype].index(name))
            for name, dtype in types.items()
        }
        parsed = self.split_lines().select(
            *passthrough_cols, *(array.alias(name) for name, array in arrays.items())
        )
        return parsed.withColumns(field_exprs).drop(*arrays)

    def flows(self) -> DataFrame:
        """Parse each non-empty line into a typed flow record, aligning columns across files by name.

        Columns outside ``FLOW_FIELDS`` are kept in ``other_fields`` because they distinguish otherwise identical rows.
        """
        extra_cols = sorted(
            {name for file in self.files for name in file.positions}
            - FLOW_FIELDS.keys()
        )
        return self.typed_fields(
            FLOW_FIELDS,
            "dataset_split",
            self._pick(extra_cols, STRING).alias("other_fields"),
        )

    def _pick(self, names: Sequence[str], data_type: DataType) -> Column:
        positions = self.per_file(
            lambda file: [file.positions.get(name) for name in names], "array<int>"
        )
        return F.transform(
            positions, lambda position: parse_as(F.get("fields", position), data_type)
        )


def read_landed_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read a delivery from the ``csv_files`` and ``csv_lines`` landing tables in ``data_dir``."""
    files_df = read_table(spark, data_dir, "csv_files").select(
        "file_id", "dataset_split", "header_line"
    )
    files = [CsvFile(*row) for row in sorted(files_df.collect())]
    return Delivery(files, read_table(spark, data_dir, "csv_lines"))


def read_delivery(spark: SparkSession, train_path: str, test_path: str) -> Delivery:
    """Read a delivery from train and test files. Either path may be a folder of part files, each with a header."""
    for path in (train_path, test_path):
        storage.require_path_exists(spark, path, "CSV file")
    return _read_files(spark, {"train": [train_path], "test": [test_path]})


def read_delivery_folder(spark: SparkSession, raw_folder: str) -> Delivery:
    """Read all ``*.csv`` files in a folder as one delivery, for jobs that do not need the dataset split."""
    paths = storage.glob_paths(spark, f"{raw_folder}/*.csv")
    if not paths:
        raise MissingInputError(f"no CSV files in {raw_folder}")
    return _read_files(spark, {None: paths})


def _read_files(
    spark: SparkSession, paths_by_split: Mapping[str | None, Sequence[str]]
) -> Delivery:
    """Read each split's files, preserving the split order. A single aggregation extracts all headers."""

    def read_non_empty_lines(split: str | None) -> DataFrame:
        return (
            spark.read.text(list(paths_by_split[split]))
            .filter(F.col("value") != "")
            .select(
                F.xxhash64(F.lit(split), "_metadata.file_path").alias("file_id"),
                F.lit(split).cast("string").alias("dataset_split"),
                F.col("value").alias("line_text"),
                F.col("_metadata.file_block_start").alias("block_start"),
            )
        )

    # This closure does not reference the package, so executors need only NumPy and Arrow.
    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop the first line of each file's first block. The text source has no row index to filter on."""
        previous_block = [[0, -1]]
        for batch in batches:
            blocks = np.column_stack([batch["file_id"], batch["block_start"]])
            is_header = np.diff(blocks, axis=0, prepend=previous_block).any(axis=1) & (
                blocks[:, 1] == 0
            )
            previous_block = blocks[-1:]
            yield batch.drop_columns("block_start").filter(~is_header)

    lines = reduce(DataFrame.union, map(read_non_empty_lines, paths_by_split))
    first_blocks = lines.filter(F.col("block_start") == 0).withColumn(
        "position", F.monotonically_increasing_id()
    )
    headers = first_blocks.groupBy("file_id", "dataset_split").agg(
        F.min_by("line_text", "position")
    )
    files = [CsvFile(*row) for row in sorted(headers.collect())]
    files += [
        CsvFile(0, split, "")
        for split in paths_by_split.keys() - {file.dataset_split for file in files}
    ]
    files.sort(key=lambda file: list(paths_by_split).index(file.dataset_split))
    data_lines = lines.drop("dataset_split").mapInArrow(
        drop_headers, "file_id bigint, line_text string"
    )
    return Delivery(
        files, data_lines.withColumn("line_id", F.monotonically_increasing_id())
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file with a header for ad hoc analysis. Without a schema, an extra pass infers the types."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, header=True, inferSchema=schema is None
    )
