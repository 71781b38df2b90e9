"""Data quality reports for a CSV delivery: duplicates, inferred column types and malformed lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowweir.functions.numeric import zero_if_null
from flowweir.functions.text import parse_as
from flowweir.operators.totals import with_total_row
from flowweir.schema import BIGINT, BOOLEAN, DOUBLE, FLOW_FIELDS, INT, STRING, columns
from flowweir.sources.delivery import Delivery
from flowweir.sources.tables import create_small_dataframe

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
INFERRED_TYPES = (INT, BIGINT, DOUBLE, STRING)


def duplicate_counts(distinct_rows: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows read, removed and kept by deduplication, given distinct rows with a ``copies`` count."""
    rows_read = zero_if_null(F.sum("copies"))
    rows_kept = F.count("*")
    return distinct_rows.groupBy(*group_cols).agg(
        rows_read.alias("rows_read"),
        (rows_read - rows_kept).alias("rows_removed"),
        rows_kept.alias("rows_kept"),
    )


def duplicate_report(distinct_rows: DataFrame) -> DataFrame:
    """Return ``duplicate_counts`` per split, adding a grand total row with a null split."""
    return with_total_row(
        duplicate_counts(distinct_rows, "dataset_split"), "dataset_split"
    )


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first type in ``INFERRED_TYPES`` that ``text`` parses as, or null if it is empty."""
    candidate_indexes = (
        F.when(parse_as(text, data_type).isNotNull(), index)
        for index, data_type in enumerate(INFERRED_TYPES)
    )
    return F.coalesce(*candidate_indexes)


def infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type per file and column from all lines, and flag schema differences between files."""
    column_stats = (
        delivery.split_lines()
        .select("file_id", F.posexplode("fields").alias("position", "field"))
        .groupBy("file_id", (F.col("position") + 1).alias("ordinal"))
        .agg(
            F.max(_narrowest_type_index(F.col("field"))).alias("rank"),
            F.count_if(F.col("field") != "").alias("filled"),
        )
    )
    type_names = F.lit([data_type.simpleString() for data_type in INFERRED_TYPES])
    inferred_type = F.coalesce(F.get(type_names, "rank"), F.lit("string"))
    column_window = Window.partitionBy("column_name")
    return (
        _header_table(delivery)
        .join(column_stats, ["file_id", "ordinal"], "left")
        .select(
            "file_id",
            "ordinal",
            "column_name",
            inferred_type.alias("inferred_type"),
            zero_if_null("filled").alias("filled"),
            "in_all_files",
            (
                F.min(inferred_type).over(column_window)
                != F.max(inferred_type).over(column_window)
            ).alias("types_differ"),
        )
    )


def _header_table(delivery: Delivery) -> DataFrame:
    all_columns = {name for file in delivery.files for name in file.names}
    common_columns = all_columns.intersection(*(file.names for file in delivery.files))
    records = (
        {
            "file_id": file.file_id,
            "ordinal": ordinal,
            "column_name": name,
            "in_all_files": name in common_columns,
        }
        for file in delivery.files
        for ordinal, name in enumerate(file.names, start=1)
    )
    schema = columns(
        file_id=BIGINT, ordinal=INT, column_name=STRING, in_all_files=BOOLEAN
    )
    return create_small_dataframe(delivery.spark, records, schema)


def damaged_lines(delivery: Delivery) -> DataFrame:
    """Return lines with an unparseable number or the wrong field count, including their raw text."""
    column_names = delivery.per_file(lambda file: file.names, "array<string>")
    declared_type_indexes = delivery.per_file(
        lambda file: [
            INFERRED_TYPES.index(FLOW_FIELDS.get(name, STRING)) for name in file.names
        ],
        "array<int>",
    )

    def is_unparseable(_name: Column, position: Column) -> Column:
        is_numeric = declared_type_indexes[position] < INFERRED_TYPES.index(STRING)
        return is_numeric & (
            _narrowest_type_index(F.get("fields", position))
            > declared_type_indexes[position]
        )

    checked_lines = delivery.split_lines().select(
        "line_id",
        "file_id",
        F.size("fields").alias("field_count"),
        F.size(column_names).alias("expected_fields"),
        F.array_join(F.filter(column_names, is_unparseable), ",").alias("bad_fields"),
        "line_text",
    )
    return checked_lines.filter(
        (F.col("field_count") != F.col("expected_fields")) | (F.col("bad_fields") != "")
    )
