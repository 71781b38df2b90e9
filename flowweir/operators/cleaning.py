"""Data cleaning: column name normalisation, null filling, casting, audit columns and deduplication."""

from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowweir.errors import InputRefused
from flowweir.functions.numeric import finite_or_zero, is_finite
from flowweir.functions.text import parse_as
from flowweir.functions.traffic import UNKNOWN
from flowweir.schema import BASELINE_FEATURES, DOUBLE, MODEL_FEATURES, TABLE_FEATURES

MAX_INT = 2**31 - 1


def normalize_name(name: str) -> str:
    """Trim and lowercase a column name, and replace inner spaces with underscores."""
    return name.strip(" ").lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names. Raise ``InputRefused`` if this produces duplicate names."""
    names = [normalize_name(name) for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise InputRefused(
            f"columns share a name once normalised: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def deduplicate_flows(flows: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per flow, with ``flow_id`` and the given columns.

    Rows that share a ``flow_id`` are exact duplicates, so it is safe to project first and shuffle only the needed
    columns. Map-side aggregation removes duplicates within each task, however many a flow has.
    """
    return flows.select("flow_id", *columns).distinct()


def get_flow_labels(flows: DataFrame) -> DataFrame:
    """Return one ``label`` per flow, partitioned by ``flow_id`` alone so that joining on it needs no extra shuffle."""
    return flows.select("flow_id", "label").dropDuplicates(["flow_id"])


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on ``subset``, or on all columns by default. Null equals null, and NaN equals NaN."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def fill_missing_numbers(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns. Infinities are unchanged."""
    return df.fillna(0, subset)


def fill_missing_text(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace null with 'unknown' in string columns. Blank and empty strings are unchanged."""
    return df.fillna(UNKNOWN, subset)


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill missing values in numeric and string columns."""
    return fill_missing_text(fill_missing_numbers(df))


def sanitize_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Convert the features to finite doubles, replacing null, NaN and infinities with 0."""
    return df.withColumns({name: finite_or_zero(name) for name in features})


def cast_features(df: DataFrame, features: Sequence[str] = TABLE_FEATURES) -> DataFrame:
    """Cast the features to double and the label to int, where present. Values that cannot be cast become null.

    Strings are parsed by the same rules as at ingestion. The label is cast via double, so '1.0' is parsed as 1.
    """
    casts = {
        name: _as_double(name, dtype)
        for name, dtype in df.dtypes
        if name in (*features, "label")
    }
    if "label" in casts:
        casts["label"] = casts["label"].try_cast("int")
    return df.withColumns(casts)


def _as_double(name: str, dtype: str) -> Column:
    return (
        parse_as(F.col(name), DOUBLE)
        if dtype == "string"
        else F.col(name).try_cast("double")
    )


def mark_oversized_labels(df: DataFrame) -> DataFrame:
    """Replace finite labels that overflow int with ``MAX_INT``, so that they are not coerced to 0 (normal)."""
    label = _as_double("label", dict(df.dtypes)["label"])
    return df.withColumn(
        "label",
        F.when(is_finite(label) & (F.abs(label) > MAX_INT), MAX_INT).otherwise(label),
    )


def coerce_numeric(
    df: DataFrame, features: Sequence[str] = BASELINE_FEATURES
) -> DataFrame:
    """Apply ``cast_features``, then fill missing and unparseable values with 0."""
    existing_cols = [name for name in (*features, "label") if name in df.columns]
    return fill_missing_numbers(cast_features(df, features), existing_cols)


def select_existing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, skipping any that are missing from ``df``."""
    return df.select(*(name for name in names if name in df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: drop extra columns, add missing ones as null and cast the rest."""
    existing_cols = {name.lower() for name in df.columns}
    exprs = [
        F.col(name) if name.lower() in existing_cols else F.lit(None)
        for name in schema.names
    ]
    return df.select(
        *(
            expr.cast(field.dataType.simpleString()).alias(field.name)
            for expr, field in zip(exprs, schema)
        )
    )


def with_audit_timestamp(
    df: DataFrame, output_col: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add an audit column with a constant timestamp, defaulting to the current time."""
    return df.withColumn(output_col, F.lit(timestamp or datetime.now(UTC)))


def with_row_id(df: DataFrame, output_col: str = "row_id") -> DataFrame:
    """Add a unique ID without a shuffle. For consecutive, deterministic IDs, see ``ordered.with_row_number``."""
    return df.withColumn(output_col, F.monotonically_increasing_id())
