"""Traffic features derived from a single flow."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Exclusive upper bounds of the duration buckets (seconds) and volume buckets (bytes), and the states in which
# a connection counts as established.
DURATION_EDGES = {"very_short": 1, "short": 10, "medium": 100, "long": 1_000}
VOLUME_EDGES = {"low": 1_000, "medium": 100_000}
ESTABLISHED_STATES = ("FIN", "CON")


def bucketize(value: Column, upper_bounds: Mapping[str, float], beyond: str) -> Column:
    """Return the first bucket whose upper bound exceeds the value, else ``beyond`` (also for null and NaN)."""
    return F.coalesce(
        *(F.when(value < bound, name) for name, bound in upper_bounds.items()),
        F.lit(beyond),
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def unknown_if_null(text: Column | str) -> Column:
    """Replace null with 'unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def duration_category(seconds: Column) -> Column:
    """Return the duration bucket, from 'very_short' to 'very_long'."""
    return bucketize(seconds, DURATION_EDGES, beyond="very_long")


def total_bytes(sent: Column, received: Column) -> Column:
    """Sum the sent and received bytes as 64-bit integers."""
    return sent.cast("long") + received.cast("long")


def traffic_volume(sent: Column, received: Column) -> Column:
    """Return the volume bucket: 'low', 'medium' or 'high'. Bytes are summed as doubles to avoid overflow."""
    return bucketize(sent.cast("double") + received, VOLUME_EDGES, beyond="high")


def byte_ratio(sent: Column, received: Column) -> Column:
    """Return the ratio of sent to received bytes, or 0 if no bytes were received."""
    return F.when(received > 0, sent / received).otherwise(0.0)


def is_established(state: Column) -> Column:
    """Return whether the connection was established. A null state returns false."""
    return state.isin(*ESTABLISHED_STATES).eqNullSafe(True)


def attack_type(category: Column) -> Column:
    """Trim the category for reporting, preserving case. Sensors encode normal traffic as a single space."""
    return F.when(category == " ", "normal").otherwise(
        F.trim(unknown_if_null(category))
    )


def normalize_category(category: Column) -> Column:
    """Trim and lowercase the category for matching, treating null as an empty string."""
    return F.lower(F.trim(F.coalesce(category, F.lit(""))))
