"""Predicates and metrics on the standard flow columns, shared by reports and jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowweir.functions.numeric import zero_if_null
from flowweir.functions.traffic import total_bytes
from flowweir.schema import ATTACK, LABELS, NORMAL


def is_attack() -> Column:
    """Return whether the flow is labelled as an attack."""
    return F.col("label") == ATTACK


def is_normal() -> Column:
    """Return whether the flow is labelled as normal traffic."""
    return F.col("label") == NORMAL


def is_labelled() -> Column:
    """Return whether the flow has one of the two valid labels."""
    return F.col("label").isin(*LABELS)


def in_split(*splits: str) -> Column:
    """Return whether the flow belongs to one of the given dataset splits."""
    return F.col("dataset_split").isin(*splits)


def total_flow_bytes() -> Column:
    """Sum the flow's bytes in both directions, treating null counts as 0."""
    return total_bytes(zero_if_null("sbytes"), zero_if_null("dbytes"))
