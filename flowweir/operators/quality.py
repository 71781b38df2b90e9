"""Data quality rules for flows, with helpers to count violations, fail on them or quarantine invalid rows.

Apply the rules before filling nulls. Once filled, a missing label would pass as a normal flow.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowweir.errors import DataQualityError
from flowweir.schema import TEXT_LIMITS

log = logging.getLogger(__name__)

# Each rule is a SQL predicate that is true for rows that violate it. A null result is not a violation.
FLOW_RULES = {
    "null_label": "label IS NULL",
    "invalid_label": "label NOT IN (0, 1)",
    "negative_duration": "dur < 0",
    "negative_bytes": "sbytes < 0 OR dbytes < 0",
    "invalid_split": "dataset_split IS NULL OR dataset_split NOT IN ('train', 'test')",
}
VALIDATED_COLUMNS = ("dataset_split", "label", "dur", "sbytes", "dbytes")


@dataclass(frozen=True)
class QualityReport:
    """The number of flows checked and the violation count for each rule."""

    flows_checked: int
    violations: Mapping[str, int]

    @property
    def failed_rules(self) -> list[str]:
        """The names of the rules with at least one violation."""
        return [name for name, count in self.violations.items() if count]

    @property
    def rules_passed(self) -> int:
        """The number of rules with no violations."""
        return len(self.violations) - len(self.failed_rules)

    def describe_failure(self) -> str:
        """Return a one-line summary of the failed rules and their violation counts."""
        details = ", ".join(
            f"{name}: {self.violations[name]}" for name in self.failed_rules
        )
        return f"{len(self.failed_rules)} of {len(self.violations)} quality rules failed ({details})"

    def enforce(self) -> None:
        """Raise ``DataQualityError`` if any rule failed."""
        if self.failed_rules:
            raise DataQualityError(self.describe_failure())


def count_violations(
    flows: DataFrame, rules: Mapping[str, str] = FLOW_RULES
) -> DataFrame:
    """Return one row with ``flows_checked`` and a violation count per rule, computed in a single pass."""
    return flows.agg(*quality_counts(rules))


def quality_counts(rules: Mapping[str, str] = FLOW_RULES) -> list[Column]:
    """Build the aggregate expressions for ``count_violations``, so they can share a pass with other metrics."""
    count_exprs = [
        F.count_if(F.expr(condition)).alias(name) for name, condition in rules.items()
    ]
    return [F.count("*").alias("flows_checked"), *count_exprs]


def check_quality(
    flows: DataFrame, rules: Mapping[str, str] = FLOW_RULES
) -> QualityReport:
    """Evaluate all rules and log the outcome of each."""
    return report_quality(count_violations(flows, rules).first(), rules)


def report_quality(counts: Row, rules: Mapping[str, str] = FLOW_RULES) -> QualityReport:
    """Build a report from a row of ``quality_counts`` and log the outcome of each rule."""
    violations = {name: counts[name] for name in rules}
    report = QualityReport(counts.flows_checked, violations)
    for name, count in violations.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "rule %s: %d violations",
            name,
            count,
        )
    log.info(
        "%d of %d rules hold for %d flows",
        report.rules_passed,
        len(rules),
        report.flows_checked,
    )
    return report


def is_valid(rules: Mapping[str, str] = FLOW_RULES) -> Column:
    """Return a predicate that is true for flows that pass all rules and false otherwise, never null."""
    return F.expr(
        " AND ".join(f"(({condition}) IS NOT TRUE)" for condition in rules.values())
    )


def valid_flows(flows: DataFrame, rules: Mapping[str, str] = FLOW_RULES) -> DataFrame:
    """Return the flows that pass all rules."""
    return flows.filter(is_valid(rules))


def rejected_flows(
    flows: DataFrame, rules: Mapping[str, str] = FLOW_RULES
) -> DataFrame:
    """Return the invalid flows, with the names of all violated rules as comma-separated ``reasons``."""
    reason_exprs = [
        F.when(F.expr(condition), name) for name, condition in rules.items()
    ]
    return flows.filter(~is_valid(rules)).withColumn(
        "reasons", F.concat_ws(",", *reason_exprs)
    )


def overlong_values(
    df: DataFrame,
    keep: Sequence[str] = ("flow_id",),
    max_lengths: Mapping[str, int] = TEXT_LIMITS,
) -> DataFrame:
    """Return the ``keep`` columns, column name, maximum length and actual length for each string over its limit."""
    length_structs = [
        F.struct(F.lit(name), F.lit(max_length), F.length(name))
        for name, max_length in max_lengths.items()
        if name in df.columns
    ]
    lengths = F.array(*length_structs).cast(
        "array<struct<column_name:string,max_length:int,value_length:int>>"
    )
    return df.select(*keep, F.inline(lengths)).filter(
        F.col("value_length") > F.col("max_length")
    )
