"""Publish a batch of flows subject to data quality rules, either all-or-nothing or with invalid rows quarantined."""

import logging

from pyspark.sql import DataFrame

from flowweir.operators.cleaning import deduplicate_flows
from flowweir.operators.quality import (
    VALIDATED_COLUMNS,
    check_quality,
    rejected_flows,
    valid_flows,
)
from flowweir.schema import BIGINT, BOOLEAN, INT, STRING, columns
from flowweir.sources.lake import overwrite_folder
from flowweir.sources.tables import create_small_dataframe
from flowweir.sources.warehouse import replace_table

log = logging.getLogger(__name__)

GATE_REPORT = columns(
    rule_name=STRING,
    violations=BIGINT,
    passed=BOOLEAN,
    flows_checked=BIGINT,
    rules_passed=INT,
    published=BOOLEAN,
)


def publish_if_valid(records: DataFrame, output_path: str) -> DataFrame:
    """Publish deduplicated collector records only if all quality rules pass, and return one row per rule.

    The check reads only the validated columns. A rejected batch is logged and leaves existing output unchanged.
    """
    report = check_quality(deduplicate_flows(records, *VALIDATED_COLUMNS))
    if report.failed_rules:
        log.error("batch refused: %s", report.describe_failure())
    else:
        overwrite_folder(records.distinct(), output_path, ["dataset_split"])
    batch_summary = {
        "flows_checked": report.flows_checked,
        "rules_passed": report.rules_passed,
        "published": not report.failed_rules,
    }
    rule_results = (
        {
            "rule_name": name,
            "violations": violations,
            "passed": not violations,
            **batch_summary,
        }
        for name, violations in report.violations.items()
    )
    return create_small_dataframe(records.sparkSession, rule_results, GATE_REPORT)


def publish_with_quarantine(
    records: DataFrame, output_path: str, quarantine_table: str
) -> DataFrame:
    """Publish valid flows partitioned by split, then quarantine and return the rest with their rejection reasons.

    Each deduplicated flow is written to exactly one of the two outputs. A rerun overwrites both.
    """
    flows = records.distinct()
    overwrite_folder(valid_flows(flows), output_path, ["dataset_split"])
    return replace_table(rejected_flows(flows), quarantine_table)
