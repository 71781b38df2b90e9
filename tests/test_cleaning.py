"""Tests for cleaning steps, unions and data quality rules."""

from math import inf, nan

import pytest

from flowweir.errors import InputRefused, DataQualityError
from flowweir.operators import cleaning, quality, unions
from flowweir.plans import gate
from flowweir.plans.loading import read_extracts
from flowweir.queries.preparation import audit_timestamp
from flowweir.reports.profiles import column_profile
from flowweir.schema import BIGINT, STRING, columns
from flowweir.sources.tables import read_flows
from tests.builders import flow, make_df, collect_sorted_rows, table


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = table(spark, "a int, b int", [(1, 2)])
    assert cleaning.normalize_columns(df.toDF(" Dur", "Attack Cat ")).columns == [
        "dur",
        "attack_cat",
    ]
    with pytest.raises(InputRefused, match="dur"):
        cleaning.normalize_columns(df.toDF(" Dur", "dur"))


def test_fill_missing_preserves_infinity_and_blank_strings(spark):
    df = table(spark, "x double, t string", [(None, None), (nan, " "), (inf, "")])
    assert collect_sorted_rows(cleaning.fill_missing(df)) == [
        (0, " "),
        (0, "unknown"),
        (inf, ""),
    ]


def test_null_and_zero_are_not_duplicates(spark):
    df = table(
        spark, "k int, x double", [(1, None), (1, None), (1, 0.0), (1, nan), (1, nan)]
    )
    assert cleaning.drop_duplicates(df).count() == 3
    assert cleaning.drop_duplicates(df, ["k"]).count() == 1


def test_labels_are_truncated_toward_zero(spark):
    df = table(
        spark,
        "dur string, label string",
        [("2", "1.9"), ("3", "-0.9"), ("4", "1e12"), ("-", "NaN")],
    )
    assert collect_sorted_rows(cleaning.cast_features(df)) == [
        (None, None),
        (2, 1),
        (3, 0),
        (4, None),
    ]
    assert collect_sorted_rows(cleaning.coerce_numeric(df)) == [
        (0, 0),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def test_conform_to_schema_drops_adds_and_casts_columns(spark):
    conformed_df = cleaning.conform_to_schema(
        table(spark, "extra int, N int", [(9, 1)]), columns(name=STRING, n=BIGINT)
    )
    assert conformed_df.dtypes == [("name", "string"), ("n", "bigint")]
    assert collect_sorted_rows(conformed_df) == [(None, 1)]


def test_all_records_share_one_load_timestamp(spark, odd_dir):
    timestamp_counts_df = (
        audit_timestamp(spark, odd_dir).groupBy("load_timestamp").count()
    )
    assert collect_sorted_rows(timestamp_counts_df, "count") == [
        (read_flows(spark, odd_dir).count(),)
    ]


def test_column_profile_includes_measures_and_excludes_label(spark):
    column_names = {
        name
        for (name,) in collect_sorted_rows(
            column_profile(make_df(spark, [flow(1)])), "column_name"
        )
    }
    assert len(column_names) == 14 and "label" not in column_names


def test_extracts_are_unioned_by_position(spark, tmp_path):
    table(spark, "a int, b int", [(1, 2)]).write.parquet(f"{tmp_path}/train")
    table(spark, "b int, a int", [(3, 4)]).write.parquet(f"{tmp_path}/test")
    table(spark, "a int", [(5,)]).write.parquet(f"{tmp_path}/narrow")
    combined_df = read_extracts(spark, f"{tmp_path}/train", f"{tmp_path}/test")
    assert collect_sorted_rows(combined_df, "a", "b", "dataset_split") == [
        (1, 2, "train"),
        (3, 4, "test"),
    ]
    with pytest.raises(InputRefused, match="2 columns"):
        read_extracts(spark, f"{tmp_path}/train", f"{tmp_path}/narrow")


def test_union_by_name_preserves_non_numeric_strings(spark):
    numeric_df = table(spark, "port int, rate double", [(80, 1.0)])
    string_df = table(spark, "port string", [("-",)])
    combined_df = unions.union_by_name(numeric_df, string_df)
    assert collect_sorted_rows(combined_df) == [("-", None), ("80", 1.0)]


@pytest.mark.parametrize(
    ("rule", "changes"),
    [
        ("null_label", {"label": None}),
        ("invalid_label", {"label": 2}),
        ("negative_duration", {"dur": -inf}),
        ("negative_bytes", {"sbytes": -1, "dbytes": -1}),
        ("negative_bytes", {"sbytes": None, "dbytes": -1}),
        ("invalid_split", {"dataset_split": "Train"}),
        ("invalid_split", {"dataset_split": None}),
    ],
)
def test_each_quality_rule_fails_independently(spark, rule, changes):
    report = quality.check_quality(
        make_df(spark, [flow(1, **changes), flow(2, dur=nan, sbytes=None)])
    )
    assert (report.failed_rules, report.violations[rule], report.rules_passed) == (
        [rule],
        1,
        4,
    )
    with pytest.raises(DataQualityError, match="1 of 5"):
        report.enforce()


def test_rejected_batch_does_not_overwrite_published_data(spark, tmp_path, caplog):
    output_path = str(tmp_path / "published")
    assert (
        collect_sorted_rows(
            gate.publish_if_valid(make_df(spark, [flow(1), flow(1)]), output_path),
            "published",
        )
        == [(True,)] * 5
    )
    report_df = gate.publish_if_valid(
        make_df(spark, [flow(2), flow(3, label=None, dur=-1.0)]), output_path
    )
    assert set(collect_sorted_rows(report_df, "published", "rules_passed")) == {
        (False, 3)
    }
    assert "2 of 5 quality rules failed" in caplog.text
    assert collect_sorted_rows(spark.read.parquet(output_path), "flow_id") == [(1,)]


def test_flows_are_published_or_quarantined_and_rerun_overwrites_both_outputs(
    spark, tmp_path, namespace
):
    output_path = str(tmp_path / "published")
    quarantine_table = f"{namespace}.quarantine"
    gate.publish_with_quarantine(
        make_df(spark, [flow(1, dataset_split="test"), flow(2, label=5)]),
        output_path,
        quarantine_table,
    )
    invalid_flow = flow(4, label=None, dataset_split="dev")
    quarantined_df = gate.publish_with_quarantine(
        make_df(spark, [flow(3, dur=None), invalid_flow, invalid_flow]),
        output_path,
        quarantine_table,
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "flow_id", "dataset_split"
    ) == [(3, "train")]
    assert collect_sorted_rows(quarantined_df, "flow_id", "reasons", "proto") == [
        (4, "null_label,invalid_split", "tcp")
    ]
