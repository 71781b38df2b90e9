"""End-to-end CLI tests, from synthetic CSV files to a scored table."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from flowweir.cli import EXIT_INVALID_INPUT, main
from flowweir.ml.linear_model import LinearModel
from flowweir.ml.registry import ModelRegistry
from tests.builders import (
    flow,
    make_review,
    collect_sorted_rows,
    table,
    write_csv,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_daily_and_training_pipelines_run_end_to_end(spark, run, tmp_path, namespace):
    lines = [
        f"{n},{n % 2 * 30 + n},{n},5,{'DoS' if n % 2 else 'Normal'},{n % 2}"
        for n in range(20)
    ]
    header = "id,dur,sbytes,dbytes,attack_cat,label"
    train_csv, test_csv = (
        write_csv(tmp_path / name, header, *lines) for name in ("train.csv", "test.csv")
    )
    flows_table = f"{namespace}.flows"
    model_dir = tmp_path / "model"
    runs_dir = tmp_path / "runs"

    assert "DoS" in run(
        "daily",
        train_csv,
        test_csv,
        tmp_path / "lake",
        flows_table,
        f"{namespace}.summary",
        "--retry-delay",
        0,
    )
    assert "40" in run("sql", f"SELECT count(*) FROM {flows_table}")
    assert "val_auc" in run(
        "train", flows_table, model_dir, runs_dir, "--retry-delay", 0
    )
    assert "challenger_auc" in run(
        "promote",
        flows_table,
        tmp_path / "registry",
        runs_dir,
        "--first-model",
        model_dir,
    )
    assert "roc_auc" in run(
        "baseline-chain",
        tmp_path,
        tmp_path / "features",
        f"{namespace}.features",
        runs_dir,
    )
    run("query", "run_comparison", runs_dir, "--output", tmp_path / "compared")
    assert spark.read.parquet(str(tmp_path / "compared")).count() == 3

    data_dir = write_tables(
        tmp_path / "data", flow_records=[flow(1, dur=90.0, sbytes=1)]
    )
    assert "probability" in run("score", data_dir, model_dir, f"{namespace}.scores")
    assert "192.0.2.1" in run(
        "stream", "alerts", data_dir, tmp_path / "alerts", "--model", model_dir
    )


@pytest.mark.parametrize(
    ("kind", "column"),
    [("tuned", "mean_auc"), ("categories", "predicted"), ("anomalies", "flagged")],
)
def test_trains_non_default_model_kinds_from_warehouse(
    run, small_dir, tmp_path, namespace, kind, column
):
    run("archive", small_dir, tmp_path / "lake")
    run(
        "load-warehouse",
        tmp_path / "lake",
        f"{namespace}.flows",
        f"{namespace}.summary",
    )
    assert column in run(
        "train",
        f"{namespace}.flows",
        tmp_path / "model",
        tmp_path / "runs",
        "--kind",
        kind,
    )
    score_output = run("score", small_dir, tmp_path / "model", f"{namespace}.scores")
    assert ("probability" if kind == "tuned" else column) in score_output


def test_scoring_with_registry_uses_latest_promoted_model(
    spark, run, tmp_path, namespace
):
    data_dir = write_tables(tmp_path, flow_records=[flow(1)])
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    for promoted in (True, False, True, False, False):
        registry.add(LinearModel(0.0, ()), promoted)
    run("score", data_dir, registry.path, f"{namespace}.scores")
    assert collect_sorted_rows(spark.table(f"{namespace}.scores"), "model_id") == [(3,)]
    registry.versions().drop("promoted").write.parquet(f"{tmp_path}/heap")
    assert (
        main(["score", data_dir, f"{tmp_path}/heap", f"{namespace}.scores"])
        == EXIT_INVALID_INPUT
    )


def test_jdbc_fetch_and_export_read_credentials_from_environment(
    spark, run, namespace, monkeypatch
):
    calls = []
    bounds_df = table(spark, "low long, high long", [(5, 90)])
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _reader, **options: calls.append(options) or bounds_df,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda _writer, **options: calls.append(options)
    )
    # The JDBC URL and password are dummy values.
    monkeypatch.setenv("FLOWWEIR_JDBC_PASSWORD", "made-up")
    assert "90" in run(
        "fetch",
        "jdbc:postgresql://warehouse.example/flows",
        "events",
        f"{namespace}.events",
    )
    run(
        "export",
        f"{namespace}.events",
        "jdbc:postgresql://warehouse.example/flows",
        "copy",
        "--mode",
        "replace",
    )
    assert [call["password"] for call in calls] == [
        "made-up"
    ] * 3 and "truncate" not in calls[-1]


def test_quarantine_and_load_days_commands_process_flow_records(
    run, tmp_path, namespace
):
    data_dir = write_tables(tmp_path, flow_records=[flow(1), flow(2, label=7)])
    assert "invalid_label" in run(
        "quarantine", data_dir, tmp_path / "published", f"{namespace}.quarantine"
    )
    assert "Normal" in run("load-days", data_dir, namespace, "2025-03-04")


def test_sql_and_training_reflect_merged_reviews(spark, run, tmp_path, namespace):
    reviews = [make_review(n, n, 60, withdrawn=n >= 6) for n in range(10)]
    data_dir = write_tables(
        tmp_path,
        flow_records=[flow(n, sttl=n) for n in range(20)],
        label_reviews=reviews,
    )
    flows_table = f"{namespace}.flows"
    run("archive", data_dir, tmp_path / "lake")
    run("load-warehouse", tmp_path / "lake", flows_table, f"{namespace}.summary")
    assert "DoS" in run("merge-reviews", data_dir, flows_table)
    assert "16/6" in run(
        "sql", f"SELECT count(*) || '/' || sum(label) FROM {flows_table}"
    )
    run("train", flows_table, tmp_path / "model", tmp_path / "runs")
    run_entries = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/runs/run_entries.parquet"),
            "entry_name",
            "text_value",
        )
    )
    assert (run_entries["total_samples"], run_entries["attack_samples"]) == ("16", "6")


def test_invalid_input_returns_dedicated_exit_code(spark, tmp_path):
    assert (
        main(["curate", f"{tmp_path}/a.csv", f"{tmp_path}/b.csv", f"{tmp_path}/lake"])
        == EXIT_INVALID_INPUT
    )
    assert main(["query", "no_such_query", str(tmp_path)]) == EXIT_INVALID_INPUT
