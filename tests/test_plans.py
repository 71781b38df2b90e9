"""Tests for physical plan and shared storage properties that matter only at scale."""

import re
from types import SimpleNamespace

import pytest

from flowweir.plans import loading
from flowweir.plans.training import read_training_slice
from flowweir.queries import attacks, detectors, runs, threats
from flowweir.queries.catalog import get_query_sql
from flowweir.reports.deliveries import damaged_lines
from flowweir.sources import storage
from flowweir.sources.delivery import read_landed_delivery
from flowweir.sources.tables import read_flows
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(attacks.top_attack_share(spark, small_dir))
    assert "EqualTo(label,1)" in plan
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<flow_id:bigint,attack_cat:string,label:int>"
    }


def test_detector_reports_push_down_label_filter(spark, small_dir, plan_of):
    assert re.search(
        r"PushedFilters: \[.*In\(label",
        plan_of(detectors.classification_metrics(spark, small_dir)),
    )


def test_scan_detection_counts_distinct_values_only_in_candidate_windows(
    spark, small_dir, plan_of
):
    plan = plan_of(threats.scan_detection(spark, small_dir))
    assert re.search(r"Expand.*Join.*Filter .*targets#\d+L >= 20", plan, re.DOTALL)


def test_partial_aggregation_deduplicates_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(attacks.protocol_distribution(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(flow_id.*\n.*HashAggregate\(keys=\[flow_id", plan
    )


@pytest.mark.parametrize(
    "query", [attacks.top_ports_per_attack, runs.best_runs_per_experiment]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query",
    [
        detectors.roc_auc,
        detectors.threshold_curve,
        threats.beaconing_pairs,
        threats.recon_then_exploit,
    ],
)
def test_window_functions_run_per_block_or_on_block_aggregates(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_lines_are_parsed_once_without_a_shuffle(spark, small_dir, plan_of):
    delivery = read_landed_delivery(spark, small_dir)
    for result in (delivery.flows().filter("label = 1"), damaged_lines(delivery)):
        plan = plan_of(result)
        assert (
            plan.count("regexp_extract_all"),
            plan.count("FileScan"),
            plan.count("Exchange"),
        ) == (1, 1, 0)


def test_training_slice_lists_only_train_partition(spark, small_dir, tmp_path):
    loading.archive_records(read_flows(spark, small_dir), str(tmp_path))
    files = read_training_slice(spark, str(tmp_path)).inputFiles()
    assert files and all("dataset_split=train" in path for path in files)


@pytest.mark.parametrize(
    "query", [detectors.roc_auc, detectors.threshold_curve, threats.recon_then_exploit]
)
def test_results_are_correct_after_shuffle_output_loss(spark, odd_dir, query):
    result = query(spark, odd_dir)
    result.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result, odd_dir, get_query_sql(query))


def test_temp_paths_and_checkpoints_use_shared_storage(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_temp_path(spark, "test").startswith(shared_dir)
    assert all(
        shared_dir in path
        for path in storage.checkpoint_table(spark.range(3)).inputFiles()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.scratch_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(storage.exists(spark, path) for path in files)
    assert not any(storage.exists(spark, path) for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)
