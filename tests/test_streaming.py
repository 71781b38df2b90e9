"""Tests for streaming jobs with out-of-order data, duplicate rows, failures and restarts."""

import functools
import random

import pytest
from pyspark.errors import StreamingQueryException

from flowweir.errors import InputRefused
from flowweir.ml.linear_model import LinearModel, load_latest_saved_model
from flowweir.queries import streams
from flowweir.queries.quality import QUARANTINE_BAD_FLOWS_SQL
from flowweir.sources import storage
from flowweir.sources.batch_table import BatchLog, StateTable
from flowweir.sources.tables import read_table, stream_table
from flowweir.streaming.alerts import FloodAlerts, ScoreAlerts
from flowweir.streaming.curation import LakeCurator
from flowweir.streaming.episodes import AttackEpisodes
from flowweir.streaming.monitors import AttackMonitor, LiveSummary
from flowweir.streaming.outcomes import DetectorOutcomes
from flowweir.streaming.retraining import SelfRetrainingScorer
from tests.builders import (
    timestamp_at,
    append_table_file,
    fail_on_call,
    flow,
    make_df,
    make_review,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, connect
from tests.odd_data import generate_edge_case_tables

SECONDS_PER_DAY = 86_400


def catch_up(job, input_dir):
    """Run a job on all available input files, reading one file per table in each micro-batch."""
    return job.catch_up(
        *(
            stream_table(job.spark, str(input_dir), name, files_per_batch=1)
            for name in job.inputs
        )
    )


def assert_selected_columns_match_sql(result_df, data_dir, statement):
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def fail_once_in_batch(monkeypatch, target, method_name, failing_batch_id, after):
    """Patch a method to raise once for the given batch ID, which must be its last argument.

    If `after` is true, the original method runs before the error is raised.
    """
    original = getattr(target, method_name)
    failures = []

    def fail_once(*args):
        if args[-1] != failing_batch_id or failures:
            return original(*args)
        failures.append(original(*args) if after else None)
        raise OSError("simulated outage")

    monkeypatch.setattr(target, method_name, fail_once)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(LakeCurator, streams.STREAM_CURATE_FLOWS_SQL, id="curation"),
        pytest.param(LiveSummary, streams.STREAM_ATTACK_SUMMARY_SQL, id="summary"),
        pytest.param(AttackMonitor, streams.STREAM_ATTACK_MONITOR_SQL, id="monitor"),
        pytest.param(ScoreAlerts, streams.STREAM_SCORE_ALERTS_SQL, id="score alerts"),
        pytest.param(AttackEpisodes, streams.STREAM_ATTACK_EPISODES_SQL, id="episodes"),
        pytest.param(FloodAlerts, streams.STREAM_FLOOD_ALERTS_SQL, id="floods"),
        pytest.param(
            DetectorOutcomes, streams.STREAM_DETECTOR_OUTCOMES_SQL, id="outcomes"
        ),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_two_failures(
    spark, odd_dir, tmp_path, monkeypatch, kind, statement
):
    def make_job():
        job_kwargs = (
            {"model": load_latest_saved_model(spark, odd_dir)}
            if kind is ScoreAlerts
            else {}
        )
        return kind(spark, str(tmp_path / "job"), **job_kwargs)

    tables = generate_edge_case_tables()
    for name in kind.inputs:
        for records in (tables[name][0::3], tables[name][1::3], [], tables[name][2::3]):
            append_table_file(tmp_path, name, records)
    fail_once_in_batch(monkeypatch, kind, "process", 1, after=True)
    mid_batch_write = (
        (BatchLog, "append")
        if kind in (LakeCurator, ScoreAlerts, DetectorOutcomes)
        else (StateTable, "replace")
    )
    fail_once_in_batch(monkeypatch, *mid_batch_write, 3, after=True)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="simulated"):
            catch_up(make_job(), tmp_path)
    assert_selected_columns_match_sql(
        catch_up(make_job(), tmp_path), odd_dir, statement
    )
    if kind is LakeCurator:
        assert_selected_columns_match_sql(
            make_job().quarantine.history(), odd_dir, QUARANTINE_BAD_FLOWS_SQL
        )


def test_running_job_ingests_new_files(spark, tmp_path, namespace):
    job = LiveSummary(spark, str(tmp_path / "job"), f"{namespace}.summary")
    statement = f"SELECT label, flow_count FROM {namespace}.summary"
    append_table_file(tmp_path, "flow_records", [flow(1)])
    query = job.start(
        stream_table(spark, str(tmp_path), "flow_records"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert (
            collect_sorted_rows(job.result(), "label", "flow_count")
            == collect_sorted_rows(spark.sql(statement))
            == [(0, 1)]
        )
        append_table_file(
            tmp_path, "flow_records", [flow(1), flow(2), flow(3, label=1)]
        )
        # The first call may return based on a directory listing that started before the file was written.
        for _ in range(2):
            query.processAllAvailable()
        assert (
            collect_sorted_rows(job.result(), "label", "flow_count")
            == collect_sorted_rows(spark.sql(statement))
            == [(0, 2), (1, 1)]
        )
    finally:
        query.stop()


def test_tables_without_checkpoint_are_not_overwritten(spark, tmp_path):
    append_table_file(tmp_path, "flow_records", [flow(1)])
    (tmp_path / "job" / "summary").mkdir(parents=True)
    with pytest.raises(InputRefused, match="no checkpoint"):
        catch_up(LiveSummary(spark, str(tmp_path / "job")), tmp_path)


def test_late_flow_merges_two_episodes_across_midnight(spark, tmp_path):
    job = AttackEpisodes(spark, str(tmp_path / "job"))
    append_table_file(
        tmp_path,
        "flow_records",
        [flow(1, -300, label=1), flow(2, 300, label=1, dstip="198.51.100.2")],
    )
    assert collect_sorted_rows(catch_up(job, tmp_path), "flows", "victims") == [
        (1, 1),
        (1, 1),
    ]
    append_table_file(
        tmp_path,
        "flow_records",
        [flow(3, 0, label=1, received_at=timestamp_at(3 * SECONDS_PER_DAY))],
    )
    assert collect_sorted_rows(
        catch_up(job, tmp_path), "flows", "victims", "total_bytes"
    ) == [(3, 2, 450)]


def test_flow_with_clock_skew_does_not_rewrite_other_partitions(spark, tmp_path):
    job = AttackEpisodes(spark, str(tmp_path / "job"))
    job.process(
        make_df(
            spark,
            [flow(day, day * SECONDS_PER_DAY + 3_600, label=1) for day in range(4)],
        ),
        0,
    )
    initial_files = {*job.targets.current().inputFiles(), *job.result().inputFiles()}
    job.process(
        make_df(
            spark,
            [
                flow(
                    9,
                    -timestamp_at(0).timestamp(),
                    label=1,
                    received_at=timestamp_at(4 * SECONDS_PER_DAY),
                )
            ],
        ),
        1,
    )
    assert initial_files < {
        *job.targets.current().inputFiles(),
        *job.result().inputFiles(),
    }
    assert job.result().count() == 5


def test_filesystem_calls_and_summary_file_count_stay_constant_across_batches(
    spark, tmp_path, monkeypatch
):
    job = LiveSummary(spark, str(tmp_path))
    calls = fail_on_call(monkeypatch, storage, "_locate")
    batch_costs = []
    for batch_id in range(5):
        calls.clear()
        job.process(make_df(spark, [flow(batch_id)]), batch_id)
        batch_costs.append((len(calls), len(list(tmp_path.glob("summary*/**/*")))))
    assert len(set(batch_costs[1:])) == 1 and collect_sorted_rows(
        job.result(), "flow_count"
    ) == [(5,)]


def test_flood_alert_is_retracted_when_unanswered_ratio_drops(spark, tmp_path):
    job = FloodAlerts(spark, str(tmp_path / "job"), min_flows=2)
    late_flow = flow(3, state="INT", received_at=timestamp_at(3_601))
    append_table_file(
        tmp_path,
        "flow_records",
        [
            flow(1, state=None),
            flow(2, state="INT", received_at=timestamp_at(3_600)),
            late_flow,
            late_flow,
        ],
    )
    assert (
        collect_sorted_rows(catch_up(job, tmp_path), "flows", "unanswered")
        == [(2, 2)] * 5
    )
    append_table_file(tmp_path, "flow_records", [flow(4, 60), flow(5, 60), late_flow])
    assert catch_up(job, tmp_path).toArrow()["window_start"].to_pylist() == [
        timestamp_at(-240)
    ]
    assert job.too_late() == 1


def test_pending_score_is_matched_when_its_flow_arrives(spark, tmp_path):
    job = DetectorOutcomes(spark, str(tmp_path / "job"))
    score = {
        "score_id": 1,
        "flow_id": 7,
        "detector": "edge",
        "scored_at": timestamp_at(-600),
        "score": 0.9,
    }
    append_table_file(tmp_path, "detector_scores", [score])
    append_table_file(tmp_path, "flow_records", [])
    assert collect_sorted_rows(catch_up(job, tmp_path), "outcome") == [("unmatched",)]
    append_table_file(tmp_path, "flow_records", [flow(7, label=1)])
    assert collect_sorted_rows(catch_up(job, tmp_path), "outcome") == [("tp",)]


def make_scorer(spark, input_dir):
    always_negative_model = LinearModel(-1.0, (), model_id=4)
    read_reviews = functools.partial(read_table, spark, str(input_dir), "label_reviews")
    return SelfRetrainingScorer(
        spark, f"{input_dir}/job", always_negative_model, read_reviews
    )


def test_drift_triggers_retraining_on_point_in_time_reviews(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    for day in range(5):
        duration_shift = 100 if day >= 2 else 0
        flows = [
            flow(
                day * 1_000 + n,
                day * SECONDS_PER_DAY + n,
                dur=rng.random() + duration_shift,
                sttl=250 if n % 2 else 60,
                label=None,
            )
            for n in range(500)
        ]
        append_table_file(tmp_path, "flow_records", flows)
    # The first reviews arrive on the third day. Conflicting reviews are timestamped after the stream ends.
    append_table_file(
        tmp_path,
        "label_reviews",
        [make_review(n, 2_000 + n, 2.5 * SECONDS_PER_DAY, n % 2) for n in range(60)],
    )
    append_table_file(
        tmp_path,
        "label_reviews",
        [
            make_review(100 + n, 2_000 + n, 9 * SECONDS_PER_DAY, 1 - n % 2)
            for n in range(300)
        ],
    )

    fail_once_in_batch(monkeypatch, SelfRetrainingScorer, "process", 3, after=True)
    with pytest.raises(StreamingQueryException, match="simulated"):
        catch_up(make_scorer(spark, tmp_path), tmp_path)
    scores = catch_up(make_scorer(spark, tmp_path), tmp_path)
    batch_counts = collect_sorted_rows(scores.groupBy("batch_id", "model_id").count())
    assert batch_counts == [
        (0, 4, 500),
        (1, 4, 500),
        (2, 4, 500),
        (3, 4, 500),
        (4, 5, 500),
    ]
    assert scores.filter("model_id = 5 AND prediction = flow_id % 2").count() == 500
    drifted_features = make_scorer(spark, tmp_path).checks.history().filter("drifted")
    assert collect_sorted_rows(drifted_features, "batch_id", "feature") == [
        (2, "dur"),
        (3, "dur"),
    ]


def test_drift_check_accumulates_small_batches_and_retraining_requires_reviews(
    spark, tmp_path
):
    job = make_scorer(spark, tmp_path)
    batch_sizes = [100, 3, 3, 3]
    append_table_file(tmp_path, "label_reviews", [])
    for batch_id, size in enumerate(batch_sizes):
        flows = [
            flow(
                batch_id * 1_000 + n,
                batch_id * SECONDS_PER_DAY,
                dur=n + 500.0 * batch_id,
                label=n % 2,
            )
            for n in range(size)
        ]
        job.process(make_df(spark, flows), batch_id)
    drift_checks = collect_sorted_rows(
        job.checks.history().filter("feature = 'dur'"), "flows", "drifted"
    )
    assert (
        drift_checks == [(3, False), (6, False), (9, True)]
        and job.live_model().model_id == 4
    )

    # Label the first day's longer flows as attacks. The longest are withdrawn, so their labels must be ignored.
    reviews = [
        make_review(n, n, SECONDS_PER_DAY, int(30 <= n < 60), withdrawn=n >= 60)
        for n in range(100)
    ]
    append_table_file(tmp_path, "label_reviews", reviews)
    job.process(make_df(spark, flows), len(batch_sizes) - 1)
    predictions = job.live_model().score(
        make_df(spark, [flow(1, dur=25.0), flow(2, dur=35.0)]), "flow_id"
    )
    assert collect_sorted_rows(predictions, "flow_id", "model_id", "prediction") == [
        (1, 5, 0),
        (2, 5, 1),
    ]
