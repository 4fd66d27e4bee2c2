"""Tests that live jobs match a full batch run regardless of batching, arrival order or crashes."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clusterwatch.operators.detector import Detector
from clusterwatch.plans import daily_scores, daily_scores_sql
from clusterwatch.plans.traffic import profile_detector
from clusterwatch.sources.tables import read_table
from clusterwatch.streaming import (
    alerts,
    incidents,
    incidents_sql,
    leaderboard,
    leaderboard_sql,
    monitors,
    monitors_sql,
)
from clusterwatch.streaming.feed import STATE_STORE_DEFAULTS, read_live_stream
from tests import brute_force
from tests.awkward_tables import LIVE_SCHEMA, make_record
from tests.comparing import assert_same_rows, to_sorted_pandas, run_sql
from tests.stopping import delete_last_commit

NOON = datetime(2025, 3, 1, 12)


class SimulatedFeed:
    """A streaming source that tests populate one file at a time, plus a job output directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data_dir = str(base_dir)
        self.output = f"{base_dir}/output"
        self.files = base_dir / "live_connections.parquet"
        self.files.mkdir()

    def stream(self):
        return read_live_stream(self.spark, self.data_dir)

    def deliver(self, rows):
        pq.write_table(rows, self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def replay(self, rows, run_job):
        """Process the rows in two batches, simulating a crash that replays the first batch."""
        self.deliver(rows[: len(rows) // 2])
        run_job()
        delete_last_commit(self.output)
        self.deliver(rows[len(rows) // 2 :])
        run_job()


@pytest.fixture
def feed(spark, tmp_path):
    return SimulatedFeed(spark, tmp_path)


@pytest.fixture(scope="module")
def deliveries(data_dir):
    """Return the live connections in random order."""
    table = pq.read_table(f"{data_dir}/live_connections.parquet")
    return table.take(np.random.default_rng(0).permutation(len(table)))


@pytest.fixture(scope="module")
def detector(spark, data_dir):
    return profile_detector(spark, data_dir)


def make_anomalous_connections(*minutes):
    """Build anomalous connections to a single host at the given minutes after noon."""
    timestamps = {
        int(1000 * minute): NOON + timedelta(minutes=minute) for minute in minutes
    }
    rows = [
        make_record(
            conn_id=conn_id, host_id=1, started_at=ts, received_at=ts, duration=10**9
        )
        for conn_id, ts in timestamps.items()
    ]
    return pa.Table.from_pylist(rows, LIVE_SCHEMA)


def test_hourly_counts(spark, data_dir, feed, deliveries):
    attack_types_df = read_table(spark, data_dir, "attack_types")

    def run_job():
        monitors.start_hourly_counts(
            feed.stream(), attack_types_df, feed.output
        ).awaitTermination()

    feed.replay(deliveries, run_job)
    expected = run_sql(monitors_sql.STREAM_HOURLY_FAMILY_COUNTS, data_dir)
    assert_same_rows(monitors.hourly_counts_table(feed.output).read(spark), expected)
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS)


def test_counts_arbitrarily_late_rows(spark, feed):
    for minutes in ([0, 600_000], [600_000, 590, 5]):
        feed.deliver(make_anomalous_connections(*minutes))
        monitors.start_scaling_statistics(feed.stream(), feed.output).awaitTermination()
    assert {
        row.n for row in monitors.scaling_statistics(spark, feed.output).collect()
    } == {4}


def test_cluster_windows(spark, data_dir, feed, deliveries, detector):
    def run_job():
        query = monitors.start_cluster_windows(
            feed.stream(), detector.model, feed.output
        )
        query.awaitTermination()

    feed.replay(deliveries, run_job)
    expected = run_sql(monitors_sql.STREAM_CLUSTER_WINDOWS, data_dir)
    assert_same_rows(monitors.cluster_windows_table(feed.output).read(spark), expected)


def test_scaling_statistics(spark, data_dir, feed, deliveries):
    feed.replay(
        deliveries,
        lambda: monitors.stream_scaling_statistics(spark, feed.data_dir, feed.output),
    )
    expected = run_sql(monitors_sql.STREAM_SCALING_STATISTICS, data_dir)
    assert_same_rows(monitors.scaling_statistics(spark, feed.output), expected)


def test_incidents(spark, data_dir, feed, deliveries, detector):
    feed.replay(
        deliveries,
        lambda: incidents.start(
            feed.stream(), detector, feed.output
        ).awaitTermination(),
    )
    expected = run_sql(incidents_sql.STREAM_HOST_INCIDENTS, data_dir)
    assert_same_rows(incidents.incidents(spark, feed.output), expected)


def test_late_row_merges_incidents_and_session_gap_is_inclusive(spark, feed, detector):
    for minutes, sizes in [([0, 10, 29, 39.001], [2, 1, 1]), ([19], [4, 1])]:
        feed.deliver(make_anomalous_connections(*minutes))
        incidents.start(feed.stream(), detector, feed.output).awaitTermination()
        assert (
            list(
                to_sorted_pandas(incidents.incidents(spark, feed.output), "first_at").n
            )
            == sizes
        )


def test_leaderboard_is_readable_while_query_runs(
    spark, data_dir, feed, deliveries, detector
):
    def run_job():
        query = leaderboard.start(
            feed.stream(), detector.model, feed.output, "1 second"
        )
        try:
            query.processAllAvailable()
            assert leaderboard.leaders(spark, feed.output).count() == 100
        finally:
            query.stop()

    feed.replay(deliveries, run_job)
    expected = run_sql(leaderboard_sql.STREAM_TOP_DISTANCES, data_dir)
    assert_same_rows(leaderboard.leaders(spark, feed.output), expected)


def test_alerts_reuse_saved_detector_and_match_batch_scoring(
    spark, data_dir, traffic, feed, deliveries
):
    archives = [pq.read_table(f"{data_dir}/connections.parquet")]
    archives.append(archives[0][:10])

    def run_job():
        pq.write_table(archives.pop(0), f"{feed.data_dir}/connections.parquet")
        alerts.stream_detect_anomalies(spark, feed.data_dir, feed.output)

    feed.replay(deliveries, run_job)
    saved_detector = Detector.load(spark, f"{feed.output}/detector")
    assert saved_detector.model.space.n_rows == len(traffic.archive)
    scored_df = saved_detector.score(
        read_table(spark, data_dir, "live_connections").distinct()
    )
    expected = saved_detector.model.with_centroid(scored_df.where("is_anomaly")).select(
        *alerts.ALERT_TYPES
    )
    assert_same_rows(alerts.alerts(spark, feed.output), expected.toArrow())
    n_valid = len(brute_force.filter_valid_rows(deliveries.to_pandas()))
    assert (
        spark.read.parquet(f"{feed.output}/unusable").count()
        == len(deliveries) - n_valid
    )


def test_daily_upsert_is_idempotent_in_any_order(
    spark, data_dir, traffic, detector, tmp_path
):
    live_df = read_table(spark, data_dir, "live_connections")
    output = str(tmp_path)
    table = daily_scores.score_table(output)
    dates = traffic.live.received_at.dt.date
    daily_scores.upsert_daily_scores(live_df, detector, output, [dates.max()])
    assert table.read(spark).count() == (dates == dates.max()).sum()

    # Simulate a crash mid-commit: only some files are written and the day is not marked complete.
    for path in [
        next(tmp_path.glob("scores/*/*.parquet")),
        *tmp_path.glob("finished_days/part-*"),
    ]:
        path.unlink()
    daily_scores.upsert_daily_scores(
        live_df.where("src_bytes > 0"), detector, output, [dates.min()]
    )
    daily_scores.upsert_daily_scores(live_df, detector, output)
    assert spark.read.parquet(table.path).count() == len(traffic.live)

    files_before = set(tmp_path.rglob("*"))
    daily_scores.upsert_daily_scores(live_df, detector, output)
    assert set(tmp_path.rglob("*")) == files_before
    assert_same_rows(
        table.read(spark), run_sql(daily_scores_sql.DAILY_SCORE_UPSERT, data_dir)
    )


def test_daily_upsert_does_not_rescan_input_for_each_day(spark, detector, feed):
    feed.deliver(make_anomalous_connections(*range(0, 5 * 1440, 1440)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    live_df = read_table(spark, feed.data_dir, "live_connections")
    daily_scores.upsert_daily_scores(
        live_df.mapInArrow(count_rows, live_df.schema), detector, feed.output
    )
    assert (
        rows_read.value,
        daily_scores.score_table(feed.output).read(spark).count(),
    ) == (10, 5)


def test_leaderboard_keeps_top_n_distinct_connections_per_partition(spark):
    duplicated_df = spark.range(0, 60_000, 1, 2).selectExpr("id div 3 AS conn_id")
    scored_df = duplicated_df.selectExpr("conn_id", "double(conn_id) AS sq_dist")
    top_ids = sorted(
        row.conn_id
        for row in leaderboard.get_top_n_per_partition(scored_df, 2).collect()
    )
    assert top_ids == [9998, 9999, 19_998, 19_999]
