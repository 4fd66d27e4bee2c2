"""Tests for fitted detectors, checked against brute-force scoring on their saved centroids."""

import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clusterwatch.plans import profile_anomalies
from clusterwatch.plans.backtest import backtest_detector
from clusterwatch.plans.traffic import archive
from clusterwatch.sources.schema import CATEGORIES, NUMERICS
from tests import brute_force
from tests.comparing import (
    assert_close,
    assert_valid_centres,
    close_to,
    to_sorted_pandas,
)


def test_logs_profile_threshold(spark, data_dir, traffic, caplog):
    with caplog.at_level(logging.INFO, logger="clusterwatch"):
        profile_anomalies.flag_profile_anomalies(spark, data_dir)
    _, distances = brute_force.nearest(traffic.mixed, traffic.profile_vectors)
    assert caplog.records[-1].args[0] == close_to(
        brute_force.nth_largest(distances, 100)
    )


def test_scores_incomplete_connections_on_non_missing_features(
    spark, data_dir, traffic
):
    scored = to_sorted_pandas(
        profile_anomalies.score_incomplete_connections(spark, data_dir), "conn_id"
    )
    rows = traffic.table("connections").sort_values("conn_id")
    rows = rows[~rows.conn_id.isin(traffic.archive.conn_id)]
    is_present = np.hstack(
        [np.isfinite(rows[list(NUMERICS)]), rows[list(CATEGORIES)].notna()]
    )
    widths = [1] * len(NUMERICS) + [
        traffic.archive[name].nunique() - 1 for name in CATEGORIES
    ]
    sq_diffs = (
        brute_force.encode(rows, traffic.archive)[:, None] - traffic.profile_vectors
    ) ** 2
    distances = sq_diffs.sum(axis=2, where=is_present.repeat(widths, axis=1)[:, None])

    assert list(scored.conn_id) == list(rows.conn_id)
    assert list(scored.n_missing) == list((~is_present).sum(axis=1))
    assert list(scored.profile_id) == list(
        traffic.profiles.profile_id.iloc[distances.argmin(1)]
    )
    assert_close(scored.sq_dist, distances.min(axis=1))
    _, archive_distances = brute_force.nearest(traffic.mixed, traffic.profile_vectors)
    assert_close(scored.threshold, brute_force.nth_largest(archive_distances, 100))
    assert scored.is_anomaly.equals(scored.sq_dist >= scored.threshold * (1 - 1e-9))


def test_backtest_trains_only_on_prior_weeks(spark, data_dir, tmp_path):
    table = pq.read_table(f"{data_dir}/connections.parquet")
    times = np.array(
        ["2025-02-09T23:59", "2025-02-10", "2025-02-16T23:59", "2025-03-05"], "M8[us]"
    )
    started_at = pa.array(np.resize(times, len(table)))
    table = table.drop_columns("started_at").append_column("started_at", started_at)
    pq.write_table(table, tmp_path / "connections.parquet")
    rows = brute_force.filter_valid_rows(table.to_pandas())

    report = sorted(backtest_detector(spark, str(tmp_path), k=20).collect())
    assert [str(week.week_start) for week in report] == ["2025-02-10", "2025-03-03"]
    for week in report:
        day_offsets = (rows.started_at - pd.Timestamp(week.week_start)).dt.days
        train = rows[day_offsets < 0]
        test = rows[day_offsets.between(0, 6)]
        _, train_dists = assert_valid_centres(
            brute_force.encode(train, train), week.centroids, 20
        )
        assert week.threshold == close_to(brute_force.nth_largest(train_dists, 100))
        _, test_dists = brute_force.nearest(
            brute_force.encode(test, train), week.centroids
        )
        flagged = test_dists >= week.threshold * (1 - 1e-12)
        normal = test.label == "normal."
        counts = (
            len(train),
            len(test),
            normal.sum(),
            flagged.sum(),
            (flagged & normal).sum(),
        )
        assert week[1:6] == counts


@pytest.fixture(scope="module")
def five_nearest(traffic):
    """Return each live connection's five smallest squared distances to archive rows."""
    return np.array(
        [
            np.sort(np.square(traffic.mixed - vec).sum(axis=1))[:5]
            for vec in traffic.live_vectors
        ]
    )
