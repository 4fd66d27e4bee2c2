"""Tests for capture file parsing and downstream jobs. All lines, even malformed, are synthetic."""

import logging
import os
import random
from collections import Counter

import pandas as pd
import pytest

from clusterwatch.operators.detector import Detector
from clusterwatch.plans import captures
from clusterwatch.sources.captures import (
    validate_lines,
    infer_columns,
    parse_with_inferred_schema,
)
from clusterwatch.sources.schema import NUMERICS, RECORD_COLUMNS
from clusterwatch.sources.small import create_small_df
from clusterwatch.streaming import ingest
from tests import brute_force
from tests.awkward_tables import line, records
from tests.comparing import (
    assert_flagged_consistently,
    assert_valid_centres,
    close_to,
    to_sorted_pandas,
)
from tests.stopping import delete_last_commit

MALFORMED_LINES = [line(hot="1.5"), line() + ",", "cut,short"]


def make_lines_df(spark, *lines):
    return create_small_df(spark, [(text,) for text in lines], "line STRING")


@pytest.fixture(scope="module")
def captured(tmp_path_factory):
    """Write two capture files and return their directory and the valid records they contain."""
    input_dir = tmp_path_factory.mktemp("captures")
    rows = records(800, random.Random(5))
    lines = [line(**row) for row in rows]
    (input_dir / "one.csv").write_text(
        "\n".join([*lines[:100], "", *MALFORMED_LINES]), "utf-8"
    )
    (input_dir / "two.csv").write_text("\r\n".join(["  ", *lines[100:], ""]), "utf-8")
    return str(input_dir), brute_force.filter_valid_rows(
        pd.DataFrame(rows).query("service != ''")
    )


def test_validation_reports_bad_numbers_and_field_counts(spark):
    bad_column_by_line = {
        "1,a,2.5": None,
        ",,": None,
        '-2147483648,"a,1e999': None,
        "+00000000000000000007, ,.5": None,
        "2147483648,a,x": "whole",
        "1.0,a,1": "whole",
        "１,a,1": "whole",
        "1,a,NaN": "rate",
        "1,a,1 ": "rate",
    }
    bad_field_count_lines = ["1,a", "1,a,2,", "\t"]
    lines_df = make_lines_df(
        spark, *bad_column_by_line, *bad_field_count_lines, None, "", "  "
    )
    actual = validate_lines(
        lines_df, {"whole": "INT", "text": "STRING", "rate": "DOUBLE"}
    ).collect()
    expected = [
        (text, 3, column and "bad_number", column)
        for text, column in bad_column_by_line.items()
    ]
    expected += [
        (text, text.count(",") + 1, "field_count", None)
        for text in bad_field_count_lines
    ]
    assert [tuple(row) for row in actual] == expected


def test_single_incompatible_value_widens_inferred_type(spark):
    lines_df = make_lines_df(
        spark, "1,1,1,1,1,", f"2,3000000000,1e3,{2**63},1 ,", ",,,,,", "x,y"
    )
    columns = infer_columns(lines_df, "abcdef")
    expected_types = ["INT", "BIGINT", "DOUBLE", "DOUBLE", "STRING", "STRING"]
    assert columns == list(
        zip(range(1, 7), "abcdef", expected_types, [1, 1, 1, 1, 1, 3])
    )
    parsed = parse_with_inferred_schema(
        lines_df, "abcdef", keep_as_text=["a"]
    ).collect()
    assert parsed[1:] == [
        ("2", 3_000_000_000, 1000.0, 2.0**63, "1 ", None),
        (None,) * 6,
    ]


def test_rejects_wrong_number_of_column_names(spark):
    with pytest.raises(ValueError, match="2 column names"):
        infer_columns(make_lines_df(spark, "1,2,3", "4,5,6", "7,8"), ["a", "b"])


def test_ingests_exactly_once_across_reruns_and_a_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    (input_dir / "file_name=in %25 parts").mkdir(parents=True)
    assert ingest.ingest_captures(spark, str(input_dir), output_dir).count() == 0

    max_int_line = line(src_bytes=2**31 - 1, dst_bytes=2**31 - 1)
    (input_dir / "a b+%20.csv").write_text(
        "\n".join([max_int_line, max_int_line, "", *MALFORMED_LINES])
    )
    ingest.ingest_captures(spark, str(input_dir), output_dir)
    delete_last_commit(output_dir)
    for part in ("0", "1"):
        (input_dir / "file_name=in %25 parts" / part).write_text(
            line(src_bytes=None, dst_bytes=4)
        )
    os.utime(input_dir / "file_name=in %25 parts" / "1", (10**9, 10**9))

    for _ in range(2):
        totals = sorted(
            ingest.ingest_captures(spark, str(input_dir), output_dir).collect()
        )
        assert totals == [
            ("a b+%20.csv", 2, 3, 4 * (2**31 - 1)),
            ("in % parts", 2, 0, 8),
        ]
    assert [
        row.line for row in ingest.read_quarantined_lines(spark, output_dir).collect()
    ] == MALFORMED_LINES
    loaded = captures.load_captures(spark, str(input_dir), output_dir).collect()
    assert Counter(loaded) == Counter(
        captures.read_with_declared_schema(spark, str(input_dir)).collect()
    )


def test_label_counts_include_lines_with_bad_numbers(spark, tmp_path, caplog):
    lines = [
        line(label="007"),
        line(label=None),
        line(label="7", hot="?"),
        line(label="7"),
        "a,b",
    ]
    (tmp_path / "capture.csv").write_text("\n".join(lines))
    with caplog.at_level(logging.INFO, logger="clusterwatch"):
        counts_df = captures.count_top_labels(
            spark, f"{tmp_path}/capture.csv", f"{tmp_path}/output"
        )
    assert counts_df.collect() == [(1, "7", 2), (2, "007", 1), (3, None, 1)]
    assert spark.read.text(f"{tmp_path}/output/other_width").collect() == [("a,b",)]
    assert caplog.text.count("preview") == 4


def test_clustering_report_matches_reference(spark, captured, tmp_path):
    input_dir, rows = captured
    report = captures.build_clustering_report(
        spark, input_dir, str(tmp_path), ks=[5, 30]
    ).collect()
    labels, clusters, costs = (
        [row for row in report if row.section == name]
        for name in ("labels", "clusters", "costs")
    )
    assert {row.label: row.label_n for row in labels} == Counter(rows.label)
    assert {(row.k, row.cluster) for row in clusters} == {(2, 0), (2, 1)}
    label_totals = Counter(row.label for row in clusters for _ in range(row.cluster_n))
    assert label_totals == Counter(rows.label)
    assert [row.k for row in costs] == [5, 30]
    vectors = brute_force.encode(rows, rows, categories=())
    for row in costs:
        _, distances = assert_valid_centres(vectors, row.centroids, row.k)
        assert row.mean_cost == close_to(distances.mean())
    assert spark.read.parquet(f"{tmp_path}/unusable").count() == 800 - len(rows)

    centroids = to_sorted_pandas(
        spark.read.parquet(f"{tmp_path}/two_centroids"), "cluster"
    ).centroid
    assignments, _ = assert_valid_centres(
        brute_force.encode(rows, rows, NUMERICS, (), False), centroids, 2
    )
    cluster_label_counts = {(row.cluster, row.label): row.cluster_n for row in clusters}
    assert cluster_label_counts == Counter(zip(assignments, rows.label))


def test_mixed_feature_report_matches_reference(spark, captured, tmp_path):
    input_dir, rows = captured

    def build_report(seed):
        return captures.build_mixed_feature_report(
            spark, input_dir, str(tmp_path), [30, 5], 12, seed
        ).collect()

    report = build_report(1)
    vectors = brute_force.encode(rows, rows)
    assert [(row.section, row.k) for row in report[:3]] == [
        ("sweep", k) for k in (5, 12, 30)
    ]
    for row in report[:3]:
        assignments, distances = assert_valid_centres(vectors, row.centroids, row.k)
        weighted_entropies = [
            len(labels) * brute_force.entropy(labels)
            for _, labels in rows.label.groupby(assignments)
        ]
        expected = (len(rows), distances.sum(), sum(weighted_entropies) / len(rows))
        assert (row.n_rows, row.total_cost, row.weighted_entropy) == close_to(expected)

    counts = Counter(
        zip(brute_force.nearest(vectors, report[1].centroids)[0], rows.label)
    )
    sorted_keys = sorted(counts, key=lambda key: (key[0], key[1] or ""))
    assert [row[:5] for row in report[3:]] == [
        ("report", 12, *key, counts[key]) for key in sorted_keys
    ]
    assert build_report(2)[2].centroids != report[2].centroids


def test_rejects_files_with_wrong_column_count(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(f"{line()},extra\n" * 2 + line())
    input_path = f"{tmp_path}/wide.csv"
    output_dir = f"{tmp_path}/output"
    with pytest.raises(ValueError, match="42 column names were given for 43"):
        captures.read_with_inferred_schema(spark, input_path)
    with pytest.raises(ValueError, match="42 column names were given for 43"):
        captures.build_mixed_feature_report(spark, input_path, output_dir)
    assert captures.count_top_labels(spark, input_path, output_dir).collect() == [
        (1, "normal.", 1)
    ]


def test_detects_anomalies_in_capture_files(spark, captured, tmp_path):
    input_dir, rows = captured
    flagged = to_sorted_pandas(
        captures.detect_anomalies_in_captures(spark, input_dir, str(tmp_path)),
        "sq_dist",
    )
    assert_flagged_consistently(flagged, brute_force.encode(flagged, rows), len(rows))
    detector = Detector.load(spark, f"{tmp_path}/detector")
    vectors = brute_force.encode(rows, rows)
    _, distances = assert_valid_centres(vectors, detector.model.centroids, 180)
    assert detector.threshold == close_to(brute_force.nth_largest(distances, 100))
    anomalies_df = spark.read.parquet(f"{tmp_path}/anomalies")
    assert (tuple(anomalies_df.columns), anomalies_df.count()) == (
        RECORD_COLUMNS,
        len(flagged),
    )
