"""Test the models for held-out accuracy, label leakage and handling of degenerate inputs."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fleetgauge import Fleet
from fleetgauge.plans.compute.tags import get_cluster_labels
from fleetgauge.plans.models.imputation import classify_os, estimate_density
from fleetgauge.plans.models.queries import (
    cluster_segments,
    os_tag_classifier,
    vcpu_density_estimate,
)
from fleetgauge.plans.models.segments import segment_clusters_by_size
from fleetgauge.policy import CLUSTER_ENTITY
from tests.compare import assert_rows_equal, collect_rows
from tests.fleets import create_dataframe, write_fleet


@pytest.fixture(scope="module")
def predictions(spark, sample_fleet):
    return os_tag_classifier(spark, sample_fleet).collect()


@pytest.fixture(scope="module")
def estimates(spark, sample_fleet):
    return vcpu_density_estimate(spark, sample_fleet).collect()


def test_classifier_beats_majority_class_baseline(predictions):
    labelled = [row for row in predictions if row.known_os]
    accuracy = statistics.mean(row.predicted_os == row.known_os for row in labelled)
    windows_fraction = statistics.mean(row.known_os == "Windows" for row in labelled)
    assert accuracy >= 0.7 and accuracy > max(windows_fraction, 1 - windows_fraction)


def test_density_estimate_beats_mean_baseline(estimates):
    labelled = [row for row in estimates if row.known_density is not None]
    mean_density = statistics.mean(row.known_density for row in labelled)
    total_abs_error = sum(
        abs(row.estimated_density - row.known_density) for row in labelled
    )
    assert total_abs_error <= 0.8 * sum(
        abs(mean_density - row.known_density) for row in labelled
    )


def test_os_prediction_has_no_label_leakage(spark, sample_fleet, predictions):
    fleet = Fleet.open(spark, sample_fleet)
    selected_row = min(row for row in predictions if row.known_os == "Linux")
    flipped_tag = when(
        col("cluster_name") == selected_row.cl_name, "Windows"
    ).otherwise(col("os_tag"))
    labels_df = get_cluster_labels(fleet["tag_assignment"]).withColumn(
        "os_tag", flipped_tag
    )

    new_probabilities = {
        row.cl_name: row.p_windows
        for row in classify_os(fleet.feed, fleet["host_hw"], labels_df).collect()
    }
    assert new_probabilities[selected_row.cl_name] == selected_row.p_windows
    assert new_probabilities != {row.cl_name: row.p_windows for row in predictions}


def test_density_estimate_has_no_label_leakage(spark, sample_fleet, estimates):
    fleet = Fleet.open(spark, sample_fleet)
    selected_row = min(row for row in estimates if row.known_density)
    perturbed_density = when(col("CL_NAME") == selected_row.cl_name, 1e300).otherwise(
        col("VCPU_DENSITY")
    )
    feed_df = fleet.feed.withColumn("VCPU_DENSITY", perturbed_density)

    new_estimates = dict(
        collect_rows(
            estimate_density(feed_df, fleet["host_hw"], fleet["vm_inv"]).drop(
                "known_density"
            )
        )
    )
    assert new_estimates[selected_row.cl_name] == selected_row.estimated_density
    assert new_estimates != {row.cl_name: row.estimated_density for row in estimates}


@pytest.mark.usefixtures("as_if_large")
def test_predictions_do_not_depend_on_partitioning(
    spark, sample_fleet, predictions, estimates
):
    assert_rows_equal(os_tag_classifier(spark, sample_fleet), predictions)
    assert_rows_equal(vcpu_density_estimate(spark, sample_fleet), estimates)


@pytest.mark.parametrize("fleet", ["messy_fleet", "empty_fleet"])
def test_every_named_cluster_is_scored_despite_bad_features(spark, request, fleet):
    folder = request.getfixturevalue(fleet)
    cluster_names = sorted(
        {
            row[0]
            for row in collect_rows(Fleet.open(spark, folder)["capacity_feed"])
            if row[0]
        }
    )
    os_rows = collect_rows(os_tag_classifier(spark, folder))
    density_rows = collect_rows(vcpu_density_estimate(spark, folder))

    assert (
        sorted(row[0] for row in os_rows)
        == sorted(row[0] for row in density_rows)
        == cluster_names
    )
    assert all(
        0 <= p_windows <= 1 and (p_windows >= 0.5) == (predicted_os == "Windows")
        for *_, p_windows, predicted_os in os_rows
    )
    assert all(math.isfinite(estimate) for *_, estimate in density_rows)


@pytest.mark.parametrize("tag", ["Linux", "Windows"])
def test_single_labelled_cluster_is_training_data_only_for_other_clusters(
    spark, tmp_path, tag
):
    folder = write_fleet(
        tmp_path,
        capacity_feed=[("known", "Web", "", "", "2.5"), ("unknown",)],
        tag_assignment=[("known", tag, CLUSTER_ENTITY)],
    )
    assert_rows_equal(
        os_tag_classifier(spark, folder),
        [
            ("known", tag, 0.5, "Windows"),
            ("unknown", None, float(tag == "Windows"), tag),
        ],
    )
    assert_rows_equal(
        vcpu_density_estimate(spark, folder),
        [("known", 2.5, None), ("unknown", None, 2.5)],
    )


@pytest.mark.parametrize("fleet", ["sample_fleet", "messy_fleet"])
def test_segments_are_compact_and_report_centroid_distance(spark, request, fleet):
    rows = cluster_segments(spark, request.getfixturevalue(fleet)).collect()
    features = np.array(
        [
            (math.log(row.host_count), math.log1p(row.vm_count), row.memorysize)
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.centre_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert np.mean(assigned_distances**2) <= 1.2


def test_segments_do_not_depend_on_partitioning(spark, sample_fleet, request, caplog):
    expected = collect_rows(cluster_segments(spark, sample_fleet))
    request.getfixturevalue("as_if_large")
    assert_rows_equal(cluster_segments(spark, sample_fleet), expected)
    assert "converged" not in caplog.text


def test_segmentation_logs_non_convergence(spark, sample_fleet, caplog):
    segment_clusters_by_size(Fleet.open(spark, sample_fleet).audit, max_iterations=1)
    assert "had not converged" in caplog.text


@pytest.mark.parametrize("host_counts", [[], [4], [4, 4], [2, 2, 9]])
def test_fewer_distinct_sizes_than_segments(spark, host_counts):
    audit_df = create_dataframe(
        spark,
        [
            (f"KC{i}", None, 1, 383.87, host_count, 10)
            for i, host_count in enumerate(host_counts)
        ],
        "Cluster string, extra string, cluster_audit bigint, MemorySize double, host_count bigint, vm_count bigint",
    )
    segments_df = segment_clusters_by_size(audit_df).select(
        "host_count", "segment", "centre_distance"
    )
    assert_rows_equal(
        segments_df,
        [(host_count, int(host_count == 9), 0.0) for host_count in host_counts],
    )
