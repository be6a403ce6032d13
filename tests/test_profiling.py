import math

import numpy as np
import pytest

from motionsift.operators import geometry
from motionsift.operators.columns import expand_array_column
from motionsift.operators.profiling import (
    compute_approx_bin_edges,
    compute_class_separation,
    profile_features,
)
from motionsift.operators.shift import compute_distribution_shift
from motionsift.plans import profiling
from motionsift.schema import WIDE_FEATURES
from tests.support import (
    assert_rows_equal,
    read_field_names,
    create_df,
    to_matrix,
    read_table_rows,
    read_valid_rows,
)

READINGS_SCHEMA = "row_id bigint, activity int, features array<double>"


def make_readings_df(spark, labels, values):
    return create_df(
        spark,
        READINGS_SCHEMA,
        [
            (row_id, label, list(row))
            for row_id, (label, row) in enumerate(zip(labels, values))
        ],
    )


def assert_edges(result, values):
    columns = [np.sort(column[np.isfinite(column)]) for column in values.T]
    rows = result.collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 31 * sum(len(column) > 0 for column in columns)
    )
    for field_no, edge_no, n_values, edge in rows:
        column = columns[field_no - 1]
        min_rank = np.searchsorted(column, edge) + 1
        max_rank = np.searchsorted(column, edge, side="right")
        tolerance = 0.002 * n_values + 1
        assert n_values == len(column) and min_rank <= max_rank
        assert min_rank - tolerance <= edge_no / 32 * n_values <= max_rank + tolerance


def expected_clusters(ids, labels, values, n_iterations=20):
    cluster_ids = [label for label in range(1, 7) if label in labels]
    centroids = [
        values[[row_label == label for row_label in labels]].mean(axis=0)
        for label in cluster_ids
    ]
    for _ in range(n_iterations + 1):
        distances = np.array(
            [np.linalg.norm(values - centroid, axis=1) for centroid in centroids]
        )
        assignments = distances.argmin(axis=0)
        centroids = [
            values[assignments == idx].mean(axis=0) if idx in assignments else centroid
            for idx, centroid in enumerate(centroids)
        ]
    return [
        {
            "row_id": row_id,
            "activity": label,
            "cluster_no": cluster_ids[idx],
            "distance": distance,
        }
        for row_id, label, idx, distance in zip(
            ids, labels, assignments, distances.min(axis=0)
        )
    ]


def test_wide_feature_bin_edges(spark, data_dir):
    values = to_matrix(read_table_rows(data_dir, "wide_train"), WIDE_FEATURES)
    assert_edges(profiling.wide_feature_bin_edges(spark, data_dir), values)


def test_bin_edges_of_merged_sketches(spark):
    rng, n = np.random.default_rng(1), 30_000
    values = np.column_stack(
        [rng.normal(size=n), np.ones(n), np.full(n, math.nan), rng.geometric(0.3, n)]
    )
    df = expand_array_column(
        make_readings_df(spark, [None] * n, values), "features", "abcd"
    )
    assert_edges(compute_approx_bin_edges(df.repartition(9), "abcd"), values)


def test_wide_feature_correlation(spark, data_dir):
    values = to_matrix(
        read_valid_rows(data_dir, "wide_train", WIDE_FEATURES), WIDE_FEATURES
    )
    names = read_field_names(data_dir)
    nonconstant_indices = np.flatnonzero(np.ptp(values, axis=0))
    corr_matrix = np.corrcoef(values[:, nonconstant_indices].T)
    expected = [
        {
            "field_a": a + 1,
            "field_b": b + 1,
            "name_a": names[a],
            "name_b": names[b],
            "correlation": corr_matrix[i, j],
        }
        for i, a in enumerate(nonconstant_indices)
        for j, b in enumerate(nonconstant_indices)
        if a < b and abs(corr_matrix[i, j]) >= 0.9
    ]
    assert_rows_equal(profiling.wide_feature_correlation(spark, data_dir), expected)


def test_correlation_handles_large_offsets_and_constant_features(spark):
    df = make_readings_df(
        spark, [None] * 50, [(1e9 + n, 0.1, -float(n)) for n in range(50)]
    )
    assert geometry.find_correlated_features(df, "abc").collect() == [
        (1, 3, "a", "c", pytest.approx(-1, abs=1e-12))
    ]
    assert geometry.find_correlated_features(df.limit(0), "abc").isEmpty()


def test_wide_principal_components(spark, data_dir):
    covariance = np.cov(
        to_matrix(
            read_valid_rows(data_dir, "wide_train", WIDE_FEATURES), WIDE_FEATURES
        ).T
    )
    component_numbers, variances, variance_ratios, cumulative_ratios, loadings = map(
        np.array, zip(*profiling.wide_principal_components(spark, data_dir).collect())
    )
    assert list(component_numbers) == list(range(1, 11))
    assert variances == pytest.approx(
        np.linalg.svd(covariance, compute_uv=False)[:10], abs=1e-9
    )
    assert variance_ratios == pytest.approx(variances / covariance.trace())
    assert cumulative_ratios == pytest.approx(variance_ratios.cumsum())
    assert np.allclose(loadings @ loadings.T, np.eye(10))
    assert np.allclose(loadings @ covariance, variances[:, None] * loadings)


def test_pca_centres_projections_and_requires_nonzero_variance(spark):
    collinear_df = make_readings_df(
        spark, [1, 2, None], [(7.0, 1.0), (10.0, 5.0), (13.0, 9.0)]
    )
    projected_df = geometry.PrincipalComponents.fit(
        collinear_df, 2, n_components=1
    ).project(collinear_df)
    assert [
        row.coordinates[0] for row in projected_df.orderBy("row_id").collect()
    ] == pytest.approx([-5, 0, 5])
    assert (
        geometry.PrincipalComponents.fit(
            make_readings_df(spark, [1] * 3, [(0.1, 0.7)] * 3), 2
        )
        .describe(spark)
        .isEmpty()
    )


def test_wide_activity_clusters(spark, rough_dir):
    rows = read_valid_rows(rough_dir, "wide_train", WIDE_FEATURES)
    ids = [row["row_id"] for row in rows]
    labels = [row["activity"] for row in rows]
    expected = expected_clusters(ids, labels, to_matrix(rows, WIDE_FEATURES))
    assert_rows_equal(profiling.wide_activity_clusters(spark, rough_dir), expected)


def test_clustering_stops_at_max_iterations_when_not_converged(spark):
    values = np.random.default_rng(2).normal(size=(300, 2))
    labels = [2, 5, 6, None, -1] * 60
    assert expected_clusters(range(300), labels, values, 3) != expected_clusters(
        range(300), labels, values, 4
    )
    clustered_df = geometry.cluster_from_label_centroids(
        make_readings_df(spark, labels, values), 2, range(1, 7), max_passes=3
    )
    assert_rows_equal(clustered_df, expected_clusters(range(300), labels, values, 3))


def test_clustering_handles_identical_and_missing_centroids(spark):
    identical_points_df = make_readings_df(spark, [4, 2], [(1.0,), (1.0,)])
    assert [
        row.cluster_no
        for row in geometry.cluster_from_label_centroids(
            identical_points_df, 1, range(1, 7)
        ).collect()
    ] == [2, 2]
    assert geometry.cluster_from_label_centroids(identical_points_df, 1, [1]).isEmpty()


def test_undefined_statistics_are_null(spark):
    df = make_readings_df(
        spark,
        [1, 1, 1, 3, 3],
        [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (0.7, 5.0), (0.7, 7.0)],
    )
    constant_stats, varying_stats = (
        compute_class_separation(df, "ab", (1, 2, 3)).orderBy("field_no").collect()
    )
    assert (constant_stats.class_means[1], constant_stats.f_statistic) == (None, None)
    assert varying_stats[2:] == ([2, None, 6], pytest.approx(14.4))
    shift_df = compute_distribution_shift(df, df.limit(0), "ab")
    assert sorted(shift_df.collect()) == [(1, "a", 5, 0, None), (2, "b", 5, 0, None)]


def test_constant_features_have_zero_variance_across_partitions(spark):
    df = spark.range(1009, numPartitions=7).selectExpr(
        "int(id % 3 + 1) AS activity",
        "transform(sequence(1, 40), n -> n / 41 * if(n <= 20, 1, activity)) AS features",
    )
    names = [f"f{n}" for n in range(40)]
    assert {
        row.f_statistic
        for row in compute_class_separation(df, names, (1, 2, 3)).collect()
    } == {None}
    assert {
        row.std for row in profile_features(df, names).where("field_no <= 20").collect()
    } == {0}


def test_ks_statistic_is_exact_within_bins_and_outside_bin_range(spark):
    def generate_features(n, offset):
        normal = rng.normal(offset, size=n)
        single_bin = 0.3 + 1e-6 * normal
        out_of_range = 1e300 * normal - 1e300
        tied = np.where(normal > 0, 0.0, normal / 9)
        return np.column_stack(
            [
                normal / 300,
                single_bin,
                out_of_range,
                tied,
                np.ones(n),
                np.round(normal / 3, 2),
            ]
        )

    def compute_ks_statistic(sample_a, sample_b):
        return max(
            abs(np.mean(sample_a <= value) - np.mean(sample_b <= value))
            for value in (*sample_a, *sample_b)
        )

    rng = np.random.default_rng(3)
    train = generate_features(700, 0.0)
    test = generate_features(300, 0.2)
    shift_df = compute_distribution_shift(
        make_readings_df(spark, [None] * 700, train),
        make_readings_df(spark, [None] * 300, test),
        "abcdef",
    )
    assert [row[2:] for row in sorted(shift_df.collect())] == [
        (700, 300, pytest.approx(compute_ks_statistic(*columns), abs=1e-12))
        for columns in zip(train.T, test.T)
    ]
