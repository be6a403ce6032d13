import math
import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from motionsift.jobs.ingest import export_wide_rows, export_windows
from motionsift.jobs.scoring import classify_recordings
from motionsift.jobs.training import train_binary, train_from_samples
from motionsift.operators import frame_features
from motionsift.operators.classifiers import ForestSettings
from motionsift.operators.gravity import separate_gravity_and_body
from motionsift.operators.recordings import (
    compute_activity_durations,
    compute_recording_health,
)
from motionsift.operators.samples import (
    FRAME_OVERLAP,
    TILE_SIZE,
    Tiles,
    frames,
    has_finite_channels,
)
from motionsift.operators.spans import with_span_activity
from motionsift.operators.wide_features import extract_unscaled_wide_features
from motionsift.plans import signals
from motionsift.plans.inputs import wide_schema
from motionsift.schema import ACC_CHANNELS, CHANNELS, SAMPLE_SCHEMA
from motionsift.session import configured
from motionsift.sources.tables import TABLE_SCHEMAS, read_table
from tests import brute_force
from tests.rough_tables import EXTREME_COUNTERS
from tests.support import (
    assert_rows_equal,
    read_field_names,
    create_df,
    is_finite,
    collect_rows,
    measure_shuffle_bytes,
    read_table_rows,
)

BANDS = (
    [(k, k + 7) for k in range(1, 64, 8)]
    + [(k, k + 15) for k in range(1, 64, 16)]
    + [(1, 24), (25, 48)]
)
DFT_MATRIX = np.exp(-2j * np.pi * np.outer(np.arange(1, 65), np.arange(128)) / 128)


def sample(recording_id, sample_no, values):
    key = {
        "recording_id": recording_id,
        "sample_no": sample_no,
        "subject_id": None,
        "sampled_at": None,
    }
    return key | dict(zip(CHANNELS, values))


@pytest.fixture(scope="module")
def odd_samples():
    """Synthetic recordings: several tiles with a gap, a NaN and duplicates; stuck and pulsing sensors; corrupt counters."""
    rng = random.Random(6)
    rows = [
        sample(1, n, [rng.gauss(1, 0.3) for _ in CHANNELS])
        for n in range(-200, 5 * TILE_SIZE)
        if n != 3000
    ]
    rows[500]["acc_y"], rows[900]["gyro_x"] = math.nan, None
    rows += [
        sample(2, n, [0.1, float(n == 5), float(n % 2), 0.0, 0.0, 0.0])
        for n in range(128)
    ]
    rows += [sample(3, n, [rng.random() for _ in CHANNELS]) for n in EXTREME_COUNTERS]
    rows += rows[2000:2300] + [rows[7]] * 3000
    rng.shuffle(rows)
    return rows


def expected_gravity(samples):
    acc_by_key = {
        (row["recording_id"], row["sample_no"]): [row[name] for name in ACC_CHANNELS]
        for row in samples
    }
    rows = {}
    for (recording_id, sample_no), values in sorted(acc_by_key.items()):
        if all(map(is_finite, values)):
            acc = np.array(values)
            previous = rows.get((recording_id, sample_no - 1))
            gravity = (
                previous["gravity"] + 0.04 * (acc - previous["gravity"])
                if previous
                else acc
            )
            jerk = (
                (50 * (acc - gravity - previous["body"])).tolist() if previous else None
            )
            rows[recording_id, sample_no] = {
                "recording_id": recording_id,
                "sample_no": sample_no,
                "gravity": gravity.tolist(),
                "body": (acc - gravity).tolist(),
                "jerk": jerk,
                "body_magnitude": math.hypot(*(acc - gravity)),
                "jerk_magnitude": jerk and math.hypot(*jerk),
            }
    return rows


def autoregression(values):
    names = ("ar1", "ar2", "ar3", "ar4", "noise_variance")
    if np.ptp(values) == 0:
        return dict.fromkeys(names)
    r = (
        np.correlate(values - values.mean(), values - values.mean(), "full")[127:132]
        / 128
    )
    coefficients = (
        np.linalg.inv([[r[abs(i - j)] for j in range(4)] for i in range(4)]) @ r[1:]
    )
    return dict(zip(names, [*coefficients, r[0] - coefficients @ r[1:]]))


def spectrum_statistics(values):
    if np.ptp(values) == 0:
        return dict.fromkeys(("peak_bin", "mean_frequency", "skewness", "kurtosis"))
    magnitudes = np.abs(DFT_MATRIX @ values)
    z_scores = (
        (magnitudes - magnitudes.mean()) / magnitudes.std()
        if np.ptp(magnitudes) > 1e-9
        else None
    )
    return {
        "peak_bin": next(
            k for k in range(1, 65) if magnitudes.max() - magnitudes[k - 1] <= 1e-9
        ),
        "mean_frequency": np.average(np.arange(1, 65) * 50 / 128, weights=magnitudes),
        "skewness": None if z_scores is None else np.mean(z_scores**3),
        "kurtosis": None if z_scores is None else np.mean(z_scores**4) - 3,
    }


def band_energy(values):
    power = np.abs(DFT_MATRIX @ values) ** 2
    return {
        "band_energy": [power[low - 1 : high].mean() for low, high in BANDS],
        "total_energy": power.mean(),
    }


def compute_channel_stats(samples, stats_fn):
    return [
        {
            "recording_id": recording_id,
            "first_sample": first_sample,
            "channel": channel,
            **stats_fn(values),
        }
        for (recording_id, first_sample), channels in brute_force.frames(
            samples
        ).items()
        for channel, values in zip(CHANNELS, channels)
    ]


@pytest.mark.parametrize(
    ("plan", "family", "statistics"),
    [
        (signals.frame_autoregression, frame_features.AUTOREGRESSION, autoregression),
        (
            signals.frame_spectrum_statistics,
            frame_features.SPECTRUM_STATISTICS,
            spectrum_statistics,
        ),
        (signals.frame_band_energy, frame_features.BAND_ENERGY, band_energy),
    ],
)
def test_frame_statistics(spark, data_dir, odd_samples, plan, family, statistics):
    assert_rows_equal(
        plan(spark, data_dir),
        compute_channel_stats(read_table_rows(data_dir, "sensor_samples"), statistics),
    )
    assert_rows_equal(
        family.of(frames(create_df(spark, SAMPLE_SCHEMA, odd_samples))),
        compute_channel_stats(odd_samples, statistics),
    )


def frames_of_single_samples(samples):
    return Tiles.of(
        samples.where(has_finite_channels(CHANNELS)), CHANNELS, after=FRAME_OVERLAP
    ).frames(CHANNELS)


@pytest.mark.parametrize(
    "plan", [signals.frame_axis_relations, signals.frame_autoregression]
)
def test_frames_shuffle_fewer_bytes_than_per_sample_baseline(spark, data_dir, plan):
    baseline_df = frames_of_single_samples(
        read_table(spark, data_dir, "sensor_samples")
    )
    assert measure_shuffle_bytes(plan(spark, data_dir)) < 0.8 * measure_shuffle_bytes(
        baseline_df
    )


@pytest.fixture(scope="module")
def ordered_samples():
    """Mostly ordered synthetic recordings: nearby and distant duplicates; late, missing and conflicting samples; null keys."""
    rng = random.Random(7)

    def make_samples(recording_id, sample_nos):
        return [
            sample(recording_id, n, [0.0, *(rng.random() for _ in CHANNELS[1:])])
            for n in sample_nos
        ]

    recording = make_samples(1, range(2 * TILE_SIZE + 200))
    recording[700]["acc_y"], recording[900]["gyro_x"] = math.nan, None
    rows = (
        recording[:300] + recording[280:1200] + recording[1220:1500] + recording[1520:]
    )
    rows += make_samples(2, [*range(600), 200, 447]) + make_samples(3, EXTREME_COUNTERS)
    rows += make_samples(2**62, range(100)) + make_samples(2**62 + 1, range(100, 300))
    rows += make_samples(None, range(200)) + make_samples(
        4, [None, *range(1, 200), None]
    )
    rows += (
        recording[1500:1520]
        + recording[1900:2300]
        + make_samples(1, [2500, *range(3008, 3072)])
        + [recording[3500] | {"acc_x": -0.0}]
    )
    return rows


@pytest.mark.parametrize(
    ("n_tasks", "batch_size"), [(1, 10_000), (4, 10_000), (4, 150), (4, 1)]
)
def test_frames_match_per_sample_baseline_across_batch_boundaries(
    spark, ordered_samples, n_tasks, batch_size
):
    samples = create_df(spark, SAMPLE_SCHEMA, ordered_samples).coalesce(n_tasks)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        actual, expected = (
            sorted(map(str, frame_fn(samples).collect()))
            for frame_fn in (frames, frames_of_single_samples)
        )
    assert actual and actual == expected


def test_empty_input_produces_no_frames(spark):
    empty_df = create_df(spark, SAMPLE_SCHEMA, [])
    assert (frames(empty_df).collect(), frames(empty_df).schema) == (
        [],
        frames_of_single_samples(empty_df).schema,
    )


def test_resent_recordings_are_deduplicated_before_shuffle(spark):
    def make_repeated_samples(n_copies):
        keys_df = spark.range(n_copies * 777, numPartitions=2).selectExpr(
            "1L AS recording_id", "id % 777 AS sample_no"
        )
        return keys_df.selectExpr(
            "*",
            *(f"sin(6 * sample_no + {i}) AS {name}" for i, name in enumerate(CHANNELS)),
        )

    # Each task shuffles a sample at most twice: once in its block and once as an individual row.
    assert measure_shuffle_bytes(
        frames(make_repeated_samples(400))
    ) < 2.5 * measure_shuffle_bytes(frames(make_repeated_samples(2)))


def test_statistics_of_stuck_sensors(spark, odd_samples):
    stuck_frames = frames(
        create_df(spark, SAMPLE_SCHEMA, odd_samples).where("recording_id = 2")
    )
    acc, gyro = frame_features.AXIS_RELATIONS.of(stuck_frames).collect()
    assert (acc.corr_xy, acc.corr_xz, acc.corr_yz) == (
        None,
        None,
        pytest.approx(127**-0.5),
    )
    assert gyro[3:] == (0, *[None] * 6)
    stats_by_channel = {
        row.channel: row[3:]
        for row in frame_features.TIME_STATISTICS.of(stuck_frames).collect()
    }
    assert stats_by_channel["gyro_mag"] == (0,) * 8
    assert stats_by_channel["acc_x"] == pytest.approx(
        (0.1, 0.1, 0.1, 0, 0, 0, 0.01, math.log(128))
    )


def test_gravity_body_signals(spark, rough_dir):
    expected = expected_gravity(read_table_rows(rough_dir, "sensor_samples"))
    assert_rows_equal(
        signals.gravity_body_signals(spark, rough_dir), list(expected.values())
    )


@pytest.mark.parametrize("spike", [8.0, 1e12])
def test_gravity_filter_is_continuous_across_tiles_with_spikes(
    spark, odd_samples, spike
):
    samples = [
        row | {"acc_z": spike} if row["sample_no"] % 1700 == 0 else row
        for row in odd_samples
    ]
    assert_rows_equal(
        separate_gravity_and_body(create_df(spark, SAMPLE_SCHEMA, samples)),
        list(expected_gravity(samples).values()),
    )


@pytest.mark.parametrize(("size", "step"), [(12, 12), (128, 64)])
def test_segments_are_labelled_by_latest_containing_span(spark, size, step):
    rng = random.Random(8)
    ranges = [
        (start, start + int(10 ** rng.uniform(1, 7.5)))
        for start in rng.sample(range(-500, 30_000_000), 60)
    ]
    ranges += [
        (None, 500),
        (0, None),
        (900, 100),
        (0, size - 1),
        (step, step + size - 2),
    ]
    spans = [
        dict(
            zip(
                TABLE_SCHEMAS["activity_spans"],
                (
                    n,
                    1,
                    *bounds,
                    label,
                    datetime(2025, 3, rng.randint(2, 4), tzinfo=UTC),
                ),
            )
        )
        for n, (bounds, label) in enumerate(
            zip(ranges, rng.choices([None, 0, 1, 2, 3, 4, 5, 6], k=len(ranges)))
        )
    ]
    unbounded_span = {
        "span_id": 99,
        "recording_id": 2,
        "first_sample": 7,
        "last_sample": 2**63 - 1,
        "activity": 3,
    }
    spans += [spans[0], spans[0] | unbounded_span]
    segment_indices = {0, 1, 10**15, *rng.sample(range(40_000_000 // step), 300)}
    segment_indices |= {
        bound // step + offset
        for bounds in ranges
        for bound in bounds
        if bound
        for offset in (-2, -1, 0, 1)
    }
    segments = sorted(
        (recording_id, index * step)
        for recording_id in (1, 2, 3)
        for index in segment_indices
    )

    labelled_df = with_span_activity(
        create_df(spark, "recording_id bigint, first_sample bigint", segments),
        create_df(spark, TABLE_SCHEMAS["activity_spans"], spans),
        size,
        step,
    )
    assert sorted(labelled_df.collect()) == [
        (*key, brute_force.find_span_activity(spans, *key, size)) for key in segments
    ]


def test_binary_training_accepts_exported_windows(spark, tiny_dir, tmp_path):
    samples, spans = (
        read_table(spark, tiny_dir, name)
        for name in ("sensor_samples", "activity_spans")
    )
    windows = export_windows(samples, spans, f"{tmp_path}/csv")
    report = train_binary(
        spark, f"{tmp_path}/csv", f"{tmp_path}/model", settings=ForestSettings(2, 2)
    )
    assert report.counts["history"] == (
        windows.count(),
        windows.where("activity IS NULL").count(),
    )


def test_samples_to_activity_model(spark, data_dir):
    rows = signals.samples_to_activity_model(spark, data_dir).collect()
    spans = read_table_rows(data_dir, "activity_spans")
    keys = brute_force.frames(read_table_rows(data_dir, "sensor_samples"))
    labelled_frames = [
        (*key, label)
        for key in keys
        if (label := brute_force.find_span_activity(spans, *key, 128))
    ]
    assert sorted(row[:3] for row in rows) == sorted(labelled_frames)
    assert len({(row.recording_id, row.in_holdout) for row in rows}) == len(
        {row.recording_id for row in rows}
    )
    holdout_correct = [row.prediction == row.activity for row in rows if row.in_holdout]
    assert rows[0].holdout_accuracy == pytest.approx(np.mean(holdout_correct))
    assert rows[0].holdout_accuracy >= 0.5


def test_model_trained_on_labelled_recordings_classifies_unlabelled_recordings(
    spark, tmp_path
):
    rng = random.Random(13)
    stddev_by_label = {1: 0.5, 4: 0.01}
    true_labels = {recording_id: (1, 4)[recording_id % 2] for recording_id in range(24)}
    rows = [
        sample(
            recording_id, n, [rng.gauss(0.5, stddev_by_label[label]) for _ in CHANNELS]
        )
        for recording_id, label in true_labels.items()
        for n in range(320)
    ]
    spans = [
        (n, n, 0, 319, true_labels[n], datetime(2025, 3, 9, tzinfo=UTC))
        for n in range(20)
    ]
    samples = create_df(spark, SAMPLE_SCHEMA, rows)
    model_path = f"{tmp_path}/model"
    train_from_samples(
        samples,
        create_df(spark, TABLE_SCHEMAS["activity_spans"], spans),
        model_path,
        settings=ForestSettings(9, 3),
    )
    durations = compute_activity_durations(
        classify_recordings(samples, model_path, f"{tmp_path}/predictions")
    )
    assert sorted(row[:4] for row in durations.collect()) == [
        (*id_and_label, 4, 5.12) for id_and_label in true_labels.items()
    ]


def test_recording_activity_time_covers_every_frame(spark, rough_dir):
    frame_counts = (
        signals.recording_activity_time(spark, rough_dir)
        .groupBy("recording_id")
        .sum("n_frames")
    )
    keys = brute_force.frames(read_table_rows(rough_dir, "sensor_samples"))
    assert dict(frame_counts.collect()) == Counter(
        recording_id for recording_id, _ in keys
    )


def test_faults_are_counted_across_tile_boundary(spark):
    boundary = TILE_SIZE
    readings = {
        boundary - 4: [math.nan, 8.0, 0.0, 1.0, 1.0, 1.0],
        boundary - 1: [0.0, 0.5, 0.5, 1.0, 1.0, 1.0],
        boundary: [-0.0, 0.5, 0.5, 2.0, None, 2.0],
        boundary + 1: [math.inf, 0.5, 0.5, 2.0, None, 2.0],
        boundary + 2: [math.inf, 0.5, 0.5, 3.0, 3.0, 3.0],
    }
    rows = [
        sample(1, sample_no, values) for sample_no, values in readings.items()
    ] * 3 + [sample(2, 7, [None] * 6)]
    health = compute_recording_health(
        create_df(spark, SAMPLE_SCHEMA, rows).repartition(4)
    )
    assert sorted(health.collect()) == [
        (1, 5, 10, 2, 1, 4, 1, 1),
        (2, 1, 0, 0, 0, 1, 0, 0),
    ]


def test_wide_feature_order_matches_field_names(spark, tiny_dir):
    samples = read_table_rows(tiny_dir, "sensor_samples")
    signals_by_key = expected_gravity(samples)
    raw_frames = brute_force.frames(samples)
    rows = extract_unscaled_wide_features(
        read_table(spark, tiny_dir, "sensor_samples")
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(raw_frames)
    for recording_id, first_sample, features in rows:
        frame_rows = [
            signals_by_key[recording_id, first_sample + n] for n in range(128)
        ]
        body, gravity = (
            np.array([row[signal] for row in frame_rows]).T
            for signal in ("body", "gravity")
        )
        gyro = raw_frames[recording_id, first_sample][3:]
        expected = {
            "tBody-avg()-X": body[0].mean(),
            "tBody-ar()-Y,3": autoregression(body[1])["ar3"],
            "tGrav-corr()-X,Z": (
                np.corrcoef(gravity[::2])[0, 1]
                if np.ptp(gravity[::2], axis=1).all()
                else None
            ),
            "tJerk-hi()-Z": 50 * np.diff(body[2]).max(),
            "tSpin-area()": np.abs(gyro).sum() / 128,
            "tSpinNorm-sd()": np.linalg.norm(gyro, axis=0).std(ddof=1),
            "fBody-kurt()-Y": spectrum_statistics(body[1])["kurtosis"],
            "fSpin-band()-17,32.2": band_energy(gyro[2])["band_energy"][9],
            "fBodyNorm-peakBin": spectrum_statistics(np.linalg.norm(body, axis=0))[
                "peak_bin"
            ],
            "tilt(Z,grav)": math.acos(
                gravity[2].mean() / np.linalg.norm(gravity.mean(axis=1))
            ),
        }
        actual = dict(zip(read_field_names(tiny_dir)[:561], features, strict=True))
        assert {
            name: None if math.isnan(actual[name]) else actual[name]
            for name in expected
        } == pytest.approx(expected)


def test_samples_to_wide_features(spark, rough_dir):
    feature_specs = sorted(
        read_table_rows(rough_dir, "wide_recipes"), key=lambda row: row["field_no"]
    )
    low, high = np.array(
        [(row["low_value"], row["high_value"]) for row in feature_specs]
    ).T
    scaled, unscaled = (
        np.array(
            [
                row.features
                for row in df.orderBy("recording_id", "first_sample").collect()
            ]
        )
        for df in (
            signals.samples_to_wide_features(spark, rough_dir),
            extract_unscaled_wide_features(
                read_table(spark, rough_dir, "sensor_samples")
            ),
        )
    )
    assert scaled.shape == (
        len(brute_force.frames(read_table_rows(rough_dir, "sensor_samples"))),
        561,
    )
    assert np.allclose(
        scaled, np.clip(np.nan_to_num(2 * (unscaled - low) / (high - low) - 1), -1, 1)
    )


def test_feature_scaling_defaults_to_observed_ranges(spark, rough_dir, tmp_path):
    schema = wide_schema(spark, rough_dir)
    rows = collect_rows(
        export_wide_rows(
            read_table(spark, rough_dir, "sensor_samples"), schema, str(tmp_path)
        )
    )
    values = np.array([[row[name] for name in schema.features] for row in rows])
    non_constant = values[:, np.ptp(values, axis=0) > 0]
    assert non_constant.shape[1] > 500
    assert np.allclose(non_constant.min(axis=0), -1) and np.allclose(
        non_constant.max(axis=0), 1
    )


def test_new_recordings_can_be_scaled_by_stored_ranges(
    spark, tiny_dir, odd_samples, tmp_path
):
    samples = create_df(spark, SAMPLE_SCHEMA, odd_samples)
    schema = wide_schema(spark, tiny_dir)
    full_df = export_wide_rows(samples, schema, f"{tmp_path}/whole")
    ranges = spark.read.parquet(f"{tmp_path}/whole/ranges")
    subset_rows = collect_rows(
        export_wide_rows(
            samples.where("recording_id = 2"), schema, f"{tmp_path}/part", ranges
        )
    )
    assert all(-1 <= subset_rows[0][name] <= 1 for name in schema.features)
    assert_rows_equal(full_df.where("recording_id = 2"), subset_rows)
