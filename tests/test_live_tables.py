"""Test that live table results are independent of batching, arrival order, restarts and crashes."""

import json
import math
import random
import shutil
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from motionsift.plans import streams
from motionsift.plans.inputs import (
    load_deployed_forest,
    load_narrow_readings,
    wide_schema,
)
from motionsift.plans.sql import expand_includes, load_statement
from motionsift.sources import batches
from motionsift.sources.tables import TABLE_SCHEMAS
from motionsift.sources.topics import read_parquet_stream
from motionsift.sources.versions import VersionStore
from motionsift.streaming import monitors, routing, timelines
from motionsift.streaming.drift import FeatureDrift
from motionsift.streaming.sample_windows import WindowPredictions
from motionsift.streaming.sinks import FileSink, KeyedTable
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    write_stream_input,
    read_field_names,
    delete_last_commit,
    create_df,
    query,
    split_table_randomly,
    read_table_rows,
)

MIDNIGHT = datetime(2025, 3, 9, tzinfo=UTC)


def with_forest(table_cls):
    return lambda spark, output_dir, data_dir: table_cls(
        spark, output_dir, load_deployed_forest(spark, data_dir)
    )


LIVE_TABLES = {
    "stream_quarantine": lambda spark, output_dir, _: routing.Quarantine(
        spark, output_dir
    ),
    "stream_archive": lambda spark, output_dir, _: routing.Archive(spark, output_dir),
    "stream_activity_per_minute": with_forest(monitors.ActivityPerMinute),
    "stream_sliding_accuracy": with_forest(monitors.SlidingAccuracy),
    "stream_current_activity": with_forest(monitors.CurrentActivity),
    "stream_smoothed_prediction": with_forest(timelines.SmoothedPredictions),
    "stream_activity_bouts": with_forest(timelines.ActivityBouts),
    "stream_samples_to_predictions": with_forest(WindowPredictions),
    "stream_feature_drift": lambda spark, output_dir, data_dir: FeatureDrift(
        spark, output_dir, load_narrow_readings(spark, data_dir)
    ),
}


@pytest.fixture(scope="module")
def busy_dir(rough_dir, tmp_path_factory):
    """Copy the ``rough_dir`` tables, adding synthetic messages with whole-second timestamps around midnight.

    The added messages cover timestamp ties, duplicates and the exact boundaries of every relevant time interval.
    """
    output_dir = tmp_path_factory.mktemp("busy")
    rng = random.Random(9)
    wide_payloads = [
        row["payload"] for row in read_table_rows(rough_dir, "wide_messages")
    ]
    extra_rows = {"accel_messages": [], "wide_messages": []}
    for subject_id in (1, 2, None):
        event_time, amplitude = MIDNIGHT - timedelta(minutes=5), 0.0
        for _ in range(120):
            event_time += timedelta(
                seconds=rng.choice([0, 1, 2, 2, 2, 5, 5, 10, 30, 31])
            )
            amplitude = rng.choice([0.0, 0.5]) if rng.random() < 0.2 else amplitude
            record = {
                f"acceleration_x{n}": 0.9 + amplitude * rng.uniform(-1, 1)
                for n in range(1, 13)
            }
            payload = json.dumps(
                record
                | {"activity": rng.randrange(2), "timestamp": event_time.isoformat()}
            ).encode()
            for delay in rng.choices(
                [0, 0, 0, 0, 1, 600, 601, -600, -601, 200_000], k=rng.choice([1, 1, 2])
            ):
                extra_rows["accel_messages"].append(
                    (subject_id, event_time + timedelta(seconds=delay), payload)
                )
            if rng.random() < 0.15:
                arrived_at = event_time + timedelta(
                    seconds=rng.choice([-6, -5, 0, 5, 6])
                )
                extra_rows["wide_messages"].append(
                    (subject_id, arrived_at, rng.choice(wide_payloads))
                )
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{rough_dir}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, (-n, *row)))
            for n, row in enumerate(extra_rows.get(name, []))
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def crash_after_writing(table, *sources):
    """Simulate a crash after a batch is written to the table but before Spark commits it to the checkpoint."""
    if isinstance(table, FileSink):
        table.catch_up(*sources)
        delete_last_commit(Path(table.folder))
        return
    original_write = table.write

    def write_and_crash(batch, batch_no):
        original_write(batch, batch_no)
        raise RuntimeError("power cut")

    table.write = write_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        table.catch_up(*sources)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_out_of_order_input_matches_sql_after_crash_and_restarts(
    spark, busy_dir, tmp_path, name
):
    source_table = "sensor_samples" if "samples" in name else "accel_messages"
    for run_no, chunk in enumerate(split_table_randomly(busy_dir, source_table, 3)):
        write_stream_input(chunk, tmp_path / "inbox")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS[source_table]
        )
        if run_no == 1:
            crash_after_writing(
                LIVE_TABLES[name](spark, f"{tmp_path}/table", busy_dir), stream_df
            )
        table = LIVE_TABLES[name](spark, f"{tmp_path}/table", busy_dir)
        result = table.catch_up(stream_df)
        if run_no == 1 and isinstance(table, KeyedTable):
            table.compact()
    expected = query(busy_dir, load_statement(name))
    assert_rows_equal(result.select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("name", "broken_part"),
    [
        ("stream_smoothed_prediction", "events"),
        ("stream_smoothed_prediction", "rows"),
        ("stream_archive", "rows"),
        ("stream_archive", "seen"),
    ],
)
def test_recovers_from_partial_write(
    spark, busy_dir, tmp_path, monkeypatch, name, broken_part
):
    def failing_publish(store, write, number, original_publish=VersionStore.publish):
        """Simulate a killed job by leaving task-committed files in both the staging and output directories."""
        if not store.path.endswith(broken_part):
            return original_publish(store, write, number)
        with store.attempt(number) as attempt_dir:
            write(f"{tmp_path}/written-{number}")
            for target_dir in (
                attempt_dir,
                f"{attempt_dir}/_temporary/0/task_202503090000_0001_m_000000",
            ):
                shutil.copytree(f"{tmp_path}/written-{number}", target_dir)
            raise RuntimeError("power cut")

    table = LIVE_TABLES[name](spark, f"{tmp_path}/table", busy_dir)
    for chunk in split_table_randomly(busy_dir, "accel_messages", 2):
        write_stream_input(chunk, tmp_path / "inbox")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(VersionStore, "publish", failing_publish)
            table.catch_up(read_parquet_stream(spark, f"{tmp_path}/inbox"))
        result = table.catch_up(read_parquet_stream(spark, f"{tmp_path}/inbox"))
    expected = query(busy_dir, load_statement(name))
    assert_rows_equal(result.select(*expected[0]), expected)


@pytest.mark.parametrize(
    "name", ["stream_archive", "stream_activity_per_minute", "stream_activity_bouts"]
)
def test_batch_compaction_preserves_results(
    spark, busy_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batches, "PACK_SIZES", (4, 2))
    for chunk in split_table_randomly(busy_dir, "accel_messages", 5):
        write_stream_input(chunk, tmp_path / "inbox")
    table = LIVE_TABLES[name](spark, f"{tmp_path}/table", busy_dir)
    result = table.catch_up(
        read_parquet_stream(spark, f"{tmp_path}/inbox", batch_size=1)
    )
    assert all(
        "/_packs/0000000003/" in file or "/rows/0000000004/" in file
        for file in result.inputFiles()
    )
    expected = query(busy_dir, load_statement(name))
    assert_rows_equal(result.select(*expected[0]), expected)


def test_quarantine_routes_every_message_and_preserves_rejected_payloads(
    spark, rough_dir, tmp_path
):
    quarantine = routing.Quarantine(spark, str(tmp_path))
    rejected = quarantine.catch_up(
        read_parquet_stream(spark, f"{rough_dir}/accel_messages.parquet")
    ).collect()
    payloads = {
        row["message_id"]: row["payload"]
        for row in read_table_rows(rough_dir, "accel_messages")
    }
    assert all(row.payload == payloads[row.message_id] for row in rejected)
    assert sorted(
        row.message_id for row in rejected + quarantine.accepted().collect()
    ) == sorted(payloads)


def test_archive_deduplicates_against_history_without_scanning_other_days(
    spark, tmp_path
):
    def make_message(message_id, arrival_day, event_day):
        """Build a synthetic message whose arrival and event times are day offsets from MIDNIGHT."""
        record = {f"acceleration_x{n}": 1 for n in range(1, 13)}
        record["timestamp"] = (
            None if event_day is None else (MIDNIGHT + timedelta(event_day)).isoformat()
        )
        return (
            message_id,
            1,
            MIDNIGHT + timedelta(arrival_day),
            json.dumps(record).encode(),
        )

    original_messages = [make_message(day, day, day) for day in range(9)]
    original_messages += [
        make_message(10, 0, None),
        make_message(11, 0, 30),
        make_message(12, 20, 19),
        make_message(13, 24, 25),
    ]
    later_messages = [
        make_message(20 + n, 30, event_day)
        for n, event_day in enumerate([4, None, 30, 19, 25, 29])
    ]
    archive = routing.Archive(spark, str(tmp_path))
    for batch_no, rows in enumerate([[], original_messages, later_messages]):
        archive.write(create_df(spark, TABLE_SCHEMAS["accel_messages"], rows), batch_no)
    assert sorted(row.message_id for row in archive.read().collect()) == [
        *range(9),
        10,
        11,
        12,
        13,
        25,
    ]

    new_reading_df = create_df(
        spark, "tstamp timestamp, fingerprint binary", [(MIDNIGHT + timedelta(4), b"")]
    )
    candidates_df = archive.possible_copies(new_reading_df, batch_no=3)
    assert [row.message_id for row in candidates_df.collect()] == [4]
    assert len(candidates_df.inputFiles()) == 1


def test_resent_recording_emits_no_duplicate_windows(spark, tiny_dir, tmp_path):
    samples = pq.read_table(f"{tiny_dir}/sensor_samples.parquet")
    for _ in range(2):
        write_stream_input(samples, tmp_path / "inbox")
    table = WindowPredictions(
        spark, f"{tmp_path}/table", load_deployed_forest(spark, tiny_dir)
    )
    result = table.catch_up(
        read_parquet_stream(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["sensor_samples"], batch_size=1
        )
    )
    assert_rows_equal(
        result, query(tiny_dir, load_statement("stream_samples_to_predictions"))
    )


def test_drift_baseline_is_preserved_when_training_table_changes(
    spark, tiny_dir, tmp_path
):
    train_df = load_narrow_readings(spark, tiny_dir)
    for chunk, baseline_df in zip(
        split_table_randomly(tiny_dir, "accel_messages", 2),
        [train_df, train_df.limit(9)],
    ):
        write_stream_input(chunk, tmp_path / "inbox")
        result = FeatureDrift(spark, f"{tmp_path}/table", baseline_df).catch_up(
            read_parquet_stream(spark, f"{tmp_path}/inbox")
        )
    assert_rows_equal(result, query(tiny_dir, load_statement("stream_feature_drift")))


def test_watermark_evicts_state_without_changing_results_for_ordered_input(
    spark, tiny_dir, tmp_path
):
    table = monitors.SlidingAccuracy(
        spark, f"{tmp_path}/table", load_deployed_forest(spark, tiny_dir), "1 minute"
    )
    messages = pq.read_table(f"{tiny_dir}/accel_messages.parquet").sort_by("arrived_at")
    for chunk in (messages[:150], messages[150:]):
        write_stream_input(chunk, tmp_path / "inbox")
        job = table.start(read_parquet_stream(spark, f"{tmp_path}/inbox"))
        result = job.result()
    assert_rows_equal(
        result, query(tiny_dir, load_statement("stream_sliding_accuracy"))
    )
    assert job.query.lastProgress.stateOperators[0].numRowsTotal <= 5 < result.count()


def expected_agreement(data_dir):
    narrow_rows = query(
        data_dir,
        expand_includes(
            "SELECT * FROM {{scored_messages}} WHERE model_name = 'narrow_v1'"
        ),
    )
    compute_votes = brute_force.forest(
        read_table_rows(data_dir, "forest_nodes"), "wide_v1"
    )
    feature_names = read_field_names(data_dir)[:561]
    for wide_row in read_table_rows(data_dir, "wide_messages"):
        record = brute_force.json_object(wide_row["payload"]) or {}
        features = [
            brute_force.parse_json_number(record.get(name)) for name in feature_names
        ]
        if wide_row["subject_id"] is None or None in features:
            continue
        prediction = int(compute_votes(features).argmax())
        subject_rows = [
            row for row in narrow_rows if row["subject_id"] == wide_row["subject_id"]
        ]
        matched_predictions = [
            row["prediction"]
            for row in subject_rows
            if abs(row["arrived_at"] - wide_row["arrived_at"]) <= timedelta(0, 5)
        ]
        yield {
            "message_id": wide_row["message_id"],
            "subject_id": wide_row["subject_id"],
            "wide_prediction": prediction,
            "n_partners": len(matched_predictions),
            "n_moving": sum(matched_predictions),
            "agree": (
                (prediction in (1, 2, 3)) == (np.mean(matched_predictions) > 0.5)
                if matched_predictions
                else None
            ),
        }


def test_stream_pair_narrow_wide(spark, data_dir):
    assert_rows_equal(
        streams.stream_pair_narrow_wide(spark, data_dir),
        list(expected_agreement(data_dir)),
    )


def test_classifier_agreement_is_independent_of_stream_arrival_order(
    spark, busy_dir, tmp_path
):
    forests = load_deployed_forest(spark, busy_dir), load_deployed_forest(
        spark, busy_dir, "wide_v1"
    )
    table = timelines.ClassifierAgreement(
        spark, f"{tmp_path}/table", *forests, wide_schema(spark, busy_dir)
    )
    narrow_chunks = split_table_randomly(busy_dir, "accel_messages", 2)
    wide_chunks = split_table_randomly(busy_dir, "wide_messages", 2)
    input_dirs = [tmp_path / "narrow", tmp_path / "wide"]
    for chunks in (
        (narrow_chunks[0][:0], wide_chunks[0]),
        (narrow_chunks[0], wide_chunks[0][:0]),
        (narrow_chunks[1], wide_chunks[1]),
    ):
        for chunk, input_dir in zip(chunks, input_dirs):
            write_stream_input(chunk, input_dir)
        result = table.catch_up(
            *(read_parquet_stream(spark, str(input_dir)) for input_dir in input_dirs)
        )
    expected = list(expected_agreement(busy_dir))
    assert {row["agree"] for row in expected} == {True, False, None}
    assert_rows_equal(result, expected)


def assert_delays(result, data_dir):
    messages_by_day = defaultdict(list)
    for row in query(
        data_dir,
        expand_includes("SELECT * FROM {{decoded_messages}} WHERE tstamp IS NOT NULL"),
    ):
        messages_by_day[row["arrived_at"].date()].append(row)
    rows = result.collect()
    assert sorted(row.arrival_day for row in rows) == sorted(messages_by_day)
    for row in rows:
        delays = sorted(
            (message["arrived_at"] - message["tstamp"]).total_seconds()
            for message in messages_by_day[row.arrival_day]
        )
        n_subjects = len(
            {message["subject_id"] for message in messages_by_day[row.arrival_day]}
            - {None}
        )
        assert row[1:4] == (
            len(delays),
            sum(delay > 600 for delay in delays),
            pytest.approx(n_subjects, rel=0.05),
        )
        for quantile, actual in zip((0.5, 0.95, 0.99), row[4:]):
            low, high = (
                delays[math.ceil((quantile + tolerance) * len(delays)) - 1]
                for tolerance in (-0.005, 0.005)
            )
            assert low <= actual <= high


def test_stream_delay_percentiles(spark, data_dir):
    assert_delays(streams.stream_delay_percentiles(spark, data_dir), data_dir)


def test_delay_sketches_accumulate_across_batches(spark, busy_dir, tmp_path):
    for chunk in split_table_randomly(busy_dir, "accel_messages", 3):
        write_stream_input(chunk, tmp_path / "inbox")
    table = monitors.DelayPercentiles(spark, f"{tmp_path}/table")
    assert_delays(
        table.catch_up(read_parquet_stream(spark, f"{tmp_path}/inbox", batch_size=1)),
        busy_dir,
    )
    assert len(list(Path(table.rows_path).iterdir())) == 3
