import json
import random
from datetime import UTC, datetime, timedelta
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from motionsift.jobs import live
from motionsift.operators.classifiers import ForestSettings, TrainingSet
from motionsift.operators.decode import decode_narrow
from motionsift.operators.features import filter_scorable
from motionsift.plans import streams
from motionsift.plans.inputs import (
    load_deployed_forest,
    load_usable_narrow,
    load_usable_wide,
    wide_schema,
)
from motionsift.plans.sql import expand_includes
from motionsift.schema import NARROW_FEATURES, WideSchema
from motionsift.sources.model_store import load_model, save_model
from motionsift.sources.tables import read_table, stream_table
from motionsift.sources.topics import read_parquet_stream
from motionsift.streaming.retraining import RetrainingScorer
from motionsift.streaming.rollout import ModelRegistry
from motionsift.streaming.sinks import IMMEDIATE_TRIGGER_INTERVAL, write_console
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    write_stream_input,
    read_field_names,
    delete_last_commit,
    query,
    collect_rows,
    split_table_randomly,
    read_table_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def model_path(spark, tiny_dir, tmp_path_factory):
    """Save a model that uses only ax12 and ax1, in that order, and return its path."""
    path = f"{tmp_path_factory.mktemp('saved')}/model"
    training_set = TrainingSet.of(
        load_usable_narrow(spark, tiny_dir), NARROW_FEATURES, "window_id"
    ).keep_features([11, 0])
    save_model(spark, training_set.fit_forest(SMALL_FOREST_SETTINGS), path)
    return path


def process_all_available(job):
    """Block until the query has processed all available input.

    Waits twice because a poll that started before the last input was written can end the first wait.
    """
    job.query.processAllAvailable()
    job.query.processAllAvailable()


def test_stream_scoring_matches_batch_scoring(
    spark, rough_dir, model_path, tmp_path, capsys
):
    for chunk in split_table_randomly(rough_dir, "accel_messages", 2):
        write_stream_input(chunk, tmp_path / "inbox")
    job = live.score_narrow_stream(
        read_parquet_stream(spark, f"{tmp_path}/inbox", batch_size=1),
        model_path,
        f"{tmp_path}/out",
    )
    result = job.result()

    messages_df = read_table(spark, rough_dir, "accel_messages")
    features_expr = "array(features[11], features[0]) AS features"
    scorable_df = filter_scorable(
        decode_narrow(messages_df).selectExpr("* EXCEPT (features)", features_expr)
    )
    assert_rows_equal(
        result,
        collect_rows(
            load_model(spark, model_path).score(scorable_df).select(result.columns)
        ),
    )
    assert job.sink.n_skipped == messages_df.count() - result.count() > 0
    stdout = capsys.readouterr().out
    assert stdout.count("|activity|probability") == 2
    assert "..." not in stdout


def test_strict_scoring_fails_on_unscorable_message(
    spark, rough_dir, model_path, tmp_path
):
    job = live.score_narrow_stream(
        stream_table(spark, rough_dir, "accel_messages"),
        model_path,
        str(tmp_path),
        "error",
    )
    with pytest.raises(
        StreamingQueryException,
        match=r"message_id \d+ has a feature that is null, NaN or infinite",
    ):
        job.result()
    with pytest.raises(FileNotFoundError):
        job.sink.read()


def test_missing_or_incompatible_model_fails_before_stream_starts(
    spark, tiny_dir, model_path, tmp_path
):
    messages_df = stream_table(spark, tiny_dir, "wide_messages")
    with pytest.raises(FileNotFoundError):
        live.score_narrow_stream(messages_df, f"{tmp_path}/missing", str(tmp_path))
    with pytest.raises(ValueError, match="ax12"):
        live.score_wide_stream(
            messages_df,
            WideSchema(("ax1", "subject", "label", "text")),
            model_path,
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError, match="no model is published"):
        live.serve_stream(
            messages_df, ModelRegistry(spark, f"{tmp_path}/registry"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_saved_model_score_stream(spark, data_dir):
    rows = streams.saved_model_score_stream(spark, data_dir).collect()
    expected = query(
        data_dir,
        expand_includes(
            "SELECT message_id, activity FROM {{decoded_messages}} WHERE scorable"
        ),
    )
    assert sorted(row[:2] for row in rows) == sorted(
        tuple(row.values()) for row in expected
    )
    assert (
        brute_force.roc_area((row.probability[1], row.activity) for row in rows) >= 0.88
    )


def scorable_wide_ids(data_dir):
    feature_names = read_field_names(data_dir)[:561]
    records = {
        row["message_id"]: brute_force.json_object(row["payload"])
        for row in read_table_rows(data_dir, "wide_messages")
    }
    return sorted(
        message_id
        for message_id, record in records.items()
        if record
        and all(
            brute_force.parse_json_number(record.get(name)) is not None
            for name in feature_names
        )
    )


def test_wide_scoring_is_exactly_once_across_restarts(spark, rough_dir, tmp_path):
    schema = wide_schema(spark, rough_dir)
    wide_model_path = f"{tmp_path}/model"
    training_set = TrainingSet.of(
        load_usable_wide(spark, rough_dir, "wide_train"), schema.features, "row_id"
    )
    save_model(spark, training_set.fit_forest(SMALL_FOREST_SETTINGS), wide_model_path)
    for chunk in split_table_randomly(rough_dir, "wide_messages", 2):
        write_stream_input(chunk, tmp_path / "inbox")
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox")
        result = live.score_wide_stream(
            stream_df, schema, wide_model_path, f"{tmp_path}/out"
        ).result()
        delete_last_commit(tmp_path / "out")
    assert sorted(row.message_id for row in result.collect()) == scorable_wide_ids(
        rough_dir
    )


def test_wide_stream_score(spark, data_dir):
    rows = streams.wide_stream_score(spark, data_dir).collect()
    assert sorted(row.message_id for row in rows) == scorable_wide_ids(data_dir)
    assert all(
        len(row.probability) == 7 and row.prediction == np.argmax(row.probability)
        for row in rows
    )
    assert (
        np.mean([row.prediction == row.activity for row in rows if row.activity]) >= 0.7
    )


def test_incremental_runs_append_only_new_messages(spark, rough_dir, tmp_path):
    first_chunk, second_chunk = split_table_randomly(rough_dir, "accel_messages", 2)
    forest = load_deployed_forest(spark, rough_dir)
    for run_no, chunk in enumerate([first_chunk, second_chunk, None], start=1):
        if chunk:
            write_stream_input(chunk, tmp_path / "inbox")
        job = live.score_deployed_stream(
            read_parquet_stream(spark, f"{tmp_path}/inbox"),
            forest,
            f"{tmp_path}/out",
            run_no,
        )
        result = job.result()
    first_run_ids = set(first_chunk["message_id"].to_pylist())
    scored_sql = "SELECT message_id, probability FROM {{scored_messages}} WHERE model_name = 'narrow_v1'"
    expected = [
        row | {"run_no": 1 if row["message_id"] in first_run_ids else 2}
        for row in query(rough_dir, expand_includes(scored_sql))
    ]
    assert_rows_equal(result.select("message_id", "probability", "run_no"), expected)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/rows"), collect_rows(result))


def test_batch_replay_is_idempotent_and_skipped_rows_are_reported(
    spark, rough_dir, tmp_path
):
    messages_df = stream_table(spark, rough_dir, "accel_messages")
    forest = load_deployed_forest(spark, rough_dir)
    job = live.score_deployed_stream(messages_df, forest, str(tmp_path))
    written_rows = collect_rows(job.result())
    counts = job.query.lastProgress.observedMetrics["readings"]
    assert counts.n_rows - counts.n_skipped == len(written_rows) < counts.n_rows
    delete_last_commit(tmp_path)
    assert_rows_equal(
        live.score_deployed_stream(
            messages_df, forest, str(tmp_path), run_no=2
        ).result(),
        written_rows,
    )


def test_rejects_existing_output_without_checkpoint(
    spark, tiny_dir, model_path, tmp_path
):
    (tmp_path / "rows").mkdir()
    with pytest.raises(FileExistsError, match="not its progress"):
        live.score_narrow_stream(
            stream_table(spark, tiny_dir, "accel_messages"), model_path, str(tmp_path)
        )


def test_running_scorer_loads_newly_published_model(spark, rough_dir, tmp_path):
    messages = (
        read_table(spark, rough_dir, "accel_messages").orderBy("arrived_at").toArrow()
    )
    nodes_df = read_table(spark, rough_dir, "forest_nodes")
    cutover_time = messages["arrived_at"][200].as_py()
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.publish(nodes_df, "narrow_v1")
    write_stream_input(messages[:100], tmp_path / "inbox")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox")
    with live.serve_stream(
        stream_df, registry, f"{tmp_path}/out", every=IMMEDIATE_TRIGGER_INTERVAL
    ) as job:
        process_all_available(job)
        ModelRegistry(spark, f"{tmp_path}/registry").publish(
            nodes_df, "narrow_v2", cutover_time
        )
        write_stream_input(messages[100:], tmp_path / "inbox")
        process_all_available(job)
    expected_sql = f"""SELECT message_id, model_name, probability FROM {{{{scored_messages}}}}
                   WHERE model_name = if(arrived_at < TIMESTAMPTZ '{cutover_time}', 'narrow_v1', 'narrow_v2')"""
    assert_rows_equal(
        job.result().select("message_id", "model_name", "probability"),
        query(rough_dir, expand_includes(expected_sql)),
    )


def make_labelled_messages(first_id, rng):
    """Generate 200 synthetic messages in which high acceleration values are labelled as moving."""
    rows = []
    for message_id in range(first_id, first_id + 200):
        label = message_id % 2
        record = {
            f"acceleration_x{n}": label + rng.random() / 2 for n in range(1, 13)
        } | {"activity": label}
        arrived_at = datetime(2025, 3, 9, tzinfo=UTC) + timedelta(seconds=message_id)
        rows.append(
            {
                "message_id": message_id,
                "subject_id": 1,
                "arrived_at": arrived_at,
                "payload": json.dumps(record).encode(),
            }
        )
    return pa.Table.from_pylist(rows)


@pytest.fixture
def misleading_history(spark):
    return spark.range(10).selectExpr(
        "id AS window_id",
        "int(id % 2) AS activity",
        "array_repeat(double(1 - activity), 12) AS features",
    )


def test_labels_accumulate_across_restarts(spark, misleading_history, tmp_path):
    rng, trial_counts = random.Random(12), []
    for first_id in (0, 200, 400):
        write_stream_input(make_labelled_messages(first_id, rng), tmp_path / "inbox")
        with RetrainingScorer(
            spark,
            f"{tmp_path}/out",
            misleading_history,
            300,
            settings=SMALL_FOREST_SETTINGS,
        ) as scorer:
            scorer.catch_up(read_parquet_stream(spark, f"{tmp_path}/inbox"))
            scorer.await_refit()
        trial_counts.append(len(list(tmp_path.glob("out/trials/*"))))
    assert trial_counts == [0, 1, 1]


def test_only_better_challenger_is_promoted_and_persists_across_restart(
    spark, misleading_history, tmp_path
):
    rng = random.Random(10)
    for first_id in (0, 200):
        write_stream_input(make_labelled_messages(first_id, rng), tmp_path / "inbox")
        with RetrainingScorer(
            spark,
            f"{tmp_path}/out",
            misleading_history,
            100,
            0.05,
            SMALL_FOREST_SETTINGS,
        ) as scorer:
            result = scorer.catch_up(read_parquet_stream(spark, f"{tmp_path}/inbox"))
            scorer.await_refit()
        assert scorer.champion.version == 2
    rows = result.orderBy("message_id").collect()
    assert [row.model_version for row in rows] == [1] * 200 + [2] * 200
    assert np.mean([row.prediction == row.activity for row in rows[:200]]) < 0.1
    assert np.mean([row.prediction == row.activity for row in rows[200:]]) > 0.9


def test_refit_does_not_block_scoring_and_finish_runs_pending_refits(
    spark, misleading_history, tmp_path
):
    rng = random.Random(14)
    fit_started = Event()
    fit_released = Event()
    write_stream_input(make_labelled_messages(0, rng), tmp_path / "inbox")
    with RetrainingScorer(
        spark,
        f"{tmp_path}/out",
        misleading_history,
        100,
        0.0,
        SMALL_FOREST_SETTINGS,
        max_examples=250,
    ) as scorer:

        def blocking_fit(rows, original_fit=scorer._fit):
            fit_started.set()
            assert fit_released.wait(120)
            return original_fit(rows)

        scorer._fit = blocking_fit
        with scorer.start(
            read_parquet_stream(spark, f"{tmp_path}/inbox"),
            every=IMMEDIATE_TRIGGER_INTERVAL,
        ) as job:
            assert fit_started.wait(120)
            write_stream_input(make_labelled_messages(200, rng), tmp_path / "inbox")
            process_all_available(job)
            assert scorer.read().groupBy("model_version").count().collect() == [
                (1, 400)
            ]
            fit_released.set()
        scorer.finish()
    first_examples_df, last_examples_df = (
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("out/trials/*/*/examples"))
    )
    assert (first_examples_df.count(), last_examples_df.where("id >= 200").count()) == (
        210,
        200,
    )
    assert last_examples_df.count() == pytest.approx(250, abs=20)
    assert scorer.champion.version > 1


def test_console_sink_prints_batches(spark, tiny_dir, capsys):
    decoded_df = decode_narrow(stream_table(spark, tiny_dir, "accel_messages"))
    write_console(decoded_df.drop("payload")).awaitTermination()
    assert "Batch 0" in capsys.readouterr().out
