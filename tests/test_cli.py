import subprocess
import sys
from pathlib import Path

import pytest

from motionsift.cli import main
from motionsift.plans.catalog import discover_plans
from motionsift.plans.sql import load_statement
from motionsift.schema import NARROW_FEATURES, NARROW_TABLE_SCHEMA
from motionsift.sources.csv_files import read_csv, write_csv
from motionsift.sources.model_store import load_model
from motionsift.sources.tables import read_table
from motionsift.streaming.sinks import open_output
from tests.support import (
    assert_rows_equal,
    read_field_names,
    query,
    collect_rows,
    read_valid_rows,
)

SMALL_FOREST_ARGS = ("--trees", "3", "--depth", "2")


@pytest.fixture(scope="module")
def history(spark, tiny_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('history')}/csv"
    write_csv(read_table(spark, tiny_dir, "accel_windows"), path)
    return path


def test_model_lifecycle(spark, tiny_dir, history, tmp_path, capsys):
    assert main(["train-binary", history, f"{tmp_path}/model"], spark) == 0
    stdout = capsys.readouterr().out
    assert "|raw_score" in stdout and "Holdout ROC area: " in stdout
    assert main(["train-binary", history, f"{tmp_path}/model"], spark) == 1
    assert "exists" in capsys.readouterr().err
    assert (
        main(
            [
                "score",
                f"{tmp_path}/model",
                f"{tiny_dir}/accel_messages.parquet",
                "--once",
            ],
            spark,
        )
        == 0
    )
    assert "|activity|probability" in capsys.readouterr().out
    assert main(["evaluate", f"{tmp_path}/model", history], spark) == 0
    assert "|roc_auc" in capsys.readouterr().out

    registry_path = f"{tmp_path}/registry"
    output_path = f"{tmp_path}/served"
    assert (
        main(
            [
                "publish",
                f"{tmp_path}/model",
                registry_path,
                "fresh",
                "--valid-from",
                "2025-03-01",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "serve",
                registry_path,
                f"{tiny_dir}/accel_messages.parquet",
                "--once",
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert main(["show", "output", output_path], spark) == 0
    assert "|fresh" in capsys.readouterr().out


def test_saved_model_predictions_match_for_csv_and_parquet(
    spark, rough_dir, history, tmp_path, caplog
):
    model_path = f"{tmp_path}/model"
    assert main(["train-binary", history, model_path, *SMALL_FOREST_ARGS], spark) == 0
    assert load_model(spark, model_path).model.getNumTrees == 3
    write_csv(read_table(spark, rough_dir, "accel_windows"), f"{tmp_path}/csv")
    assert (
        main(["predict", model_path, f"{tmp_path}/csv", f"{tmp_path}/first"], spark)
        == 0
    )
    assert (
        main(
            [
                "predict",
                model_path,
                f"{rough_dir}/accel_windows.parquet",
                f"{tmp_path}/second",
            ],
            spark,
        )
        == 0
    )

    from_csv_df, from_parquet_df = (
        spark.read.parquet(f"{tmp_path}/{name}").selectExpr(
            "bigint(window_id)", "probability", "prediction"
        )
        for name in ("first", "second")
    )
    assert_rows_equal(from_csv_df, collect_rows(from_parquet_df))
    assert from_csv_df.count() == len(
        read_valid_rows(rough_dir, "accel_windows", NARROW_FEATURES)
    )
    n_rows = read_table(spark, rough_dir, "accel_windows").count()
    assert (
        caplog.text.count(
            f"{n_rows - from_csv_df.count()} of {n_rows} rows are unusable"
        )
        == 2
    )


def test_watch_and_score_with_deployed_forest(spark, tiny_dir, tmp_path, capsys):
    topic = f"{tiny_dir}/accel_messages.parquet"
    assert main(["watch", topic, "--once"], spark) == 0
    assert "|acceleration_x12|" in capsys.readouterr().out
    n_messages = read_table(spark, tiny_dir, "accel_messages").count()
    for option, n_rows in (("3", 3), ("all", n_messages)):
        assert main(["watch", topic, "--once", "--print-rows", option], spark) == 0
        assert capsys.readouterr().out.count("\n|") == 1 + n_rows
    assert (
        main(
            [
                "score-deployed",
                "narrow_v2",
                tiny_dir,
                topic,
                "--once",
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert main(["show", "output", str(tmp_path)], spark) == 0
    assert "|run_no|" in capsys.readouterr().out


def test_live_table_is_readable_from_another_process(spark, tiny_dir, tmp_path):
    settings = [
        "spark.master=local[2]",
        "spark.sql.shuffle.partitions=2",
        f"spark.checkpoint.dir={tmp_path}/work",
    ]
    table_args = ["current-activity", f"{tmp_path}/table"]
    command = [
        sys.executable,
        "-m",
        "motionsift",
        *(f"--conf={setting}" for setting in settings),
    ]
    command += [
        "keep",
        *table_args,
        f"{tiny_dir}/accel_messages.parquet",
        "--data",
        tiny_dir,
        "--once",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert list(tmp_path.glob("table/progress/state/**/*.changelog"))
    assert (
        main(
            ["show", *table_args, "--data", tiny_dir, "--output", f"{tmp_path}/out"],
            spark,
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        query(tiny_dir, load_statement("stream_current_activity")),
    )


def test_train_classify_and_retrain_from_recordings(spark, tiny_dir, tmp_path, capsys):
    samples_path = f"{tiny_dir}/sensor_samples.parquet"
    spans_path = f"{tiny_dir}/activity_spans.parquet"
    assert (
        main(
            [
                "train-from-samples",
                samples_path,
                spans_path,
                f"{tmp_path}/model",
                *SMALL_FOREST_ARGS,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "classify-recordings",
                f"{tmp_path}/model",
                samples_path,
                f"{tmp_path}/frames",
            ],
            spark,
        )
        == 0
    )
    assert "mean_confidence|" in capsys.readouterr().out

    assert (
        main(["export-windows", samples_path, spans_path, f"{tmp_path}/csv"], spark)
        == 0
    )
    stream_args = [
        f"{tiny_dir}/accel_messages.parquet",
        "--once",
        "--output",
        f"{tmp_path}/live",
    ]
    assert (
        main(
            [
                "retrain",
                f"{tmp_path}/csv",
                *stream_args,
                "--refit-after",
                "1",
                *SMALL_FOREST_ARGS,
            ],
            spark,
        )
        == 0
    )
    assert len(list(tmp_path.glob("live/trials/*/_COMMITTED"))) == 1


def test_wide_model_with_custom_labels_scores_wide_topic(
    spark, tiny_dir, tmp_path, capsys
):
    feature = read_field_names(tiny_dir)[25]
    (tmp_path / "header").write_text(f'"{feature}"\n')
    (tmp_path / "table").write_text(f'"{feature}",kind\n' + "-1,0\n1,9\n" * 20)
    table_path, header_path, model_path = (
        f"{tmp_path}/{name}" for name in ("table", "header", "model")
    )
    label_args = ["--label", "kind", "--labels", "0", "9"]
    assert (
        main(
            [
                "train-multiclass",
                table_path,
                table_path,
                header_path,
                model_path,
                *label_args,
                *SMALL_FOREST_ARGS,
            ],
            spark,
        )
        == 0
    )
    assert "Test accuracy: 1.0" in capsys.readouterr().out

    stream_args = [
        f"{tiny_dir}/wide_fields.parquet",
        f"{tiny_dir}/wide_messages.parquet",
        "--once",
    ]
    assert (
        main(
            ["score-wide", model_path, *stream_args, "--output", f"{tmp_path}/live"],
            spark,
        )
        == 0
    )
    predictions = {
        row.prediction
        for row in open_output(spark, f"{tmp_path}/live").read().collect()
    }
    assert predictions and predictions <= {0, 9}


def test_merge_into_new_table(spark, tiny_dir, tmp_path, capsys):
    merge_args = ["merge", f"{tiny_dir}/accel_uploads.parquet", f"{tmp_path}/table"]
    assert main(merge_args, spark) == 1
    assert (
        main([*merge_args, "--start-from", f"{tiny_dir}/accel_windows.parquet"], spark)
        == 0
    )
    assert "inserted" in capsys.readouterr().out
    assert main(["export-history", f"{tmp_path}/table", f"{tmp_path}/csv"], spark) == 0
    expected_df = discover_plans()["accel_upload_upsert"](spark, tiny_dir).drop(
        "outcome"
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/csv", NARROW_TABLE_SCHEMA),
        collect_rows(expected_df),
    )


def test_train_and_score_prints_report_before_streaming(
    spark, tiny_dir, history, capsys
):
    assert (
        main(
            [
                "train-and-score",
                history,
                f"{tiny_dir}/accel_messages.parquet",
                "--once",
            ],
            spark,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.index("|n_rows|")
        < stdout.index("Holdout ROC area")
        < stdout.index("Batch 0")
    )


def test_keep_and_show_live_table(spark, tiny_dir, tmp_path):
    table_args = ["current-activity", f"{tmp_path}/table"]
    assert (
        main(
            [
                "keep",
                *table_args,
                f"{tiny_dir}/accel_messages.parquet",
                "--data",
                tiny_dir,
                "--once",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "show",
                *table_args,
                "--data",
                tiny_dir,
                "--compact",
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        query(tiny_dir, load_statement("stream_current_activity")),
    )


def test_run_plan(spark, tiny_dir, capsys):
    assert main(["run", "accuracy_by_model", tiny_dir], spark) == 0
    assert "majority_share" in capsys.readouterr().out
    assert all(plan.__doc__ for plan in discover_plans().values())
