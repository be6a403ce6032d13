from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from threading import Barrier
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JError

from motionsift.functions.expressions import ceil_div, floor_div
from motionsift.schema import MESSAGE_SCHEMA, NARROW_TABLE_SCHEMA, WideSchema
from motionsift.sources import batches, topics
from motionsift.sources.csv_files import read_csv, write_csv
from motionsift.sources.storage import new_temp_path
from motionsift.sources.tables import read_table, read_wide_schema
from motionsift.sources.topics import (
    build_kafka_options,
    from_kafka_records,
    open_topic,
)
from motionsift.sources.versions import VersionStore
from motionsift.streaming.sinks import FileSink
from tests.support import assert_rows_equal, create_df, collect_rows, read_table_rows


@pytest.mark.parametrize(
    "types", [NARROW_TABLE_SCHEMA, None], ids=["given types", "inferred types"]
)
def test_csv_round_trip_preserves_rows(spark, rough_dir, tmp_path, types):
    write_csv(
        read_table(spark, rough_dir, "accel_windows").repartition(3), f"{tmp_path}/csv"
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/csv", types),
        read_table_rows(rough_dir, "accel_windows"),
    )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Py4JError, match="header does not conform"):
        read_csv(spark, str(tmp_path), {"x": "int", "y": "int"}).collect()


def test_read_wide_schema_from_text_file(spark, tmp_path):
    (tmp_path / "names.txt").write_bytes(
        b"z,1.2\r\na)\r\nsubject\r\nActivity\r\nActivityName\r\n"
    )
    schema = read_wide_schema(spark, f"{tmp_path}/names.txt")
    assert (schema.features, schema.label) == (("z,1.2", "a)"), "Activity")
    with pytest.raises(ValueError, match="case is ignored"):
        WideSchema(("a", "A", "subject", "label", "text"))


def test_kafka_records_are_converted_to_messages(spark):
    now = datetime(2025, 3, 9, tzinfo=UTC)
    records = create_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
        [
            (b"7", b"{}", "t", 0, 1, now),
            (b"anonymous", None, "t", 1, 0, now),
            (None, b"x", "t", 1, 1, now),
        ],
    )
    messages = from_kafka_records(records)
    assert dict(messages.dtypes) == MESSAGE_SCHEMA
    assert messages.select("message_id").distinct().count() == 3
    contents = [
        tuple(row.values()) for row in collect_rows(messages.drop("message_id"))
    ]
    assert contents == [(7, now, b"{}"), (None, now, None), (None, now, b"x")]


def test_kafka_subscription_defaults_to_latest_offsets(spark):
    assert build_kafka_options(
        "kafka://broker:9092/narrow", n_cores=8, batch_size=500
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "narrow",
        "startingOffsets": "latest",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "500",
    }
    replay_options = build_kafka_options(
        "kafka://a:1,b:2/wide?startingOffsets=earliest&kafka.security.protocol=SSL",
        n_cores=8,
    )
    assert (replay_options["kafka.bootstrap.servers"], replay_options["subscribe"]) == (
        "a:1,b:2",
        "wide",
    )
    assert (
        replay_options["startingOffsets"],
        replay_options["kafka.security.protocol"],
    ) == ("earliest", "SSL")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://broker:9092")


def test_backlog_is_fully_consumed_in_bounded_batches(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    read_table(spark, tiny_dir, "accel_messages").repartition(3).write.parquet(
        f"{tmp_path}/topic"
    )
    job = FileSink(spark, f"{tmp_path}/copy").start(
        open_topic(spark, f"{tmp_path}/topic")
    )
    assert_rows_equal(job.result(), read_table_rows(tiny_dir, "accel_messages"))
    assert job.query.lastProgress.batchId == 2


def test_versions_sort_numerically_and_require_commit_marker(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    assert versions.latest() is None
    for version in (10, 9, None):
        versions.publish(lambda path: None, version)
    (tmp_path / "0000000012" / "unfinished").mkdir(parents=True)
    assert list(versions.committed(after=9)) == [10, 11]
    assert list(versions.committed()) == [9, 10, 11]
    assert (versions.latest(), versions.find(12)) == (versions.find(11), None)


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert new_temp_path(configured_session, "x").startswith(
        "hdfs:///shared/motionsift/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_division_is_exact_for_all_integers(spark):
    values = [0, 11, 12, -1, -12, -13, 2**63 - 1, -(2**63)]
    quotients = create_df(spark, "n bigint", [(n,) for n in values]).select(
        floor_div("n", 12), ceil_div("n", 12)
    )
    assert quotients.collect() == [(n // 12, -(-n // 12)) for n in values]


def test_second_commit_of_same_version_fails(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="another writer"), versions.attempt():
        committed_path = versions.publish(lambda path: None)
    assert versions.committed() == {1: committed_path}


def test_exactly_one_concurrent_writer_succeeds(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    barrier = Barrier(6)
    for version in range(10):
        with ThreadPoolExecutor(barrier.parties) as pool:
            futures = [
                pool.submit(versions.publish, lambda _: barrier.wait(), version)
                for _ in range(6)
            ]
        assert [future.result() for future in futures if not future.exception()] == [
            versions.find(version)
        ]
        assert (
            sum(isinstance(future.exception(), FileExistsError) for future in futures)
            == barrier.parties - 1
        )


def test_old_batches_are_read_from_compacted_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "PACK_SIZES", (9, 3))
    store = batches.BatchStore(spark, str(tmp_path), "odd")
    for batch_id in range(14):
        assert store.count() == batch_id
        store.write(
            spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1).selectExpr(
                "id", "id % 2 AS odd"
            ),
            batch_id,
        )
    assert len(store.folders()) == 4

    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    assert collect_ids(batches.BatchStore(spark, str(tmp_path)).read()) == list(
        range(28)
    )
    assert collect_ids(store.read(1, 13, only=[1])) == list(range(3, 26, 2))
    assert collect_ids(store.read(only=[7])) == []


def test_write_csv_replaces_line_breaks_with_spaces(spark, tmp_path):
    write_csv(
        create_df(spark, "`a.b` string, id int", [('x,"y"\r\nz', 1)]), f"{tmp_path}/csv"
    )
    assert read_csv(spark, f"{tmp_path}/csv").collect() == [('x,"y"  z', 1)]
