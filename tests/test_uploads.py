"""Tests for CSV upload ingestion. The malformed files are synthetic test data."""

from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from motionsift.jobs.ingest import HistoryTable, load_narrow_uploads, load_wide_uploads
from motionsift.operators.features import match_feature_indices
from motionsift.operators.uploads import (
    LINES_PER_BLOCK,
    infer_column_types,
    get_latest_header,
)
from motionsift.plans import ingest, preparation
from motionsift.schema import (
    NARROW_FEATURES,
    NARROW_TABLE_SCHEMA,
    WIDE_FEATURES,
    WideSchema,
)
from motionsift.sources.tables import TABLE_SCHEMAS, read_table
from tests import brute_force
from tests.brute_force import BOM
from tests.support import (
    assert_rows_equal,
    read_field_names,
    create_df,
    generate_mutations,
    collect_rows,
    read_table_rows,
)

HEADER = ",".join(NARROW_TABLE_SCHEMA)


def make_csv_line(
    window_id="1", time="2025-03-09 02:30:00.250", first="0.5", activity="1"
):
    return ",".join([window_id, "7", time, first, *["1"] * 11, activity])


EDGE_CASE_CELLS = [
    '"0,75"',
    " 9.5E-1 ",
    '" .5"',
    "5.",
    "+1",
    "NaN",
    "1e999",
    "1d",
    "0x10",
    "n/a",
    "",
    '""',
]
EDGE_CASE_FILES = [
    None,
    "",
    BOM,
    HEADER,
    "\n1\n1,2",
    BOM + HEADER.upper() + "\r\n" + make_csv_line() + "\r\n\r\n" + make_csv_line("2"),
    "\n".join([HEADER, *(make_csv_line(first=cell) for cell in EDGE_CASE_CELLS)]),
    "\n".join(
        [
            HEADER,
            HEADER,
            make_csv_line() + ",",
            "1,2",
            " ",
            make_csv_line(activity='"1'),
            make_csv_line(""),
            make_csv_line("1.0"),
            make_csv_line("9" * 19),
        ]
    ),
    "\n".join(
        [
            HEADER,
            *(
                make_csv_line(time=t)
                for t in ("2025-03-09", "2025-02-30 00:00:00", "2025-03-09T01:00:00")
            ),
        ]
    ),
    "\n".join(
        [
            HEADER,
            make_csv_line("3000000000", activity="3000000000"),
            make_csv_line(first="NaN", activity=""),
        ]
    ),
    f',{HEADER},AX1,"a ""b"", c"\n0,{make_csv_line()},99,"said ""too fast"", señal débil"\n',
    "\n".join(
        [
            HEADER,
            *(make_csv_line(str(number)) for number in range(2 * LINES_PER_BLOCK + 1)),
        ]
    ),
    "\n".join(
        [
            HEADER,
            *generate_mutations(
                make_csv_line(first='"0.5"'), [*'",. -+e9', '""', "NaN"], 3000
            ),
        ]
    ),
]


def make_upload_rows(csv_texts):
    uploaded_at = datetime(2025, 3, 9, tzinfo=UTC)
    return [
        {
            "upload_id": upload_id,
            "file_name": f"{upload_id}.csv",
            "uploaded_at": uploaded_at,
            "csv_text": text,
        }
        for upload_id, text in enumerate(csv_texts)
    ]


def uploads(spark, rows):
    return create_df(spark, TABLE_SCHEMAS["accel_uploads"], rows)


def expected_narrow(files):
    for file in sorted(
        files, key=lambda file: (file["uploaded_at"], file["upload_id"])
    ):
        for line_no, record in brute_force.parse_csv_records(
            file["csv_text"], NARROW_TABLE_SCHEMA
        ):
            if record is None:
                status, record = "bad_shape", dict.fromkeys(NARROW_TABLE_SCHEMA)
            elif record["window_id"] is None:
                status = "no_id"
            else:
                status = (
                    "bad_feature"
                    if any(record[name] is None for name in NARROW_FEATURES)
                    else "ok"
                )
            yield {
                "upload_id": file["upload_id"],
                "line_no": line_no,
                "status": status,
                **record,
            }


def expected_types(files):
    def matches_type(cell, dtype):
        return brute_force.parse_csv_value(cell, dtype) is not None or (
            dtype == "double" and cell in ("NaN", "1e999")
        )

    for file in files:
        header, lines = brute_force.parse_csv_file(file["csv_text"])
        for index, name in enumerate(header if header != [""] else []):
            cells = [
                cells[index].strip(" ")
                for _, cells in lines
                if cells and cells[index].strip(" ")
            ]
            matching_types = (
                t
                for t in ("int", "bigint", "double", "timestamp")
                if cells and all(matches_type(c, t) for c in cells)
            )
            yield {
                "upload_id": file["upload_id"],
                "column_no": index + 1,
                "column_name": name,
                "n_values": len(cells),
                "inferred_type": next(matching_types, "string"),
            }


def expected_merge(windows, files):
    rows_by_id = {row["window_id"]: row | {"outcome": "kept"} for row in windows}
    existing_ids = set(rows_by_id)
    for row in expected_narrow(files):
        if row["status"] == "ok":
            outcome = "updated" if row["window_id"] in existing_ids else "inserted"
            rows_by_id[row["window_id"]] = {
                name: row[name] for name in NARROW_TABLE_SCHEMA
            } | {"outcome": outcome}
    return list(rows_by_id.values())


def test_accel_csv_ingest(spark, data_dir):
    assert_rows_equal(
        ingest.accel_csv_ingest(spark, data_dir),
        list(expected_narrow(read_table_rows(data_dir, "accel_uploads"))),
    )


def test_edge_case_lines_are_accepted_or_quarantined(spark, tmp_path):
    result = load_narrow_uploads(
        uploads(spark, make_upload_rows(EDGE_CASE_FILES)), str(tmp_path)
    )
    expected = list(expected_narrow(make_upload_rows(EDGE_CASE_FILES)))
    assert {row["status"] for row in expected} == {
        "ok",
        "bad_shape",
        "no_id",
        "bad_feature",
    }
    assert_rows_equal(
        result.accepted.select(*expected[0]),
        [row for row in expected if row["status"] == "ok"],
    )
    assert_rows_equal(
        result.quarantine.select(*expected[0]),
        [row for row in expected if row["status"] != "ok"],
    )
    assert tuple(
        result.quarantine.where("line = ' '").select("file_name", "line_no").first()
    ) == ("7.csv", 5)


def test_wide_csv_ingest(spark, data_dir):
    column_types = WideSchema(tuple(read_field_names(data_dir))).table_types()
    expected = []
    for file in read_table_rows(data_dir, "wide_uploads"):
        for line_no, record in brute_force.parse_csv_records(
            file["csv_text"], column_types
        ):
            *features, subject, activity, name = (
                record or dict.fromkeys(column_types)
            ).values()
            status = (
                "bad_shape"
                if record is None
                else "bad_feature" if None in features else "ok"
            )
            values = {
                "features": record and features,
                "subject": subject,
                "activity": activity,
                "activity_name": name,
            }
            expected.append(
                {
                    "upload_id": file["upload_id"],
                    "line_no": line_no,
                    "status": status,
                    **values,
                }
            )
    assert_rows_equal(ingest.wide_csv_ingest(spark, data_dir), expected)


def test_wide_columns_are_resolved_and_stored_by_name(spark, tmp_path):
    schema = WideSchema(
        ("band()-1,8.1", "tilt(a),b)", "subject", "Activity", "ActivityName")
    )
    csv_texts = [
        'ACTIVITYNAME,"tilt(a),b)","BAND()-1,8.1"\n sit ,2,1\nlie,x,1\n1,2',
        '"band()-1,8.1"\n3',
    ]
    result = load_wide_uploads(
        uploads(spark, make_upload_rows(csv_texts)), schema, str(tmp_path)
    )
    assert [
        [row[name] for name in schema.names] for row in collect_rows(result.accepted)
    ] == [[1, 2, None, None, "sit"]]
    rejected = collect_rows(result.quarantine.orderBy("upload_id", "line_no"))
    assert [
        [row[name] for name in ("status", *schema.features)] for row in rejected
    ] == [
        ["bad_feature", 1, None],
        ["bad_shape", None, None],
        ["bad_feature", 3, None],
    ]


def test_csv_schema_inference(spark, data_dir):
    tables = ("accel_uploads", "wide_uploads")
    expected = [
        {"source_table": table, **row}
        for table in tables
        for row in expected_types(read_table_rows(data_dir, table))
    ]
    assert_rows_equal(ingest.csv_schema_inference(spark, data_dir), expected)


def test_type_inference_for_edge_case_files(spark):
    files = make_upload_rows(EDGE_CASE_FILES)
    expected = list(expected_types(files))
    assert {row["inferred_type"] for row in expected} == {
        "int",
        "bigint",
        "double",
        "timestamp",
        "string",
    }
    assert_rows_equal(infer_column_types(uploads(spark, files)), expected)


def test_accel_upload_upsert(spark, data_dir):
    expected = expected_merge(
        read_table_rows(data_dir, "accel_windows"),
        read_table_rows(data_dir, "accel_uploads"),
    )
    assert_rows_equal(ingest.accel_upload_upsert(spark, data_dir), expected)


def test_incremental_merge_is_idempotent_and_compaction_preserves_values(
    spark, rough_dir, tmp_path
):
    files = make_upload_rows(EDGE_CASE_FILES)
    history = HistoryTable(spark, str(tmp_path))
    expected = expected_merge(read_table_rows(rough_dir, "accel_windows"), files)
    history.store(read_table(spark, rough_dir, "accel_windows"))
    for step, batch in enumerate([files[:8], files[8:], files, files[:8]]):
        assert not history.merge(uploads(spark, batch)).quarantine.isEmpty()
        if step > 0:
            assert_rows_equal(history.read(), expected)
    history.compact()
    assert_rows_equal(history.read(), [row | {"outcome": "kept"} for row in expected])


def test_stale_upload_does_not_overwrite_newer_data_after_compaction(
    spark, tiny_dir, tmp_path
):
    header = ",".join(["window_id", *NARROW_FEATURES])
    old_upload, new_upload, latest_upload = make_upload_rows(
        [f"{header}\n-1{f',{value}' * 12}" for value in (1, 2, 3)]
    )
    history = HistoryTable(spark, str(tmp_path))
    history.store(read_table(spark, tiny_dir, "accel_windows"))
    for file, value in (
        (old_upload, 1),
        (new_upload, 2),
        (old_upload, 2),
        (latest_upload, 3),
    ):
        history.merge(uploads(spark, [file]))
        assert history.read().where("window_id = -1").select("ax1").collect() == [
            (value,)
        ]
        history.compact()


def test_failed_write_leaves_table_unchanged(spark, tiny_dir, tmp_path):
    def inject_failure(df):
        return df.unionByName(
            df.where(f"if({df.columns[0]} IS NULL, true, raise_error('power cut'))")
        )

    windows = read_table(spark, tiny_dir, "accel_windows")
    history = HistoryTable(spark, str(tmp_path))
    history.store(windows)
    for write, df in (
        (history.store, windows),
        (history.merge, read_table(spark, tiny_dir, "accel_uploads")),
    ):
        with pytest.raises((Py4JError, PySparkException), match="power cut"):
            write(inject_failure(df))
        assert_rows_equal(
            history.read().drop("outcome"), read_table_rows(tiny_dir, "accel_windows")
        )


def test_select_features_by_header(spark, data_dir):
    files = [
        file for file in read_table_rows(data_dir, "wide_uploads") if file["csv_text"]
    ]
    header, _ = brute_force.parse_csv_file(
        max(files, key=lambda file: (file["uploaded_at"], file["upload_id"]))[
            "csv_text"
        ]
    )
    columns_by_name = dict(
        zip((name.lower() for name in read_field_names(data_dir)), WIDE_FEATURES)
    )
    selected_columns = [
        columns_by_name[name.lower()]
        for name in header
        if name.lower() in columns_by_name
    ]
    expected = [
        {
            "row_id": row["row_id"],
            "features": [row[column] for column in selected_columns],
            "activity": row["activity"],
        }
        for row in read_table_rows(data_dir, "wide_test")
    ]
    assert_rows_equal(preparation.select_features_by_header(spark, data_dir), expected)


def test_feature_names_come_from_latest_non_empty_upload(spark):
    header = get_latest_header(
        uploads(
            spark,
            make_upload_rows(["a,b", BOM + '"C,1",x,a,"c,1"\r\n1,2,3,4', "", None]),
        )
    )
    assert header == ["C,1", "x", "a", "c,1"]
    assert match_feature_indices(header, ["a", "b", "c,1"]) == [2, 0]
    assert get_latest_header(uploads(spark, make_upload_rows(["", None]))) == []
    assert get_latest_header(
        uploads(spark, make_upload_rows(["a", "b", *[""] * 30]))
    ) == ["b"]
