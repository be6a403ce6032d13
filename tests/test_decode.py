"""Tests for JSON message decoding. The malformed payloads are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime

import pytest

from motionsift.operators.decode import decode_json, decode_narrow, decode_wide
from motionsift.plans import streams
from motionsift.schema import MESSAGE_SCHEMA, WideSchema
from motionsift.sources.topics import read_parquet_stream
from motionsift.streaming.monitors import FieldAudit
from motionsift.streaming.routing import Quarantine
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_field_names,
    create_df,
    generate_mutations,
    collect_rows,
    read_table_rows,
)

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
SCHEMA = WideSchema(
    (
        "a",
        "band()-1,8.1",
        "tilt(a),b)",
        "it's `x`",
        "subject",
        "Activity",
        "ActivityName",
    )
)
# JSON object members that exceed the limits of Spark's JSON parser.
OVERSIZED = [
    '"deep": ' + "[" * 1001 + "]" * 1001,
    '"deeper": ' + '{"a": [1, "]}", ' * 1700 + "NaN" + ", 2]}" * 1700,
    '"long": ' + "7" * 1100,
    '"' + "k" * 60_000 + '\\n" : 4',
]
PAYLOADS = [
    b'{"a": 0.1, "band()-1,8.1": -2, "tilt(a),b)": 1e-3, "it\'s `x`": 7, "subject": 3, "Activity": 4.0}',
    b' {"ActivityName": " sit \\u00e9\\"",\n\t"a": 123456789012345678901234567890}\r\n',
    b'{"a": "0.5", "subject": 0.30000000000000004, "Activity": 1E2, "ActivityName": 4}',
    b'{"a": NaN, "subject": -1e999, "Activity": 1e999, "tilt(a),b)": "NaN", "ActivityName": [1, {"k": true}]}',
    b'{"a": 1, "a": 2, "subject": 1, "subject": "x", "Activity": "x", "Activity": 5}',
    b'{"a": 1, "a": null, "A": 2, "ActivityName": null}',
    b'{"a": {"a": 1, "a": 2}, "subject": [3], "Activity": true, "band()-1,8.1": 6}',
    b'{"note: ": "say \\"a\\": 1", "": 2, "nested": {"subject": 9}, "\\u0061": 8}',
    b'{"a": 1, "subject": 2',
    b'{"a": 1} trailing',
    b'{"a": 1}{"a": 2}',
    b'{"a": 1},{"a": 2}',
    b'{"a": 1},null]} junk',
    b'{"a": 1},null],"rest":[0',
    b'0],"items":[{"a": 1}',
    *(
        b'{"a": 1, "note": %s}' % token
        for token in (b"+INF", b"-INF", b"Infinity", b"-Infinity", b'"+INF Infinity"')
    ),
    *(
        f'{{"a": 1, {member}, "subject": "x", "ActivityName": [[2]]}}'.encode()
        for member in OVERSIZED
    ),
    *(f'{{"a": 1, {member}}} junk }}'.encode() for member in OVERSIZED),
    f'{{{", ".join(OVERSIZED)}, "a": 0.{"3" * 1100}, "subject": -{"9" * 1100}}}'.encode(),
    b'{"a": 1, "long": 0' + b"7" * 1100 + b"}",
    b'{"a": 1, "deep": ' + b"[" * 1200 + b"1 2" + b"]" * 1200 + b"}",
    b'{"a": 1, "deep": ' + b"[" * 1200 + b"}" + b"]" * 1199 + b"}",
    b'{"a": 1,}',
    b"{'a': 1}",
    b'{"a": 01}',
    b'{"a": 1, "note": "\xff"}',
    b'[{"a": 1}]',
    b"{}",
    b"null",
    b"12",
    b"keep-alive",
    b"",
    None,
]


def make_messages_df(spark, payloads):
    return create_df(
        spark,
        MESSAGE_SCHEMA,
        [(i, 1, NOON, payload) for i, payload in enumerate(payloads)],
    )


def expected_wide(message_id, payload, field_names):
    record = brute_force.json_object(payload) or {}
    *features, subject, activity = (
        brute_force.parse_json_number(record.get(name)) for name in field_names[:-1]
    )
    return {
        "message_id": message_id,
        "features": features,
        "subject": subject,
        "activity": activity,
        "activity_name": brute_force.to_json_text(record.get(field_names[-1])),
    }


def expected_audit(payloads, field_names):
    records = [
        record
        for record in map(brute_force.json_object, payloads)
        if record is not None
    ]
    key_counts = Counter(key for record in records for key in record)
    return [
        {
            "field_name": name,
            "field_no": field_names.index(name) + 1 if name in field_names else None,
            "n_present": key_counts[name],
            "n_absent": len(records) - key_counts[name],
            "n_null": sum(record.get(name, 0) is None for record in records),
            "n_numeric": sum(
                brute_force.parse_json_number(record.get(name)) is not None
                for record in records
            ),
        }
        for name in {*field_names, *key_counts}
    ]


def decode_field_values(spark, values, field_type, neighbour):
    payloads = [
        f'{{"other": {neighbour}, "field": {value}}}'.encode() for value in values
    ]
    decoded_df = decode_json(
        make_messages_df(spark, payloads), {"other": "double", "field": field_type}
    )
    return dict(
        zip(
            values,
            (row["field"] for row in collect_rows(decoded_df.orderBy("message_id"))),
        )
    )


def test_edge_case_payloads_decode_field_by_field(spark):
    decoded_df = decode_wide(make_messages_df(spark, PAYLOADS), SCHEMA).drop(
        "subject_id", "arrived_at", "payload"
    )
    assert_rows_equal(
        decoded_df,
        [expected_wide(*message, SCHEMA.names) for message in enumerate(PAYLOADS)],
    )


def test_corrupted_payload_decoding_matches_python_reference(spark, tmp_path):
    original = '{"a": 0.25, "x": {"y": [1, "z"]}, "subject": -3, "a": 1e2, "ActivityName": "sit", "Activity": "4"}'
    payloads = [
        text.encode()
        for text in generate_mutations(
            original, [*'{}[]",:\\ \n-.0e', "NaN", "null", '"a": '], 5000
        )
    ]
    messages_df = make_messages_df(spark, payloads)
    decoded_df = decode_wide(messages_df, SCHEMA).drop(
        "subject_id", "arrived_at", "payload"
    )
    assert_rows_equal(
        decoded_df,
        [expected_wide(*message, SCHEMA.names) for message in enumerate(payloads)],
    )

    audit = FieldAudit(spark, str(tmp_path), SCHEMA.names)
    audit.write(audit.prepare(messages_df), 0)
    assert_rows_equal(audit.read(), expected_audit(payloads, SCHEMA.names))


def test_syntax_is_validated_at_any_nesting_depth(spark):
    brackets = [("[" * depth, "]" * depth) for depth in (497, 498, 499, 997, 998, 999)]
    values = generate_mutations(
        '{"x": [1, {"y": "z]"}], "w": []}', [*'{}[]",:\\ 0'], 300
    )
    payloads = [
        f'{{"a": 1, {OVERSIZED[0]}, "extra": {value.join(brackets[i % 6])}}}'.encode()
        for i, value in enumerate(values)
    ]
    decoded_df = decode_wide(make_messages_df(spark, payloads), SCHEMA).drop(
        "subject_id", "arrived_at", "payload"
    )
    assert_rows_equal(
        decoded_df,
        [expected_wide(*message, SCHEMA.names) for message in enumerate(payloads)],
    )


def test_narrow_decoding_ignores_oversized_unknown_fields(spark, tmp_path):
    valid_json = json.dumps({f"acceleration_x{n}": n for n in range(1, 13)})
    payloads = [f"{valid_json[:-1]}, {member}}}".encode() for member in OVERSIZED] + [
        f"{valid_json},null]}} junk".encode()
    ]
    messages_df = make_messages_df(spark, payloads)
    features = [row.features for row in decode_narrow(messages_df).collect()]
    assert features == [list(range(1, 13))] * len(OVERSIZED) + [[None] * 12]
    reasons = [
        row.reason
        for row in Quarantine(spark, str(tmp_path)).prepare(messages_df).collect()
    ]
    assert reasons == [None] * len(OVERSIZED) + ["malformed"]


def test_preserves_special_characters_in_column_names(spark):
    decoded_df = decode_json(
        make_messages_df(spark, PAYLOADS[:1]), SCHEMA.payload_types()
    )
    assert decoded_df.dtypes[len(MESSAGE_SCHEMA) :] == list(
        SCHEMA.payload_types().items()
    )
    assert list(collect_rows(decoded_df)[0].values())[len(MESSAGE_SCHEMA) :] == [
        0.1,
        -2,
        0.001,
        7,
        3,
        4,
        None,
    ]


@pytest.mark.parametrize("neighbour", ["1.5", '"mistyped"'])
def test_int_fields_accept_only_32_bit_integers(spark, neighbour):
    expected = {"1": 1, "-1": -1, "2147483647": 2**31 - 1, '"x", "field": 3': 3}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1e0", '"1"', "true", "null", "NaN", '3, "field": "x"']
    )
    assert decode_field_values(spark, list(expected), "int", neighbour) == expected


@pytest.mark.parametrize("neighbour", ["1.5", '"mistyped"'])
def test_timestamp_fields_accept_iso_strings_or_epoch_seconds(spark, neighbour):
    noon_strings = [
        "2025-03-09T12:00:00Z",
        "2025-03-09 12:00:00",
        "2025-03-09T12:00",
        "2025-03-09T12:00Z",
    ]
    noon_strings += [
        "2025-03-09T17:30:00+05:30",
        "2025-03-09 08:00:00.000-0400",
        "2025-03-09T14:00:00+02",
    ]
    invalid_strings = [
        "2025-03-09",
        "2025",
        "1741521600",
        r"\u0031741521600",
        "unset",
        "now",
        "2025-02-30 12:00:00",
    ]
    invalid_strings += ["2025-03-09 12:00:00 CET"]
    expected = {f'"{text}"': NOON for text in noon_strings} | {
        f'"{text}"': None for text in invalid_strings
    }
    expected |= {"1741521600": NOON, "0": datetime(1970, 1, 1, tzinfo=UTC)}
    expected |= {'"2025-03-09T12:00:00.123456789Z"': NOON.replace(microsecond=123456)}
    expected |= dict.fromkeys(
        ["1741521600.0", "9223372036854775807", "null", "{}", "NaN"]
    )
    expected |= dict.fromkeys(
        [
            '1741521600, "field": {"a": 1, "a": 2}',
            '1741521600, "field": "1741521600"',
            "1e9",
        ]
    )
    assert (
        decode_field_values(spark, list(expected), "timestamp", neighbour) == expected
    )


def test_rejects_unsupported_field_type(spark):
    with pytest.raises(ValueError, match="cannot be read as date"):
        decode_json(make_messages_df(spark, []), {"day": "date"})


def test_wide_stream_ingest(spark, data_dir, capsys):
    field_names = read_field_names(data_dir)
    expected = [
        expected_wide(row["message_id"], row["payload"], field_names)
        for row in read_table_rows(data_dir, "wide_messages")
    ]
    assert_rows_equal(streams.wide_stream_ingest(spark, data_dir), expected)
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in field_names)


def test_wide_stream_field_audit(spark, data_dir):
    payloads = [row["payload"] for row in read_table_rows(data_dir, "wide_messages")]
    assert_rows_equal(
        streams.wide_stream_field_audit(spark, data_dir),
        expected_audit(payloads, read_field_names(data_dir)),
    )


def test_field_audit_handles_edge_case_payloads_across_batches(spark, tmp_path):
    make_messages_df(spark, PAYLOADS).repartition(3).write.parquet(f"{tmp_path}/topic")
    audit = FieldAudit(spark, f"{tmp_path}/audit", SCHEMA.names)
    result_df = audit.catch_up(
        read_parquet_stream(spark, f"{tmp_path}/topic", batch_size=1)
    )
    assert_rows_equal(result_df, expected_audit(PAYLOADS, SCHEMA.names))
