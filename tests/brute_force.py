"""Brute-force reference implementations of the library's logic in plain Python."""

import csv
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime

import numpy as np

from motionsift.schema import CHANNELS
from tests.support import is_finite

BOM = "\N{BYTE ORDER MARK}"


def json_object(payload):
    """Parse a JSON object, or return None if invalid. NaN is the only non-standard constant accepted."""
    try:
        value = json.loads(
            payload.decode(),
            parse_constant=lambda constant: {"NaN": math.nan}[constant],
        )
    except (AttributeError, KeyError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_json_number(value):
    return (
        float(value) if type(value) in (int, float) and abs(value) < 2**1024 else None
    )


def to_json_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def parse_csv_file(text):
    """Return the header and (line number, fields) for each non-empty line. Fields are None for malformed lines."""
    header, *lines = re.split("\r?\n", (text or "").removeprefix(BOM))
    columns = next(csv.reader([header])) or [""]

    def parse_line(line):
        fields = next(csv.reader([line + "\n"]))
        return (
            fields if len(fields) == len(columns) and "\n" not in fields[-1] else None
        )

    return columns, [
        (line_no, parse_line(line)) for line_no, line in enumerate(lines, 2) if line
    ]


def parse_csv_value(field, data_type):
    field = field.strip(" ")
    if data_type == "string":
        return field or None
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(field)
            if re.fullmatch("[+-]?[0-9]+", field) and -limit <= int(field) < limit
            else None
        )
    try:
        if data_type == "timestamp":
            matches_format = re.fullmatch(
                r"9999-99-99 99:99:99(\.9+)?", re.sub("[0-9]", "9", field)
            )
            return (
                datetime.fromisoformat(field).replace(tzinfo=UTC)
                if matches_format
                else None
            )
        return float(field) if math.isfinite(float(field)) else None
    except ValueError:
        return None


def parse_csv_records(text, column_types):
    header, lines = parse_csv_file(text)
    for line_no, fields in lines:
        by_name = dict(
            reversed(
                list(zip((name.strip(" ").lower() for name in header), fields or []))
            )
        )
        yield line_no, fields and {
            name: parse_csv_value(by_name.get(name.lower(), ""), data_type)
            for name, data_type in column_types.items()
        }


def forest(nodes, model_name):
    """Return a scoring function that sums the class probabilities of the leaf reached in each tree."""
    nodes_by_key = {
        (node["tree_no"], node["node_no"]): node
        for node in nodes
        if node["model_name"] == model_name
    }
    roots = [node for (_, node_no), node in nodes_by_key.items() if node_no == 0]

    def predict_tree(node, features):
        while node["left_no"] >= 0:
            branch = (
                "left_no"
                if features[node["feature_no"] - 1] <= node["split_value"]
                else "right_no"
            )
            node = nodes_by_key[node["tree_no"], node[branch]]
        return node["class_shares"]

    return lambda features: np.sum(
        [predict_tree(root, features) for root in roots], axis=0
    )


def roc_area(scores_and_labels):
    scores, labels = np.array(list(scores_and_labels), float).T
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None


def frames(samples):
    """Return each complete frame as a (channel, sample) array, keyed by recording ID and first sample."""
    recordings = defaultdict(dict)
    for row in samples:
        if all(is_finite(row[name]) for name in CHANNELS):
            recordings[row["recording_id"]][row["sample_no"]] = [
                row[name] for name in CHANNELS
            ]
    return {
        (recording_id, start): np.array(
            [values[start + offset] for offset in range(128)]
        ).T
        for recording_id, values in recordings.items()
        for start in values
        if start % 64 == 0 and all(start + offset in values for offset in range(128))
    }


def find_span_activity(spans, recording_id, start, size):
    covering_spans = [
        (span["annotated_at"], span["span_id"], span["activity"])
        for span in spans
        if span["recording_id"] == recording_id
        and span["activity"] in range(1, 7)
        and None not in (span["first_sample"], span["last_sample"])
        and span["first_sample"] <= start <= span["last_sample"] - size + 1
    ]
    return max(covering_spans)[2] if covering_spans else None
