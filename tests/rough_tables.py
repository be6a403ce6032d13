"""Copy the stored tables, injecting nulls, infinities, duplicates, corrupt counters and a hot subject_id key."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from motionsift.schema import NARROW_FEATURES
from motionsift.sources.tables import TABLE_SCHEMAS

CORRUPTION_RATES = {
    **dict.fromkeys(
        [
            "subject_id",
            "recorded_at",
            "sampled_at",
            "activity",
            "prediction",
            "probability",
        ],
        0.05,
    ),
    **dict.fromkeys(
        ["payload", "first_sample", "last_sample", "f001", "f300", "f561"], 0.05
    ),
    **dict.fromkeys(NARROW_FEATURES, 0.01),
    **dict.fromkeys(["acc_x", "gyro_z"], 0.001),
}
SPECIAL_CHAR_NAMES = ("sit\nting", 'say "walk", then\r\nstop', ",", '"', "lie\r")
TABLES_ALLOWING_DUPLICATES = ("score_log", "sensor_samples", "activity_spans")
EXTREME_COUNTERS = [
    *range(-(2**63), 150 - 2**63),
    *range(-70, 80),
    *range(2**63 - 150, 2**63),
]


def _corrupt_value(value, rng):
    if isinstance(value, float):
        return rng.choice([None, math.nan, math.inf, -math.inf, -0.0])
    if isinstance(value, list):
        return rng.choice(
            [
                None,
                [],
                [0.5],
                [None, 0.5],
                [math.nan, 0.5],
                [-0.25, 1.25],
                [0.5, math.inf],
            ]
        )
    return None


def write_corrupted_copy(source_dir: str, target_dir: Path) -> str:
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "sensor_samples":
            rows += [
                row | {"recording_id": -1, "sample_no": sample_no}
                for row, sample_no in zip(rows, EXTREME_COUNTERS)
            ]
        if name == "activity_spans":
            full_range_span = {
                "first_sample": EXTREME_COUNTERS[0],
                "last_sample": EXTREME_COUNTERS[-1],
                "activity": 1,
            }
            rows += [
                rows[0] | full_range_span | {"span_id": -span_no, "recording_id": -1}
                for span_no in (1, 2)
            ]
        for row in rows:
            # Seed from the row contents so that duplicate rows are corrupted identically.
            rng = random.Random(repr(row))
            if "subject_id" in row and rng.random() < 1 / 3:
                row["subject_id"] = 1
            if "activity_name" in row:
                row["activity_name"] = "".join(rng.sample(SPECIAL_CHAR_NAMES, 4))
            for column in row:
                if rng.random() < CORRUPTION_RATES.get(column, 0):
                    row[column] = _corrupt_value(row[column], rng)
        rng = random.Random(name)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
