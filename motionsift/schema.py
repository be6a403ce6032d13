"""Column names, labels and schemas shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 100

NARROW_FEATURES = tuple(f"ax{n}" for n in range(1, 13))
WIDE_FEATURES = tuple(f"f{n:03d}" for n in range(1, 562))

# Narrow labels: still, moving. Wide labels: walk, climb, descend, sit, stand, lie.
NARROW_LABELS = (0, 1)
WIDE_LABELS = (1, 2, 3, 4, 5, 6)
MOVING_LABELS = (1, 2, 3)

ACC_CHANNELS = ("acc_x", "acc_y", "acc_z")
GYRO_CHANNELS = ("gyro_x", "gyro_y", "gyro_z")
CHANNELS = ACC_CHANNELS + GYRO_CHANNELS
SAMPLES_PER_SECOND = 50

NARROW_TABLE_SCHEMA = {
    "window_id": "bigint",
    "subject_id": "bigint",
    "recorded_at": "timestamp",
    **dict.fromkeys(NARROW_FEATURES, "double"),
    "activity": "int",
}

# JSON payload fields of a narrow message, as sent by the phones.
NARROW_PAYLOAD_SCHEMA = {
    **{f"acceleration_x{n}": "double" for n in range(1, 13)},
    "activity": "int",
    "timestamp": "timestamp",
}

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "subject_id": "bigint",
    "arrived_at": "timestamp",
    "payload": "binary",
}

SAMPLE_SCHEMA = {
    "recording_id": "bigint",
    "sample_no": "bigint",
    "subject_id": "bigint",
    "sampled_at": "timestamp",
    **dict.fromkeys(CHANNELS, "double"),
}


@dataclass(frozen=True)
class WideSchema:
    """Field names of a wide record, in order: features, subject, label and label text."""

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.names) < 4:
            raise ValueError(
                "a wide name list needs a feature, a subject, a label and a label text"
            )
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError("wide field names must differ even when case is ignored")

    @property
    def features(self) -> tuple[str, ...]:
        return self.names[:-3]

    @property
    def subject(self) -> str:
        return self.names[-3]

    @property
    def label(self) -> str:
        return self.names[-2]

    @property
    def label_text(self) -> str:
        return self.names[-1]

    def table_types(self) -> dict[str, str]:
        """Return the column types for CSV files and stored tables."""
        non_feature_types = {
            self.subject: "bigint",
            self.label: "int",
            self.label_text: "string",
        }
        return dict.fromkeys(self.features, "double") | non_feature_types

    def payload_types(self) -> dict[str, str]:
        """Return the field types for streaming payloads, where phones may encode a label as ``4`` or ``4.0``."""
        return dict.fromkeys(self.names, "double") | {self.label_text: "string"}
