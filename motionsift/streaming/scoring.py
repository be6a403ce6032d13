"""Model scoring for message streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motionsift.operators.decode import decode_narrow, decode_wide
from motionsift.operators.features import (
    OnInvalid,
    RowCount,
    filter_scorable,
    skip_count_aggregates,
)
from motionsift.operators.forests import Forest
from motionsift.schema import WideSchema
from motionsift.streaming.sinks import PRINTED_ROWS, AppendTable

# Maximum tolerated clock skew between the device (event time) and the broker (arrival time).
CLOCK_TOLERANCE_SECONDS = 600


def delay_seconds() -> Column:
    """Return the seconds from a message's event time to its arrival, or null if the event time is missing."""
    return (F.unix_micros("arrived_at") - F.unix_micros("tstamp")) / 1e6


def has_subject_and_plausible_time() -> Column:
    """Check that a message has a subject and an event time not too far in the future. Late messages pass."""
    return F.isnotnull("subject_id") & (delay_seconds() >= -CLOCK_TOLERANCE_SECONDS)


def is_timely() -> Column:
    return has_subject_and_plausible_time() & (
        delay_seconds() <= CLOCK_TOLERANCE_SECONDS
    )


def score_narrow_messages(
    messages_df: DataFrame, forest: Forest, condition: Column | str = "true"
) -> DataFrame:
    """Decode narrow messages and apply the forest to the scorable ones that match ``condition``."""
    return forest.score(
        filter_scorable(decode_narrow(messages_df))
        .where(condition)
        .drop("payload", "is_object")
    )


def score_wide_messages(
    messages_df: DataFrame, schema: WideSchema, forest: Forest
) -> DataFrame:
    """Decode wide messages and apply the forest to the scorable ones."""
    return forest.score(
        filter_scorable(decode_wide(messages_df, schema)).drop("payload")
    )


class PredictionTable(AppendTable):
    """Applies ``score`` to a stream of readings and stores the results.

    Unscorable readings are skipped, logged and counted in ``n_skipped``. With ``on_invalid="error"``,
    the first one fails the query instead, and its batch is not committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        score: Callable[[DataFrame], DataFrame],
        on_invalid: OnInvalid = "skip",
        display_cols: Sequence[str] = (),
        max_display_rows: int | None = PRINTED_ROWS,
    ) -> None:
        super().__init__(spark, output_dir, display_cols, max_display_rows)
        self.score = score
        self.on_invalid = on_invalid
        self.n_skipped = 0

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.holds(batch_no):
            return
        # Counting with an Observation avoids a second pass. It is safe only in the stream's own session: in
        # Spark 4.1, MLlib models that are fitted in a session with an observation fail to serialize.
        observation = Observation()
        readings_df = filter_scorable(
            batch_df.observe(observation, *skip_count_aggregates()), self.on_invalid
        )
        super().write(self.score(readings_df).drop("raw_score"), batch_no)
        self.n_skipped += (
            RowCount(**observation.get).logged(f"batch {batch_no}").n_skipped
        )
