"""Streaming results that depend on a time window around each message: smoothing, bouts and pairing.

Late messages change results that were already emitted, and a single shared account can produce more
data than a task can hold as state. Each subject's timeline is therefore split into one-minute buckets
called *cells*. Events are stored in a table partitioned by day, and each batch recomputes only the
affected cells using ordinary window functions. Results are independent of batch boundaries and
arrival order.

Any number of duplicates can share a timestamp, so events are pre-aggregated by timestamp before a
window function runs over a cell.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import floor_div, is_in, value_if, sums
from motionsift.operators.forests import Forest
from motionsift.schema import MOVING_LABELS, WideSchema
from motionsift.sources import storage
from motionsift.sources.batches import BatchStore
from motionsift.streaming.scoring import (
    is_timely,
    score_narrow_messages,
    score_wide_messages,
)
from motionsift.streaming.sinks import UpsertTable

SECOND = 1_000_000
CELL = 60 * SECOND
DAY = 86_400 * SECOND
_CELL_KEY = ["subject_id", "cell"]
_IDS_PER_STEP = 100_000


class Timeline(UpsertTable):
    """Results upserted by cell. ``prepare`` returns events with a ``subject_id`` and an ``instant`` in microseconds.

    An event's result may depend on the events from ``look_back`` before it to ``look_ahead`` after it.
    """

    look_back = 0
    look_ahead = 0

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, _CELL_KEY)
        self._events = BatchStore(spark, f"{folder}/events", partition_by="day")

    @abstractmethod
    def compute(self, events: DataFrame) -> DataFrame:
        """Compute results for entire cells. Events replicated from a neighbouring cell have ``is_own`` false."""

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.holds(batch_no):
            return
        with storage.cached(batch_df) as new_events:
            events_with_day = new_events.withColumn("day", floor_div("instant", DAY))
            self._events.schema = events_with_day.schema
            if not self._events.holds(batch_no):
                self._events.write(events_with_day, batch_no)
            events = self._in_cells(new_events)
            if batch_no > 0:
                events = events.unionByName(self._earlier_events(new_events, batch_no))
            super().write(self.compute(events), batch_no)

    def _in_cells(self, events: DataFrame) -> DataFrame:
        """Assign each event to its own cell and replicate it to any other cell whose results it can affect."""
        instant = F.col("instant")
        affected_cells = F.sequence(
            floor_div(instant - self.look_ahead, CELL),
            floor_div(instant + self.look_back, CELL),
        )
        cell_events = events.withColumn("cell", F.explode(affected_cells))
        return cell_events.withColumn(
            "is_own", F.col("cell") == floor_div(instant, CELL)
        )

    def _earlier_events(self, new_events: DataFrame, batch_no: int) -> DataFrame:
        """Read earlier batches' events for the cells this batch affects, scanning only the relevant time range."""
        affected_cells = self._in_cells(new_events).select(*_CELL_KEY).distinct()
        start = F.col("cell") * CELL - self.look_back
        end = (F.col("cell") + 1) * CELL + self.look_ahead
        day_ranges = (
            affected_cells.withColumn(
                "day", F.explode(F.sequence(floor_div(start, DAY), floor_div(end, DAY)))
            )
            .groupBy("day")
            .agg(F.min(start).alias("start"), F.max(end).alias("end"))
            .collect()
        )
        min_instant = min((row.start for row in day_ranges), default=0)
        max_instant = max((row.end for row in day_ranges), default=0)
        stored_events = self._events.read(
            end=batch_no, only=[row.day for row in day_ranges]
        ).drop("day")
        return self._in_cells(
            stored_events.where(F.col("instant").between(min_instant, max_instant))
        ).join(affected_cells, _CELL_KEY, "left_semi")

    def _with_sums_nearby(
        self, target_events: DataFrame, events: DataFrame, metrics: Mapping[str, Column]
    ) -> DataFrame:
        """Add each metric's rolling sum over the look-back and look-ahead range to ``target_events``.

        Subtracting two cumulative sums takes a single pass, whereas a sliding frame would
        re-aggregate the whole range for every row.
        """
        join_keys = [*_CELL_KEY, "instant"]
        cell_window = Window.partitionBy(*_CELL_KEY).orderBy("instant")
        upper_window = cell_window.rangeBetween(
            Window.unboundedPreceding, self.look_ahead
        )
        lower_window = cell_window.rangeBetween(
            Window.unboundedPreceding, -self.look_back - 1
        )
        rolling_sums = {
            name: F.sum(name).over(upper_window)
            - F.zeroifnull(F.sum(name).over(lower_window))
            for name in metrics
        }
        instant_totals = (
            events.withColumns(dict(metrics)).groupBy(*join_keys).agg(*sums(metrics))
        )
        return target_events.join(instant_totals.withColumns(rolling_sums), join_keys)


class _PredictionTimeline(Timeline):
    """A timeline of forest votes for on-time narrow messages, using the device timestamp as event time."""

    def __init__(self, spark: SparkSession, folder: str, forest: Forest) -> None:
        super().__init__(spark, folder)
        self.forest = forest

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Unlike probabilities, votes sum without rounding error, so a mean of exactly 0.5 stays 0.5.
        return score_narrow_messages(messages, self.forest, is_timely()).select(
            "message_id",
            "subject_id",
            F.unix_micros("tstamp").alias("instant"),
            "prediction",
            F.get("raw_score", 1).alias("votes"),
            F.lit(self.forest.n_trees).alias("n_trees"),
        )


class SmoothedPredictions(_PredictionTimeline):
    """Each message's probability averaged over the subject's messages in a trailing ten-second window."""

    look_back = 10 * SECOND

    def compute(self, events: DataFrame) -> DataFrame:
        metrics = {
            "n_context": F.lit(1),
            "context_votes": F.col("votes"),
            "context_trees": F.col("n_trees"),
        }
        return self._with_sums_nearby(
            events.where("is_own"), events, metrics
        ).selectExpr(
            "message_id",
            *_CELL_KEY,
            "timestamp_micros(instant) AS tstamp",
            "prediction",
            "n_context",
            "context_votes / context_trees AS smoothed_probability",
            "int(smoothed_probability > 0.5) AS smoothed_prediction",
        )

    def read(self) -> DataFrame:
        return super().read().drop("cell")


class ActivityBouts(_PredictionTimeline):
    """Each subject's messages sessionized into bouts: runs of one prediction with gaps of at most 30 seconds.

    Bout segments are merged hierarchically: within a timestamp, within a cell and, at read time,
    across cells. Only the first and last segments at one level can be merged at the next.
    """

    max_gap = 30 * SECOND

    def compute(self, events: DataFrame) -> DataFrame:
        segments = events.withColumn(
            "id_range", floor_div("message_id", _IDS_PER_STEP)
        ).selectExpr(
            *_CELL_KEY,
            "instant",
            "id_range",
            "prediction",
            "message_id AS first_message_id",
            "instant AS started",
            "instant AS ended",
            "1L AS n_messages",
            "votes",
            "n_trees",
            "true AS is_first",
            "true AS is_last",
        )
        return self._join_pieces(
            self._join_pieces(segments, *_CELL_KEY, "instant", "id_range"), *_CELL_KEY
        )

    def read(self) -> DataFrame:
        return self._join_pieces(super().read(), "subject_id").selectExpr(
            "first_message_id",
            "subject_id",
            "prediction",
            "timestamp_micros(started) AS started_at",
            "timestamp_micros(ended) AS ended_at",
            "n_messages",
            "votes / n_trees AS mean_probability",
        )

    def _join_pieces(self, segments: DataFrame, *partition_cols: str) -> DataFrame:
        """Merge consecutive segments of the same bout within each partition, and flag the first and last.

        A segment that is neither first nor last is already a complete bout and passes through in its own group.
        """
        partition_window = Window.partitionBy(*partition_cols, "whole_bout")
        ordered_window = partition_window.orderBy("started", "first_message_id")
        cumulative_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        continues_run = (
            F.col("is_first")
            & (F.col("prediction") == F.lag("prediction").over(ordered_window))
            & (F.col("started") - F.lag("ended").over(ordered_window) <= self.max_gap)
        )
        starts_run = F.col("starts_run")
        run_no = F.col("run_no")
        is_open = F.isnull("whole_bout")
        return (
            segments.withColumn(
                "whole_bout",
                F.when(
                    ~F.col("is_first") & ~F.col("is_last"), F.col("first_message_id")
                ),
            )
            .withColumn("starts_run", ~F.coalesce(continues_run, F.lit(False)))
            .withColumn("run_no", F.sum(starts_run.cast("int")).over(cumulative_window))
            .groupBy(*partition_cols, "whole_bout", "run_no", "prediction")
            .agg(
                value_if(starts_run, "first_message_id").alias("first_message_id"),
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                *sums(["n_messages", "votes", "n_trees"]),
            )
            .withColumn("is_first", is_open & (run_no == 1))
            .withColumn(
                "is_last", is_open & (run_no == F.max(run_no).over(partition_window))
            )
            .drop("whole_bout", "run_no")
        )


class ClassifierAgreement(Timeline):
    """Agreement between each wide prediction and the subject's narrow predictions within five seconds of it.

    Takes the narrow stream and the wide stream. Matches are counted over their union, so no pairs
    are materialized and either stream can lag arbitrarily far behind the other.
    """

    look_back = look_ahead = 5 * SECOND

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        narrow_forest: Forest,
        wide_forest: Forest,
        schema: WideSchema,
    ) -> None:
        super().__init__(spark, folder)
        self.narrow_forest = narrow_forest
        self.wide_forest = wide_forest
        self.wide_schema = schema

    def prepare(self, narrow_stream: DataFrame, wide_stream: DataFrame) -> DataFrame:
        def to_events(scored_df: DataFrame, is_wide: bool) -> DataFrame:
            return (
                scored_df.where("subject_id IS NOT NULL")
                .select(
                    "message_id",
                    "subject_id",
                    F.unix_micros("arrived_at").alias("instant"),
                    "prediction",
                )
                .withColumn("is_wide", F.lit(is_wide))
            )

        narrow_events = to_events(
            score_narrow_messages(narrow_stream, self.narrow_forest), False
        )
        return narrow_events.unionByName(
            to_events(
                score_wide_messages(wide_stream, self.wide_schema, self.wide_forest),
                True,
            )
        )

    def compute(self, events: DataFrame) -> DataFrame:
        is_narrow = ~F.col("is_wide")
        is_moving = F.col("prediction") == 1
        n_partners = F.col("n_partners")
        metrics = {
            "n_partners": is_narrow.cast("int"),
            "n_moving": (is_narrow & is_moving).cast("int"),
        }
        agrees = is_in("prediction", MOVING_LABELS) == (
            2 * F.col("n_moving") > n_partners
        )
        return self._with_sums_nearby(
            events.where("is_own AND is_wide"), events, metrics
        ).select(
            "message_id",
            *_CELL_KEY,
            F.col("prediction").alias("wide_prediction"),
            n_partners,
            "n_moving",
            F.when(n_partners > 0, agrees).alias("agree"),
        )

    def read(self) -> DataFrame:
        return super().read().drop("cell")
