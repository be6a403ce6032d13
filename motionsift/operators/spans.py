"""Label the sample windows of recordings from annotated spans.

Joining on the recording ID alone would pair every window of a long recording with every one of its
spans. Instead, spans are split into aligned buckets of 1, 256, 65,536, ... windows, and each bucket
keeps only its latest annotation. Windows are then labelled with one equi-join per bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import ceil_div, floor_div, is_in
from motionsift.schema import WIDE_LABELS

FAN_OUT = 256


def _compute_covered_windows(spans: DataFrame, size: int, step: int) -> DataFrame:
    """Map valid spans to window index ranges ``[low, high)``, keeping the latest annotation per range as ``claim``."""
    # Equivalent to (last_sample - size + 1) // step, split in two to avoid overflow at extreme endpoints.
    last_window = floor_div("last_sample", step) + floor_div(
        F.pmod("last_sample", step) - size + 1, step
    )
    return (
        spans.where(is_in("activity", WIDE_LABELS))
        .groupBy(
            "recording_id",
            ceil_div("first_sample", step).alias("low"),
            (last_window + 1).alias("high"),
        )
        .agg(F.max(F.struct("annotated_at", "span_id", "activity")).alias("claim"))
        .where("low < high")
    )


def _resolve_span_overlaps(ranges: DataFrame, bucket_size: int, step: int) -> DataFrame:
    """Return the latest annotation for each bucket of ``bucket_size`` windows, keyed by its first sample.

    A long span emits only the buckets near its two ends; the next bucket size up covers its middle.
    """
    first = ceil_div("low", bucket_size)
    last = floor_div("high", bucket_size) - 1
    edge_buckets = F.concat(
        F.sequence(first, first + (FAN_OUT - 1)), F.sequence(last - (FAN_OUT - 1), last)
    )
    buckets = F.when(last - first < 2 * FAN_OUT, F.sequence(first, last)).otherwise(
        edge_buckets
    )
    return (
        ranges.where(first <= last)
        .withColumn("cell", F.explode(buckets))
        .groupBy(
            "recording_id", (F.col("cell") * (bucket_size * step)).alias("cell_start")
        )
        .agg(F.max("claim").alias("cell_claim"))
    )


def with_span_activity(
    windows: DataFrame, spans: DataFrame, size: int, step: int
) -> DataFrame:
    """Add the ``activity`` of the most recently annotated span that fully contains each window, or null if none does.

    A window has ``size`` samples starting at ``first_sample``, which is a multiple of ``step``.
    """
    ranges = _compute_covered_windows(spans, size, step)
    max_range_length = ranges.selectExpr("coalesce(max(high - low), 0)").first()[0]
    bucket_sizes = [1]
    while max_range_length > 2 * FAN_OUT * bucket_sizes[-1]:
        bucket_sizes.append(FAN_OUT * bucket_sizes[-1])

    labelled = windows.withColumn("claim", F.lit(None))
    start = F.col("first_sample")
    for bucket_size in bucket_sizes:
        # Using the column directly lets the first join reuse the windows' existing partitioning.
        bucket_start = (
            start
            if bucket_size == 1
            else F.try_subtract(start, F.pmod(start, bucket_size * step))
        )
        labelled = (
            labelled.withColumn("cell_start", bucket_start)
            .join(
                _resolve_span_overlaps(ranges, bucket_size, step),
                ["recording_id", "cell_start"],
                "left",
            )
            .selectExpr(*windows.columns, "greatest(claim, cell_claim) AS claim")
        )
    return labelled.selectExpr(*windows.columns, "claim.activity AS activity")
