"""Exact deduplication using three-stage salted aggregation, so no task has to process an entire duplicate group.

1. Each task deduplicates its own rows through Spark's partial aggregation.
2. The partial results are merged by digest and salt. A frequent digest with ``n`` rows gets about ``sqrt(n)`` salts,
   which balances the load between this stage and the next. Other digests get one salt.
3. The per-salt results for each digest are merged.

The digest is only used to distribute rows. Every stage groups by the full text, so hash collisions never merge
different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.llm.frames import rename_columns_by_position, select_id_and_text

MAX_SALTED_DIGESTS = 1_000_000
_SALTING_ROW_THRESHOLD = 16

DigestFn = Callable[[Column], Column]


def _compute_salt_counts(df: DataFrame) -> DataFrame:
    """Return the number of salts for each frequent digest.

    Each accounts for more than ``1 / MAX_SALTED_DIGESTS`` of the rows, so there are fewer than ``MAX_SALTED_DIGESTS``.
    """
    hot_key_threshold = max(_SALTING_ROW_THRESHOLD, df.count() / MAX_SALTED_DIGESTS)
    hot_digests = df.groupBy("digest").count().where(F.col("count") > hot_key_threshold)
    return hot_digests.select("digest", F.ceil(F.sqrt("count")).alias("n_salts"))


def _deduplicate_within_salts(
    docs: DataFrame, digest: DigestFn, extra_agg: Column
) -> DataFrame:
    """Return one row per text and salt, including the ``extra_agg`` aggregate. Unsalted digests have a null salt."""
    content = F.coalesce("text", F.lit(""))
    hashed_docs = docs.withColumns({"content": content, "digest": digest(content)})
    salted = hashed_docs.join(
        F.broadcast(_compute_salt_counts(hashed_docs)), "digest", "left"
    )
    return (
        salted.withColumn("salt", F.spark_partition_id() % F.col("n_salts"))
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("winner"), F.count("*").alias("n_rows"), extra_agg)
    )


def _aggregate_across_salts(candidates: DataFrame) -> DataFrame:
    """Add each text's ``keep_id`` and ``group_size`` across all salts, and a ``wins`` flag for the row to keep."""
    # An unsalted text has a single candidate and needs no comparison, so avoid shuffling its text again.
    is_salted = F.col("salt").isNotNull()
    text_key = F.when(is_salted, F.col("content"))
    candidates = candidates.withColumns(
        {"text_sha256": F.sha2("content", 256), "compared": text_key}
    )
    rank_window = Window.partitionBy("digest", "compared").orderBy(
        F.desc("winner"), "salt"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return candidates.withColumns(
        {
            "keep_id": F.when(is_salted, F.max("winner").over(group_window)).otherwise(
                F.col("winner")
            ),
            "group_size": F.when(
                is_salted, F.sum("n_rows").over(group_window)
            ).otherwise(F.col("n_rows")),
            "wins": ~is_salted | (F.row_number().over(rank_window) == 1),
        }
    )


def exact_duplicates(docs: DataFrame, digest: DigestFn = F.xxhash64) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as kept.

    Returns one row per input row, with ``doc_id``, ``keep_id`` (the retained id), ``group_size``, ``kept`` and
    ``text_sha256``. Texts are compared in full without normalization, and null text is treated as empty. Exactly one
    row per group is ``kept``, even if entire rows are duplicated. Null ids rank lowest. Empty input returns no rows.
    """
    members = F.sort_array(F.collect_list(F.struct("doc_id")), asc=False).alias(
        "members"
    )
    groups = _aggregate_across_salts(
        _deduplicate_within_salts(select_id_and_text(docs), digest, members)
    )
    exploded = groups.select("*", F.posexplode("members").alias("place", "member"))
    is_kept = F.col("wins") & (F.col("place") == 0)
    return exploded.select(
        "member.doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, digest: DigestFn = F.xxhash64) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, leaving all columns unchanged."""
    renamed = rename_columns_by_position(docs)
    # The text is already in the grouping key, so replace it with an empty placeholder that preserves nulls.
    payload = F.struct(
        *(
            F.substring(name, 1, 0).alias(name) if name == "text" else name
            for name in renamed.columns
        )
    )
    candidates = _deduplicate_within_salts(
        renamed, digest, F.max_by(payload, F.struct("doc_id")).alias("row")
    )
    # These candidates carry full rows, so unsalted ones bypass the final shuffle entirely.
    salted_deduped = (
        _aggregate_across_salts(candidates.where("salt IS NOT NULL"))
        .where("wins")
        .select(candidates.columns)
    )
    deduped = candidates.where("salt IS NULL").union(salted_deduped)
    restored = deduped.select("row.*", "content").withColumn(
        "text", F.concat("text", "content")
    )
    return restored.select(renamed.columns).toDF(*docs.columns)
