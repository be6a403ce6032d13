"""Count the corpus-wide frequency of every fingerprint in every document.

A corpus has about as many windows or shingles as words, so one Spark row per fingerprint would be several times
larger than the text. Fingerprints are instead shuffled in packed binary messages, at about ten bytes each:

1. Each task splits its documents into blocks, counts each block's fingerprints, and hash-partitions the distinct
   ones into buckets. A block sends each fingerprint once, regardless of its frequency.
2. Spark groups the messages by bucket. Each bucket sums its counts and emits totals only for repeated fingerprints.
3. Spark groups the totals by block, and the block's manifest maps them back to the documents.

Blocks and buckets are bounded in size and their number scales with the corpus, so every group fits in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from motionsift.llm.arrays import (
    RaggedArray,
    encode_delta_varints,
    encode_varints,
    decode_delta_varints,
    decode_varints,
)
from motionsift.llm.frames import get_shuffle_partitions
from motionsift.llm.texts import MAX_CHUNK_BYTES, split_batches

# A task needs about 100 bytes of memory per fingerprint in a group.
_SMALLEST_GROUP, _LARGEST_GROUP = 1 << 20, 1 << 24
_FINGERPRINTS_PER_MESSAGE = 16
_BYTES_PER_WORD = 6

# ``codes`` index a block's distinct fingerprints. A message holds either a manifest or the other three binary fields.
_SHUFFLE_MESSAGE_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("codes", "prints", "counts", "manifest")]
)

FingerprintFn = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, RaggedArray]]
SummarizeFn = Callable[[pa.Table, RaggedArray, np.ndarray | None], pa.Table]


def _build_message_batch(**columns) -> pa.RecordBatch:
    nulls = [None] * len(columns["block"])
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _SHUFFLE_MESSAGE_SCHEMA.names},
        _SHUFFLE_MESSAGE_SCHEMA,
    )


def _iter_blocks(
    chunks: Iterable[tuple[pa.RecordBatch, RaggedArray]], block_size: int
) -> Iterator[tuple[pa.Table, RaggedArray]]:
    metadata, fingerprints, buffered_size = [], [], 0
    for chunk_metadata, chunk_fingerprints in chunks:
        metadata.append(chunk_metadata)
        fingerprints.append(chunk_fingerprints)
        buffered_size += len(chunk_fingerprints) + len(chunk_fingerprints.values)
        if buffered_size >= block_size:
            yield pa.Table.from_batches(metadata), RaggedArray.stack(fingerprints)
            metadata, fingerprints, buffered_size = [], [], 0
    if metadata:
        yield pa.Table.from_batches(metadata), RaggedArray.stack(fingerprints)


def _serialize_manifest(metadata: pa.Table, codes: RaggedArray) -> bytes:
    """Serialize a block's document metadata and delta-encoded fingerprint codes as compressed Arrow IPC.

    Codes are assigned in order of first appearance, so nearly all deltas are 1 and compress very well.
    """
    table = metadata.append_column(
        "steps",
        codes.like(np.diff(codes.values, prepend=0).astype(np.int32)).to_lists(),
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _partition_fingerprints(
    block_id: int, metadata: pa.Table, fingerprints: RaggedArray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    codes, distinct = pd.factorize(fingerprints.values)
    manifest_bucket = hash((block_id,)) % n_buckets
    yield _build_message_batch(
        bucket=[manifest_bucket],
        block=[block_id],
        manifest=[_serialize_manifest(metadata, fingerprints.like(codes))],
    )

    bucket_ids = (distinct % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    codes_by_bucket = RaggedArray(order, np.append(starts, len(order)))
    yield _build_message_batch(
        bucket=bucket_ids[starts],
        block=np.full(len(codes_by_bucket), block_id),
        codes=encode_delta_varints(codes_by_bucket),
        prints=codes_by_bucket.like(distinct[order]).to_binary(),
        counts=encode_varints(codes_by_bucket.like(np.bincount(codes)[order])),
    )


def _count_bucket_fingerprints(messages: pa.Table, with_prints: bool) -> pa.Table:
    fingerprints = RaggedArray.of_bytes(messages["prints"], np.uint64)
    fingerprint_ids = pd.factorize(fingerprints.values)[0]
    totals = np.bincount(
        fingerprint_ids, decode_varints(messages["counts"]).values
    ).astype(np.int64)[fingerprint_ids]
    is_repeated = totals > 1
    codes = decode_delta_varints(messages["codes"]).where(is_repeated)
    count_messages = _build_message_batch(
        block=messages["block"].combine_chunks(),
        codes=encode_delta_varints(codes),
        counts=encode_varints(codes.like(totals[is_repeated])),
        manifest=messages["manifest"].combine_chunks(),
        **(
            {"prints": fingerprints.where(is_repeated).to_binary()}
            if with_prints
            else {}
        ),
    )
    return pa.table(
        count_messages.filter(
            (codes.sizes > 0) | messages["manifest"].is_valid().to_numpy()
        )
    )


def _assemble_document_counts(
    count_messages: pa.Table, with_prints: bool
) -> tuple[pa.Table, RaggedArray, np.ndarray | None]:
    manifest = pa.ipc.open_stream(
        count_messages["manifest"].drop_null()[0].as_py()
    ).read_all()
    deltas = RaggedArray.of_lists(manifest["steps"])
    codes = np.cumsum(deltas.values)
    repeated_codes = decode_delta_varints(count_messages["codes"]).values

    def expand_by_code(repeated_values: np.ndarray, default: int) -> np.ndarray:
        values = np.full(len(codes), default, repeated_values.dtype)
        values[repeated_codes] = repeated_values
        return values[codes]

    counts = deltas.like(
        expand_by_code(decode_varints(count_messages["counts"]).values, 1)
    )
    fingerprints = (
        expand_by_code(
            RaggedArray.of_bytes(count_messages["prints"], np.uint64).values, 0
        )
        if with_prints
        else None
    )
    return manifest.drop_columns("steps"), counts, fingerprints


def count_fingerprints(
    docs: DataFrame,
    fingerprint_fn: FingerprintFn,
    summarize_fn: SummarizeFn,
    schema: str,
    with_prints: bool = False,
    group_size: int | None = None,
) -> DataFrame:
    """Count fingerprints across the corpus and summarize each document using the counts of its fingerprints.

    ``fingerprint_fn`` maps a batch of ``docs`` to one row of metadata and one row of unsigned 64-bit fingerprints per
    document. ``summarize_fn`` receives a block's metadata, the corpus-wide count of each fingerprint and, if
    ``with_prints`` is set, the fingerprints themselves (0 where not repeated). It returns rows matching ``schema``.

    ``group_size`` is the approximate number of fingerprints a task holds in memory; it does not affect the result.
    It defaults to a million for up to 400 GB of text, then grows with the square root of the corpus size, which keeps
    shuffle messages efficiently packed up to 100 TB.
    """
    n_fingerprints = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    group_size = group_size or min(
        max(math.isqrt(_FINGERPRINTS_PER_MESSAGE * n_fingerprints), _SMALLEST_GROUP),
        _LARGEST_GROUP,
    )
    n_partitions = get_shuffle_partitions(docs)
    n_buckets = n_partitions * (1 + n_fingerprints // (group_size * n_partitions))

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        chunks = map(
            fingerprint_fn, split_batches(batches, min(group_size, MAX_CHUNK_BYTES))
        )
        for block_id, (metadata, fingerprints) in enumerate(
            _iter_blocks(chunks, group_size), first_block_id
        ):
            yield from _partition_fingerprints(
                block_id, metadata, fingerprints, n_buckets
            )

    # Sort so that a retried task produces the same blocks; counts from its first attempt may still reference them.
    message_schema = from_arrow_schema(_SHUFFLE_MESSAGE_SCHEMA)
    messages = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_messages, message_schema
    )
    # Partition by id to spread buckets evenly. Hashing so few keys would give some partitions twice the load.
    buckets = messages.repartitionById(n_partitions, "bucket").groupBy("bucket")
    count_messages = buckets.applyInArrow(
        lambda group: _count_bucket_fingerprints(group, with_prints), message_schema
    )
    return count_messages.groupBy("block").applyInArrow(
        lambda group: summarize_fn(*_assemble_document_counts(group, with_prints)),
        schema,
    )
