"""Byte-level BPE encoding and decoding, with a corpus's frequent words compiled into a memory-mapped transducer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.llm.arrays import RaggedArray
from motionsift.llm.frames import (
    select_id_and_text,
    filter_most_frequent,
    store,
    preaggregate_by_key,
)
from motionsift.llm.pretokens import WordSplitter
from motionsift.llm.texts import split_batches
from motionsift.llm.transducer import Transducer
from motionsift.llm.vocabulary import MAX_SHORT_WORD_BYTES, Vocabulary
from motionsift.sources import storage

# Each distinct word is encoded once per chunk, so chunks are larger here than elsewhere.
_MAX_CHUNK_BYTES = 1 << 21


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))


@dataclass(frozen=True)
class BpeCodec:
    """A BPE vocabulary and the path to its lexicon, which Spark distributes to all executors, including new ones."""

    vocabulary: Vocabulary
    lexicon_path: str

    def _encoded(
        self, batches: Iterator[pa.RecordBatch], decoded: bool
    ) -> Iterator[pa.RecordBatch]:
        lexicon = Transducer.memory_map(
            SparkFiles.get(self.lexicon_path.rpartition("/")[2])
        )
        splitter = WordSplitter(self.vocabulary.special_ids)
        for chunk in split_batches(batches, _MAX_CHUNK_BYTES):
            words, offsets = splitter.split(RaggedArray.of_bytes(chunk["text"]))
            dict_encoded = words.to_binary().dictionary_encode()
            unique_words = RaggedArray.of_bytes(dict_encoded.dictionary)
            in_lexicon, hit_ids = lexicon.translate(unique_words)
            miss_indices = np.flatnonzero(~in_lexicon)
            miss_ids = self.vocabulary.merge(unique_words.take(miss_indices))
            ids_by_word = RaggedArray.interleave(
                [(np.flatnonzero(in_lexicon), hit_ids), (miss_indices, miss_ids)]
            )
            ids = ids_by_word.joined(
                RaggedArray(dict_encoded.indices.to_numpy(), offsets)
            )
            result = pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": ids.sizes,
                    "ids": ids.to_lists(),
                }
            )
            yield (
                result.append_column("decoded", self.vocabulary.decode(ids))
                if decoded
                else result
            )

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``ids`` for each row, matching the tokenizers library, without a shuffle.

        If ``decoded`` is true, the same pass adds a ``decoded`` column with the round-tripped text. Special tokens in
        the text map to their IDs, and none are added. Null text yields no tokens, invalid UTF-8 is treated as U+FFFD,
        and text is never truncated. Document IDs may be null or duplicated; empty input produces no rows.
        """
        schema = (
            "doc_id long, n_tokens long, ids array<int>" + ", decoded string" * decoded
        )
        return _select_utf8_texts(docs).mapInArrow(
            lambda batches: self._encoded(batches, decoded), schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``ids`` to ``text`` per ``doc_id``, skipping null and unknown IDs and treating null lists as empty."""

        def decode_ids(ids: pa.Array) -> pa.Array:
            return self.vocabulary.decode(RaggedArray.of_lists(ids))

        ids = F.array_compact(F.col("ids").cast("array<int>"))
        return encoded.select(
            "doc_id", F.arrow_udf(decode_ids, "string")(ids).alias("text")
        )


def _count_words(docs: DataFrame, special_tokens: list[bytes]) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        splitter = WordSplitter(special_tokens)
        for chunk in split_batches(batches, _MAX_CHUNK_BYTES):
            words, _ = splitter.split(RaggedArray.of_bytes(chunk["text"]))
            yield pa.table(words.to_binary().value_counts().flatten(), ["word", "n"])

    partial_counts = _select_utf8_texts(docs).mapInArrow(
        lambda batches: preaggregate_by_key(count_per_chunk(batches), "word"),
        "word binary, n long",
    )
    return (
        partial_counts.where(F.length("word") <= MAX_SHORT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def compile_codec(
    docs: DataFrame, tokenizer_path: str, max_words: int = 1 << 17
) -> BpeCodec:
    """Count the words in ``docs`` and compile the token IDs of up to ``max_words`` of the most frequent into a lexicon.

    The lexicon is only a cache: other words fall back to exact BPE merging, so it never affects the encoded output.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(tokenizer_path)
    counts = store(
        _count_words(docs, list(vocabulary.special_ids)).where("n > 1"), "word-counts"
    )

    def encode_words(words: pa.Array) -> pa.Array:
        return vocabulary.merge(RaggedArray.of_bytes(words)).to_lists()

    entries = (
        filter_most_frequent(counts, "n", max_words)
        .select("word", F.arrow_udf(encode_words, "array<int>")("word"))
        .toArrow()
    )
    words, ids = (column.to_pylist() for column in entries.columns)
    lexicon = Transducer.compile(zip(words, map(tuple, ids)))
    path = storage.write_bytes(
        spark, storage.new_temp_path(spark, "lexicon") + ".arrow", lexicon.to_bytes()
    )
    spark.sparkContext.addFile(path)
    return BpeCodec(vocabulary, path)
