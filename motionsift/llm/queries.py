"""Queries that apply the text operators to the tables in a data directory, as functions of ``(spark, data_dir)``.

Queries that can be expressed in SQL have an equivalent DuckDB statement next to them; the tests check that both agree.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.llm.bpe import BpeCodec, compile_codec
from motionsift.llm.decontamination import find_contamination
from motionsift.llm.exact_dedup import exact_duplicates
from motionsift.llm.jaccard import JaccardJoin
from motionsift.llm.language_id import fit_language_id_model
from motionsift.llm.lm_scoring import score_texts
from motionsift.llm.quality import QualityModel, fit_quality_model
from motionsift.llm.substring_dedup import remove_repeated_passages
from motionsift.llm.surrogates import replace_personal_data
from motionsift.llm.url_filter import UrlRule, classify_urls
from motionsift.operators.joins import salted_join
from motionsift.sources.tables import repartition_if_configured, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
DEMO_KEY = b"a public key for trials; pass a secret one for real data"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_configured(read(spark, data_dir, "documents"))


def _is_holdout(n_folds: int = 5, fold: int = 0) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier for ``docs`` on the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_quality_model(
        docs, read(spark, data_dir, "labels").where(~_is_holdout())
    )


def build_codec(docs: DataFrame, tokenizer_dir: str | None = None) -> BpeCodec:
    """Build a codec from ``TOKENIZER_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return compile_codec(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets the keep threshold."""
    docs = read_documents(spark, data_dir)
    return (
        train_quality_model(spark, docs, data_dir)
        .score(docs)
        .select("doc_id", _is_holdout(), "score", "predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    The number at the end of a URL path is the page's ``doc_id``, so the page takes that document's quality label.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|\z)", 1
    ).try_cast("long")
    keyed_pages = pages.select("page_id", "url", doc_id.alias("doc_id"))
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = salted_join(keyed_pages, labels, ["doc_id"], ["page_id", "url"])
    return classify_urls(
        pages, labelled.select("url", (F.col("quality") == 1).alias("good")), URL_RULES
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a byte model and a word baseline, both trained on six of seven folds."""
    held_out = _is_holdout(n_folds=7, fold=2)
    scored = score_texts(read_documents(spark, data_dir), learn_from=~held_out)
    return scored.select("doc_id", held_out, *scored.columns[2:])


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: bytes = DEMO_KEY
) -> DataFrame:
    """Replace the PII and secrets in each document with synthetic values."""
    return replace_personal_data(read_documents(spark, data_dir), key)


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
        AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT x, y FROM common JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, y FROM reach JOIN links ON x = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linked by Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on all but the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    model = fit_language_id_model(docs.where(~_is_holdout()))
    return model.predict(docs).select("doc_id", _is_holdout(), "lang_pred", "score")


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place, len(w) AS n FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
), counted AS (
    SELECT doc_id, place, word, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by 35-word substring deduplication, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    encoded = build_codec(docs, tokenizer_dir).encode(docs, decoded=True)
    ids_hash = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    return encoded.select(
        "doc_id",
        "n_tokens",
        ids_hash.alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that are at least 75% contained in each document."""
    return find_contamination(
        read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
