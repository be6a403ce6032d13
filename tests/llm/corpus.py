"""Synthetic test documents and plain Python reference implementations of tokenization and shingling."""

import random
import re
import string
import zlib

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents(spark, rows, n_partitions=3):
    return create_df(spark, DOCUMENT_SCHEMA, list(rows)).repartition(n_partitions)


def prose(seed, n_words) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def lowercase_ascii(text) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def tokenize(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words, width=5) -> set:
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def assign_fold(doc_id, n_folds) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


# Covers null, empty and very long texts; unusual whitespace; extreme, null and duplicate IDs; and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "ONE"),
    (6, "no\N{NO-BREAK SPACE}break \x1f\x00 a\x00 a \N{GRINNING FACE} 漢字 É"),
    (7, prose("long", 120_000)),
    (8, "x" * 70_000),
    (9, prose("twice", 60)),
    (9, prose("twice", 60)),
    (10, prose("first under this id", 40)),
    (10, prose("second under this id", 40)),
    (None, prose("no id", 40)),
    (None, None),
    (2**63 - 1, "\n" + prose("ends", 50) + " "),
    (-(2**63), prose("ends", 50).replace(" ", " \n")),
]


def with_conflicting_columns(docs):
    """Add columns that collide with the operators' output and intermediate columns, plus two that need quoting."""
    names = (
        "score predicted label features digest salt n_salts content winner wins row row_key count place keep_id kept "
        "component_id n_shingles anchor item_id containment matches kind value kinds learned spans n_words ids "
        "n_tokens lang_pred _0 _1 a.b `c"
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in names.split()))
