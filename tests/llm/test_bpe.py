import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from motionsift.llm import queries
from motionsift.llm.arrays import RaggedArray
from motionsift.llm.bpe import compile_codec
from motionsift.llm.transducer import Transducer
from motionsift.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents
from tests.support import assert_rows_equal, create_df, read_table_rows

FRAGMENTS = [
    *"'''stmdlrev   \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aZé9½٣!-_\x00漢😀\u0301\u1c89\u0558",
    *("'ll", "'re", "'ve", "'S", " the", "ing", "<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_known_words(lexicon, words):
    known_mask, ids = lexicon.translate(
        RaggedArray.of_bytes(pa.array(words, pa.binary()))
    )
    return dict(
        zip(
            (word for word, is_known in zip(words, known_mask) if is_known),
            map(tuple, ids.to_lists().to_pylist()),
        )
    )


def test_transducer_is_exact_and_minimal(tmp_path):
    rng = random.Random(7)
    words = sorted(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    entries = {word: (word[0], *[len(word)] * (len(word) % 3)) for word in words[::2]}
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries.items()).to_bytes())
    lexicon = Transducer.memory_map(f"{tmp_path}/lexicon")
    assert encode_known_words(lexicon, words) == entries
    assert not lexicon.arcs.flags.owndata

    def compute_residual(prefix):
        """Return the (suffix, output IDs) pairs that complete a prefix, with their common output prefix removed."""
        suffixes = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        n_common = len(os.path.commonprefix(list(suffixes.values())))
        return frozenset((suffix, ids[n_common:]) for suffix, ids in suffixes.items())

    residuals = {
        compute_residual(word[:end])
        for word in entries
        for end in range(1, len(word) + 1)
    }
    assert lexicon.n_states == len(residuals) + len(["start", "end"])
    assert encode_known_words(Transducer.compile([]), words) == {}


@pytest.mark.parametrize("max_words", [0, 300, 1 << 17])
def test_encode_matches_reference_tokenizer_for_any_lexicon_size(
    spark, path, library, max_words
):
    rng = random.Random(8)
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))))
        for i in range(4000)
    ]
    rows += [(50, "".join(rng.choices("etaoinshr", k=5000)))]
    rows += [(51, " " * 200 + "=" * 65), (52, "a" * 63 + " " + "1" * 64)]
    encoded_df = compile_codec(create_documents(spark, rows), path, max_words).encode(
        create_documents(spark, rows), decoded=True
    )
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        {"doc_id": doc_id, "n_tokens": len(ids), "ids": ids, "decoded": text or ""}
        for (doc_id, text), ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(encoded_df, expected)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, path, library):
    rng = random.Random(9)
    id_lists = [
        rng.choices([*range(100, 400), 50256, 60000], k=rng.randrange(9))
        for _ in range(300)
    ]
    encoded_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        list(enumerate([*id_lists, None, [None, 64, -1]])),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert sorted(
        compile_codec(create_documents(spark, []), path).decode(encoded_df).collect()
    ) == list(enumerate(expected))


def test_rejects_unsupported_tokenizer(path):
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.from_file(str(Path(path).with_name("word_bpe_49k.json")))


def test_token_digests(spark, data_dir, library):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        texts = {"ids_sha256": ",".join(map(str, ids)), "decoded_sha256": decoded}
        digests = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in texts.items()
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids), **digests})
    assert_rows_equal(queries.token_digests(spark, data_dir), expected)
