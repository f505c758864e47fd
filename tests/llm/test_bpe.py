"""Tests for the BPE tokenizer, using the `tokenizers` library as the reference implementation."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from civiclake.llm import queries
from civiclake.llm.bpe import DEFAULT_VOCABULARY, BytePairTokenizer
from civiclake.llm.corpus import Corpus
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'''stmdrevlS  \n\t\r1.!é  \x85\x1c中😀\0²",
    "<|endoftext|>",
    "<|endof",
    "ll",
    "aaaa",
    "----",
]


@pytest.fixture(scope="module")
def tokenizer(spark) -> BytePairTokenizer:
    return BytePairTokenizer(spark)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def test_encode_matches_reference_and_round_trips_edge_cases(spark, tokenizer, library):
    rng = random.Random(0)
    code_points = [
        code
        for code in [*range(0x3100), *rng.sample(range(0x110000), 6000)]
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)),
        *(character * length for character in "a0- 中" for length in range(44, 54)),
        "".join(f"a{chr(code)}1{chr(code)} {chr(code)}'s" for code in code_points),
        library.decode(rng.choices(range(50257), k=20_000), skip_special_tokens=False),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    encoded_df = documents_df.withColumns(
        {"ids": tokenizer.encode("text"), "count": tokenizer.count("text")}
    )
    actual = values(
        encoded_df.select("doc_id", "ids", "count", tokenizer.decode("ids"))
    )

    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual == [
        (doc_id, ids, len(ids), texts[doc_id] or "")
        for doc_id, ids in enumerate(expected)
    ]


def test_decode_matches_reference_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(0)
    rows = [
        rng.choices([*range(300), 50256, 50257, 99999], k=rng.randrange(9))
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        list(enumerate([*rows, None, [None, -1, 64]])), "key INT, ids ARRAY<INT>"
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in rows),
        "",
        "a",
    ]
    assert values(df.coalesce(1).select("key", tokenizer.decode("ids"))) == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        make_documents_df(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_corpus_digests_match_reference(spark, sample_root, library):
    data_dir, expected = f"{sample_root}/sf0.001", []
    for doc_id, text in values(Corpus(spark, data_dir).documents, "doc_id", "text"):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.bpe_round_trip(spark, data_dir)) == expected
