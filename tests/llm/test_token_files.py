import random

import numpy as np
import pytest

from civiclake.llm.token_files import count_tokens, write_token_files
from tests.builders import values
from tests.llm.samples import with_conflicting_columns

SEPARATOR_TOKEN_ID = 0x0101


def split(token_ids: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token_id in enumerate(token_ids):
        if token_id == SEPARATOR_TOKEN_ID:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    return documents + [(len(documents), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u2", 7), ("<u4", 1000)])
def test_documents_are_reassembled_across_blocks(spark, tmp_path, dtype, block_tokens):
    # When adjacent, the other two token IDs form the separator's byte pattern at an unaligned offset.
    random_ids = random.Random(0).choices([SEPARATOR_TOKEN_ID, 0x0100, 0x0001], k=300)
    files = {
        "a b%": random_ids,
        "long": [5] * 99 + [SEPARATOR_TOKEN_ID],
        "open": [5] * 14,
        "only": [SEPARATOR_TOKEN_ID] * 3,
        "nil": [],
    }
    for name, token_ids in files.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)

    counts_df = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )

    expected = sorted(
        (name, *document)
        for name, token_ids in files.items()
        for document in split(token_ids)
    )
    assert (
        values(counts_df, "substring_index(file, '/', -1)", *counts_df.columns[1:])
        == expected
    )


def test_documents_round_trip_through_token_files(spark, tmp_path):
    rows = [
        (1, [1, 2, 65535]),
        (1, [1, 2, 65535]),
        (2, []),
        (3, None),
        (None, [9] * 5000),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id INT, ids ARRAY<INT>")
    ).coalesce(2)
    manifest_df = write_token_files(
        documents_df, str(tmp_path / "tokens"), SEPARATOR_TOKEN_ID
    )

    assert values(manifest_df, "doc_id", "n_tokens") == [
        (None, 5000),
        (1, 3),
        (1, 3),
        (2, 0),
        (3, 0),
    ]
    counts_df = count_tokens(
        spark, str(tmp_path / "tokens"), SEPARATOR_TOKEN_ID, block_tokens=64
    )
    assert values(counts_df, "file", "token_start", "n_tokens") == values(
        manifest_df.drop("doc_id")
    )


def test_empty_table_produces_no_files_or_documents(spark, tmp_path):
    empty_df = spark.createDataFrame([], "doc_id INT, ids ARRAY<INT>")
    assert (
        write_token_files(
            empty_df, str(tmp_path / "tokens"), SEPARATOR_TOKEN_ID
        ).count()
        == 0
    )
    assert (
        count_tokens(spark, str(tmp_path / "tokens"), SEPARATOR_TOKEN_ID).count() == 0
    )


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x01\x05")
    with pytest.raises(Exception, match="whole number"):
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)


def test_out_of_range_token_id_raises(spark, tmp_path):
    with pytest.raises(Exception, match="not in range"):
        write_token_files(
            spark.sql("SELECT 1 AS doc_id, array(65536) AS ids"),
            str(tmp_path / "tokens"),
            SEPARATOR_TOKEN_ID,
        )
