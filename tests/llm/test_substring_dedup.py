import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.llm import queries
from civiclake.llm.corpus import Corpus
from civiclake.llm.substring_dedup import SubstringDedup
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window: int = 50) -> list[tuple]:
    rows, min_id_by_substring, results = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        [],
    )
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_substring.setdefault(data[start : start + window], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if min_id_by_substring[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


def make_overlapping_rows() -> list[tuple]:
    rng = random.Random(0)
    base = prose(rng, 20)
    common = prose(rng, 1)
    digits = "".join(rng.choices("0123456789", k=200))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(rng, base, rng.randrange(30)) for _ in range(15)),
        *(
            prose(rng, 1) + common[rng.randrange(20) :] + prose(rng, 1)
            for _ in range(40)
        ),
        *("".join(rng.choices("ab", k=300)) for _ in range(5)),
        *(
            digits,
            f"<{digits[:49]}>",
            f"<{digits[60:110]}>",
            digits[120:150],
            digits[150:],
            prose(rng) * 2,
        ),
    ]
    duplicate_text = prose(rng)
    edge_case_id_rows = [
        (None, base),
        (77, duplicate_text),
        (77, duplicate_text),
        (2**63 - 1, duplicate_text),
    ]
    return [*zip(rng.sample(range(-50, 50), len(texts)), texts), *edge_case_id_rows]


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(block_bytes=6000, memory_bytes=8000, crowd=5),
        SubstringDedup(window=16),
    ],
)
def test_spans_match_brute_force(spark, dedup):
    rows = make_overlapping_rows()
    assert values(
        dedup.spans(with_conflicting_columns(make_documents_df(spark, rows)))
    ) == brute_force_dedup(rows, dedup.window)


def test_heavily_duplicated_rows_match_and_are_trimmed_like_single_rows(spark):
    rng = random.Random(0)
    first, second, third = ("".join(rng.choices("abcdefgh", k=120)) for _ in range(3))
    duplicate_rows = [
        (2, first + second),
        (2, third),
        (None, first),
        (None, None),
        (4, None),
        (4, ""),
    ]
    rows = [(1, first), (3, second + third), (None, ""), *duplicate_rows * 200]
    dedup = SubstringDedup(block_bytes=6000)
    indexed_rows = [(*row, index, {"number": index}) for index, row in enumerate(rows)]
    documents_df = spark.createDataFrame(
        indexed_rows,
        "doc_id INT, text STRING, mass INT NOT NULL, hash MAP<STRING, INT>",
    )

    assert values(dedup.spans(documents_df)) == brute_force_dedup(rows)
    remaining_text = {(2, first + second): second, (3, second + third): ""}
    deduped_df = dedup.remove(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert sorted(deduped_df.collect(), key=lambda row: row.mass) == [
        (doc_id, remaining_text.get((doc_id, text), text), *others)
        for doc_id, text, *others in indexed_rows
    ]


def test_heavily_duplicated_rows_do_not_skew_block_sizes(spark):
    def count_block_rows(block, removed):
        return pa.table({"rows": pa.repeat(len(block.rows), len(block.rows))})

    documents_df = make_documents_df(
        spark, [(1, prose(random.Random(0), 1)), (None, None)] * 1000
    ).select("doc_id", "text")
    block_sizes_df = SubstringDedup(block_bytes=6000)._apply(
        documents_df, count_block_rows, StructType.fromDDL("rows BIGINT")
    )
    sizes = values(block_sizes_df, "rows")
    assert len(sizes) == 2000 and max(sizes) <= 2


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=160))
    rows = [(1, text[:80]), (2, text[80:]), (3, text[35:125])]
    assert values(
        SubstringDedup().spans(make_documents_df(spark, rows)), "size(removed)"
    ) == [0, 0, 0]


def test_remove_preserves_columns_and_utf8_boundaries(spark):
    passage = "0123456789" * 6
    # The characters on either side of the passage differ between documents in only one of their two UTF-8 bytes.
    rows = [(1, f"aé{passage}éb"), (2, f"cĩ{passage}èd"), (3, None), (4, passage)]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        {
            "seen.at": F.timestamp_seconds("doc_id"),
            "tags": F.array("lang"),
            "doc_id": F.col("doc_id").cast("int"),
        }
    )
    deduped_df = SubstringDedup().remove(documents_df)

    deduped_rows = sorted(deduped_df.collect())
    assert [row.text for row in deduped_rows] == [rows[0][1], "cd", None, ""]
    assert (deduped_df.dtypes, [row[2:] for row in deduped_rows]) == (
        documents_df.dtypes,
        [row[2:] for row in documents_df.collect()],
    )


def test_empty_table_returns_no_rows_and_too_small_window_raises(spark):
    assert SubstringDedup().spans(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        SubstringDedup(window=8).spans(make_documents_df(spark, []))


def test_repeated_substrings_matches_brute_force_with_single_scan(
    spark, sample_root, capsys
):
    folder = f"{sample_root}/sf0.001"
    result_df = queries.repeated_substrings(spark, folder)
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_dedup(
            values(Corpus(spark, folder).documents, "doc_id", "text")
        )
    ]
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1
