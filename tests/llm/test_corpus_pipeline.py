"""Tests for the corpus pipeline. All documents and the embedded secret token are synthetic."""

import random

import pytest

import corpus_pipeline
from civiclake.llm.bpe import BytePairTokenizer
from civiclake.session import materialize
from tests.builders import values
from tests.llm.samples import (
    make_documents_df,
    junk,
    make_labels_df,
    prose,
    with_conflicting_columns,
)

RNG = random.Random(0)
CLEAN_TEXTS = [prose(RNG, 8) for _ in range(40)]
OWN = [prose(RNG, 8) for _ in range(2)]
TOKEN = RNG.randbytes(20).hex()
INJECTED_DOCS = {
    50: CLEAN_TEXTS[0],
    51: CLEAN_TEXTS[1] + " The end.",
    52: f"{OWN[0]}~{CLEAN_TEXTS[2][:400]}",
    53: f'{OWN[1]} token = "{TOKEN}"',
    54: None,
    55: "",
    56: prose(RNG, 500),
}
LOW_QUALITY_DOCS = {doc_id: junk(RNG, 8) for doc_id in range(60, 72)}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        *((doc_id, 1) for doc_id in range(32)),
        *((doc_id, 0) for doc_id in range(60, 68)),
    ]
    make_labels_df(spark, labels).write.parquet(str(data_dir / "labels.parquet"))
    rows = [
        *enumerate(CLEAN_TEXTS),
        (3, CLEAN_TEXTS[3]),
        *INJECTED_DOCS.items(),
        *LOW_QUALITY_DOCS.items(),
    ]
    stage_dfs = [with_conflicting_columns(make_documents_df(spark, rows))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(data_dir))))
    return stage_dfs


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_filters_low_quality_documents_then_deduplicates(results):
    assert values(results[1], "doc_id") == sorted([*range(40), 3, *INJECTED_DOCS])
    assert values(results[2], "doc_id") == [*range(40), 52, 53, 54, 55, 56]


def test_removes_duplicate_passages_and_redacts_secrets_preserving_other_text(results):
    expected = (
        dict(enumerate(CLEAN_TEXTS))
        | {doc_id: INJECTED_DOCS[doc_id] for doc_id in (53, 54, 55, 56)}
        | {52: f"{OWN[0]}~"}
    )
    assert dict(values(results[3], "doc_id", "text")) == expected
    assert dict(values(results[4], "doc_id", "text")) == expected | {
        53: f'{OWN[1]} token = "[REDACTED]"'
    }
    assert results[4].filter("NOT n_chars <=> length(text)").count() == 0


def test_every_remaining_token_is_packed(spark, results):
    token_counts_df = results[4].select(
        "doc_id", BytePairTokenizer(spark).count("text")
    )
    assert values(results[5].groupBy("doc_id").sum("n_tokens")) == values(
        token_counts_df
    )


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels_df(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
