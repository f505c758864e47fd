import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from civiclake.llm.corpus import Corpus
from civiclake.llm.importance import ImportanceSampler
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_labels_df,
    prose,
    with_conflicting_columns,
)


def extract_ngrams(text: str) -> list:
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    return tokens + [(a, b) if a != b else () for a, b in zip(tokens, tokens[1:])]


def test_weights_equal_log_ratio_of_smoothed_models(spark):
    texts = [
        "The crew came, and left.",
        "The crew left.",
        "BUY!! NOW!! now now",
        "and and left",
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_labels_df(spark, [(0, 1), (0, 1), (2, 0), (None, 1)])
    scores_df = ImportanceSampler.fit(documents_df, labels_df, smoothing=1).score(
        documents_df
    )

    target_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    ratios = {
        ngram: (target_counts[ngram] + 1)
        / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 1)
        for ngram in raw_counts
    }
    expected = [
        sum(math.log(ratios[ngram]) for ngram in extract_ngrams(text)) for text in texts
    ]
    assert [
        weight for _, weight in values(scores_df, "doc_id", "log_weight")
    ] == pytest.approx(expected, abs=1e-4)


def test_samples_documents_in_proportion_to_weight(spark):
    # Every n-gram has a ratio of 3, so a one-word text is three times as likely to be sampled as an empty one.
    sampler = ImportanceSampler(spark, np.full(64, math.log(3)), share=0.02)
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    scores_pdf = sampler.score(documents_df).toPandas()

    assert scores_pdf.kept.sum() == 1200
    assert (
        scores_pdf.sampling_key[scores_pdf.kept].min()
        > scores_pdf.sampling_key[~scores_pdf.kept].max()
    )
    assert (scores_pdf.doc_id[scores_pdf.kept] % 2 == 0).mean() == pytest.approx(
        0.75, abs=0.04
    )


def test_selection_agrees_with_held_out_labels(spark, sample_root):
    corpus = Corpus(spark, f"{sample_root}/sf0.01")
    scores_df = ImportanceSampler.fit(
        corpus.documents, corpus.labels.where("doc_id % 2 = 0")
    ).score(corpus.documents)
    held_out_pdf = scores_df.join(
        corpus.labels.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    assert (held_out_pdf.kept == (held_out_pdf.quality == 1)).mean() > 0.95


def test_edge_case_rows_are_scored_and_select_matches_score(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [
                *(prose(rng) for _ in range(40)),
                *(junk(rng) for _ in range(20)),
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    rows += [rows[0], rows[50], (None, prose(rng))]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    sampler = ImportanceSampler.fit(
        documents_df,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(25)] + [(7, None)]),
        0.66,
    )

    scores_df = sampler.score(documents_df)
    selected_df = sampler.select(documents_df.repartition(5))

    assert scores_df.count() == len(rows)
    assert values(scores_df.where("doc_id BETWEEN 60 AND 62"), "log_weight") == [
        0,
        0,
        0,
    ]
    assert values(scores_df.where("kept AND nvl(doc_id < 60, true)"), "doc_id") == [
        None,
        0,
        *range(40),
    ]
    assert (selected_df.columns, values(selected_df, "doc_id")) == (
        documents_df.columns,
        values(scores_df.where("kept"), "doc_id"),
    )


def test_select_keeps_all_rows_of_clean_input(spark):
    rng = random.Random(0)
    rows = [
        *enumerate([*(prose(rng) for _ in range(20)), *(junk(rng) for _ in range(20))])
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id, _ in rows]
    )
    sampler = ImportanceSampler.fit(make_documents_df(spark, rows), labels_df)
    assert sampler.share == 0.5
    assert sampler.select(make_documents_df(spark, rows[:20])).count() == 20


def test_keeps_all_rows_without_labels_and_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    sampler = ImportanceSampler.fit(empty_df, make_labels_df(spark, []))
    assert sampler.select(empty_df).count() == 0
    assert (
        values(
            sampler.score(make_documents_df(spark, [(1, "a"), (2, "b")])),
            "log_weight",
            "kept",
        )
        == [(0, True)] * 2
    )
