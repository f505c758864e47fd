import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from civiclake.llm.corpus import Corpus
from civiclake.llm.crf import LinearChainCRF
from civiclake.llm.line_quality import (
    examples_from_ratings,
    fit_line_model,
    evaluate_document_quality,
)
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    junk,
    make_labels_df,
    prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 7] * 10:
        model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        label_sequences = np.array(list(product([0, 1], repeat=length)))
        scores = label_sequences @ features @ model.weights + model.transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(1)

        assert (
            model.decode(features, np.array([0, 0, length])).tolist()
            == label_sequences[scores.argmax()].tolist()
        )
        marginals, transition_counts = model.expectations(
            features, [np.array([index]) for index in range(1, length)]
        )
        probabilities = np.exp(scores) / np.exp(scores).sum()
        assert marginals == pytest.approx(probabilities @ label_sequences)
        assert transition_counts[0, 1] == pytest.approx(
            probabilities @ (np.diff(label_sequences) == 1).sum(1)
        )


def test_base_rules_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a ", "é ", "<b>", "\n", "\r", "\x0c"], k=rng.randrange(90))
        )
        for _ in range(300)
    ]
    text_at_threshold = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, text_at_threshold, prose(rng, 5000)]
        ),
        (None, "one"),
        (3, "one"),
    ]
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_line_model(
        examples_from_ratings(empty_df, make_labels_df(spark, []))
    )

    quality_df = evaluate_document_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), untrained_model
    )

    expected = [
        (doc_id, *compute_expected_quality_metrics(text or "")) for doc_id, text in rows
    ]
    assert values(quality_df, *quality_df.columns[:8]) == sort_rows(
        (*row, not row[-1]) for row in expected
    )
    assert evaluate_document_quality(empty_df, untrained_model).collect() == []


def test_classifies_held_out_lines_using_features_and_context(spark):
    rng = random.Random(0)

    def make_page() -> tuple[str, list[bool]]:
        """Generate a labelled page of content and boilerplate blocks, each with an ambiguous middle line."""
        generators = rng.choices([prose, junk], k=3)
        text = "\n".join(
            f"{generator(rng, 2)}\nSee more\n{generator(rng, 2)}\n "
            for generator in generators
        )
        return text, [generator is junk for generator in generators for _ in range(5)]

    pages = [make_page() for _ in range(300)]
    invalid_examples = [(None, [True]), ("a", None), ("a", [None]), ("a", [True, True])]
    model = fit_line_model(
        spark.createDataFrame(
            pages[100:] + invalid_examples, "text STRING, boilerplate ARRAY<BOOLEAN>"
        )
    )
    predictions = evaluate_document_quality(
        make_documents_df(spark, enumerate(text for text, _ in pages[:100])), model
    ).collect()

    assert (
        np.mean(
            [np.equal(row.boilerplate, pages[row.doc_id][1]) for row in predictions]
        )
        > 0.97
    )
    assert all(
        row.kept == (row.content_share >= 0.5)
        for row in predictions
        if not row.base_failed
    )


def test_predictions_agree_with_held_out_labels(spark, sample_root):
    corpus = Corpus(spark, f"{sample_root}/sf0.01")
    model = fit_line_model(
        examples_from_ratings(corpus.documents, corpus.labels.where("doc_id % 2 = 0"))
    )
    quality_df = evaluate_document_quality(corpus.documents, model).where(
        "NOT base_failed"
    )
    held_out_pdf = quality_df.join(
        corpus.labels.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    assert held_out_pdf.kept[held_out_pdf.quality == 1].mean() > 0.97
    assert held_out_pdf.kept[held_out_pdf.quality == 0].mean() < 0.15
