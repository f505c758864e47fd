"""Tests for the secret scanner. All credentials are synthetic, built from random characters."""

import hashlib
import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from civiclake.llm.corpus import Corpus
from civiclake.llm.forest import Forest
from civiclake.llm.secret_examples import generate_synthetic_findings
from civiclake.llm.secret_scan import SecretScanner
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    has_no_python_udfs,
    with_conflicting_columns,
)


def make_random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_TOKEN = make_random_string(40, "0123456789abcdef")
SECRET_CASES = [
    ('é🌳 token = "{}" and so on', HEX_TOKEN),
    ("export AWS_SECRET_ACCESS_KEY={}\nexport REGION=north", make_random_string(40)),
    ("use {} to clone", "ghp_" + make_random_string(36)),
    ("{}", "AKIA" + make_random_string(16, string.ascii_uppercase + "234567")),
    ('{{"user": "ann", "password": "{}"}}', make_random_string(11) + "!"),
    ("mysql://admin:{}@db.invalid/shop", make_random_string(14)),
    ("curl -H 'Authorization: Bearer {}'", make_random_string(32)),
    (
        "curl -H 'Authorization: Bearer {}'",
        f"eyJ{make_random_string(33)}.eyJ{make_random_string(50)}.{make_random_string(43)}",
    ),
    (
        "Keep this:\n{}\nThanks",
        f"-----BEGIN PRIVATE KEY-----\n{make_random_string(64)}\nab==\n-----END PRIVATE KEY-----",
    ),
    ("filler " * 20_000 + "api_key: {}", make_random_string(28)),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN} yesterday",
    'api_key = "your_api_key_here"',
    'password: "[REDACTED]"',
    "the internationalization of Donaudampfschifffahrt",
    "call get_user_configuration_value() first",
    "order 4068516892505468 has id 123e4567-e89b-42d3-a456-426614174000",
    'title = "Introduction"\n------------------------------',
]


@pytest.fixture(scope="module")
def corpus(spark, sample_root) -> Corpus:
    return Corpus(spark, f"{sample_root}/sf0.01")


@pytest.fixture(scope="module")
def scanner(corpus) -> SecretScanner:
    return SecretScanner.fit(generate_synthetic_findings(corpus.documents))


def test_forest_vote_matches_mean_tree_prediction(spark):
    training_df = spark.range(400, numPartitions=1).selectExpr(
        "array(double(id % 7), sin(id) / 1e4, cos(id)) AS features",
        "hash(id) % 9 = 0 OR sin(id) > id % 7 / 7 AS label",
    )
    forest = Forest.fit(training_df, trees=5, depth=4, seed=1)

    vectors_df = training_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    model = RandomForestClassifier(
        numTrees=5, maxDepth=4, featureSubsetStrategy="0.5", seed=1
    ).fit(vectors_df)
    expected = [
        sum(tree.predict(row.features) for tree in model.trees) / 5
        for row in vectors_df.take(40)
    ]
    assert [
        vote for (vote,) in training_df.select(forest.vote(F.col("features"))).take(40)
    ] == expected


def test_detects_and_redacts_secrets_without_false_positives(spark, scanner, capsys):
    secret_cases = [
        (doc_id, *case)
        for doc_id, case in [
            *enumerate(SECRET_CASES),
            (0, SECRET_CASES[0]),
            (None, SECRET_CASES[1]),
        ]
    ]
    clean_rows = list(enumerate([*NON_SECRET_TEXTS, *EDGE_CASE_TEXTS], start=100))
    rows = [
        (doc_id, template.format(secret)) for doc_id, template, secret in secret_cases
    ] + clean_rows
    documents_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "source", F.when(F.col("doc_id") > 2, "a")
    )

    assert values(scanner.findings(documents_df).drop("score")) == sort_rows(
        (
            doc_id,
            template.format(secret).index(secret),
            len(secret),
            hashlib.sha256(secret.encode()).hexdigest(),
        )
        for doc_id, template, secret in secret_cases
    )
    redacted_df = scanner.redact(documents_df, mask="<$1>")
    assert values(redacted_df, "doc_id", "text") == sort_rows(
        [(doc_id, template.format("<$1>")) for doc_id, template, _ in secret_cases]
        + clean_rows
    )
    assert redacted_df.columns == documents_df.columns
    assert has_no_python_udfs(redacted_df, capsys)


def test_detects_and_redacts_unquoted_secrets_with_whitespace_around_separator(
    spark, scanner
):
    # These passwords are synthetic test data.
    secret_cases = [
        ("password: {}", "Xk3a9Qz12!"),
        ("password = {}", "Xk3a9Qz12"),
        ("db:\n  user: robert\n  passwd:    {}\n  port: 5432", make_random_string(12)),
        ("[db]\nDB_PASSWORD\t=\t{}\n", make_random_string(13)),
        ("pwd ={}; next", make_random_string(10)),
        ('"password": {}, and so on', "Xk3&a9,Qz12"),
        ("password: {}", "Xk3=a9Qz12T"),
        ("url: mysql://admin:{}@db.invalid/shop", make_random_string(14)),
        ("env: PASSWORD={}", make_random_string(14)),
        ("see: ({})", "ghp_" + make_random_string(36)),
    ]
    clean_texts = [
        "password: changeme",
        "token = ${ACCESS_TOKEN}",
        "password: required",
        "Note: something",
        "size = 1048576",
    ]
    clean_texts += [
        "the key: however, it is lost",
        "version: 1.12.3-rc1",
        "Contact: ann.lee42@mail.invalid",
        "auth: Bearer",
    ]
    documents_df = make_documents_df(
        spark,
        enumerate(
            [template.format(secret) for template, secret in secret_cases] + clean_texts
        ),
    )

    expected_texts = [
        template.format("?") for template, _ in secret_cases
    ] + clean_texts
    assert values(scanner.redact(documents_df, mask="?"), "doc_id", "text") == list(
        enumerate(expected_texts)
    )
    assert values(scanner.findings(documents_df), "doc_id", "start", "length") == [
        (doc_id, template.index("{}"), len(secret))
        for doc_id, (template, secret) in enumerate(secret_cases)
    ]


def test_classifies_held_out_findings_accurately(corpus, scanner):
    held_out_df = generate_synthetic_findings(corpus.documents, count=900, seed=1)
    documents_df = held_out_df.selectExpr(
        "*",
        "concat(before, value, after) AS text",
        "concat(before, value, after) AS old",
    )
    predictions_pdf = (
        scanner.redact(documents_df, "path", "?")
        .selectExpr("is_secret", "text <> old AS masked")
        .toPandas()
    )
    assert predictions_pdf.masked[predictions_pdf.is_secret].mean() > 0.95
    assert predictions_pdf.masked[~predictions_pdf.is_secret].mean() < 0.01


def test_detects_only_token_assignments_in_sample_corpus(corpus, scanner):
    token_col = F.explode(F.regexp_extract_all("text", F.lit('"[0-9a-fA-F]{40}"'), 0))
    expected = values(corpus.documents.select("doc_id", token_col), "doc_id")
    assert values(scanner.findings(corpus.documents), "doc_id") == expected


def test_empty_corpus_yields_synthetic_findings_but_no_secrets(spark, scanner):
    empty_df = make_documents_df(spark, [])
    assert scanner.findings(empty_df).count() == scanner.redact(empty_df).count() == 0
    findings_df = generate_synthetic_findings(empty_df, count=30)
    assert findings_df.where("is_secret").count() == 10
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(findings_df.where("is_secret"))
