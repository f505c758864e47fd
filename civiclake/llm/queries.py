"""Queries that run each operator with its production settings, given a Spark session and a corpus folder."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.bpe import BytePairTokenizer
from civiclake.llm.corpus import Corpus
from civiclake.llm.importance import ImportanceSampler
from civiclake.llm.jaccard_join import near_duplicate_groups
from civiclake.llm.line_quality import (
    examples_from_ratings,
    fit_line_model,
    evaluate_document_quality,
)
from civiclake.llm.packing import pack_sequences
from civiclake.llm.secret_examples import generate_synthetic_findings
from civiclake.llm.secret_scan import SecretScanner
from civiclake.llm.substring_dedup import SubstringDedup
from civiclake.llm.warc import build_page_records, read_warc, write_warc
from civiclake.session import create_scratch_folder


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight relative to the highly rated ones, and whether resampling selects it."""
    corpus = Corpus(spark, folder)
    return ImportanceSampler.fit(corpus.documents, corpus.labels).score(
        corpus.documents
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark)
    encoded = Corpus(spark, folder).documents.select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_ids_sha256, "STRING")("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for packing each document's tokens into training sequences of 512 to 8,192 tokens."""
    n_tokens = BytePairTokenizer(spark).count("text")
    return pack_sequences(
        Corpus(spark, folder).documents.select("doc_id", n_tokens.alias("n_tokens"))
    )


def line_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, content ratio and quality verdict, using a line model trained on rated documents."""
    corpus = Corpus(spark, folder)
    model = fit_line_model(examples_from_ratings(corpus.documents, corpus.labels))
    return evaluate_document_quality(corpus.documents, model).selectExpr(
        "* EXCEPT (boilerplate)",
        "bigint(size(boilerplate)) AS n_lines",
        "bigint(size(array_remove(boilerplate, false))) AS n_boilerplate_lines",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Locate credentials in the documents, using a random forest trained on synthetic findings."""
    documents = Corpus(spark, folder).documents
    return SecretScanner.fit(generate_synthetic_findings(documents)).findings(documents)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from an earlier document, and hash the remaining text."""
    return (
        SubstringDedup()
        .spans(Corpus(spark, folder).documents)
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "bigint(size(removed)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read them back, summarizing responses from payloads and revisits from headers only."""
    archive_path = f"{create_scratch_folder(spark).uri}/archives"
    write_warc(build_page_records(Corpus(spark, folder).pages), archive_path)

    def summarize_records(
        record_type: str, size_expr: str, digest_expr: str, **options
    ) -> DataFrame:
        records = read_warc(spark, archive_path, **options).filter(
            F.col("record_type") == record_type
        )
        return records.selectExpr(
            "bigint(headers['page-id']) AS page_id",
            f"bigint({size_expr}) AS payload_bytes",
            f"{digest_expr} AS payload_digest",
            "record_type",
            "bigint(headers['refers-to-page-id']) AS refers_to",
            "target_uri",
        )

    revisits = summarize_records(
        "revisit",
        "headers['payload-length']",
        "substr(payload_digest, 6)",
        payloads=False,
    )
    return summarize_records("response", "length(payload)", "sha1(payload)").union(
        revisits
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and an 80% Jaccard threshold."""
    return near_duplicate_groups(Corpus(spark, folder).documents)


def _ids_sha256(rows: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in rows
        ],
        pa.string(),
    )
