"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages but the
last return the columns of `documents` and pass extra columns through. Every stage handles nulls, duplicate
rows and empty tables as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.bpe import BytePairTokenizer
from civiclake.llm.corpus import Corpus
from civiclake.llm.importance import ImportanceSampler
from civiclake.llm.jaccard_join import drop_near_duplicates
from civiclake.llm.packing import pack_sequences
from civiclake.llm.secret_examples import generate_synthetic_findings
from civiclake.llm.secret_scan import SecretScanner
from civiclake.llm.substring_dedup import SubstringDedup
from civiclake.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards high-quality documents, keeping the same fraction as is labeled high quality."""
    return ImportanceSampler.fit(docs, Corpus(spark, sf_dir).labels).select(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also appear in an earlier document."""
    return _recompute_n_chars(SubstringDedup().remove(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, replacing them with a placeholder."""
    return _recompute_n_chars(
        SecretScanner.fit(generate_synthetic_findings(docs)).redact(docs)
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences by token count."""
    return pack_sequences(
        docs.select("doc_id", BytePairTokenizer(spark).count("text").alias("n_tokens"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in shared storage."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
