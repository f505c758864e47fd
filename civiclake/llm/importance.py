"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed unigrams and bigrams describe the target text and the raw corpus. A
document's weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

No text is shuffled. Tasks exchange fixed-size count vectors, and the k-th largest key is found with histograms.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    mix64,
    pack_binary,
    row_sums,
    offsets_to_row_indices,
    unpack_binary,
)
from civiclake.llm.corpus import aggregate_ratings, sample_training_rows
from civiclake.llm.texts import WHITESPACE, Texts
from civiclake.session import materialize

# Log weights are fixed-point integers (millionths), so their sums do not depend on summation order.
_SCALE = 1_000_000
# Count vectors are split into this many stripes for the shuffle, so they can be summed in parallel.
_STRIPES = 64
_DIGIT_BITS = 16
# Tokens are runs of punctuation or of other visible characters. Case is preserved because all caps signals low quality.
_TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 + (chr(byte) in string.punctuation)
    for byte in range(256)
)


class ImportanceSampler:
    """Samples a `share` of documents using the log ratio of the two models for each hash bucket.

    With `or_more`, the sample size is at least the number of documents with a non-negative log weight.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_ratios: np.ndarray,
        share: float,
        seed: int = 0,
        or_more: bool = False,
    ):
        if not 0 <= share <= 1:
            raise ValueError("the share of documents to draw must lie between 0 and 1")
        self._ratios = spark.sparkContext.broadcast(
            np.rint(log_ratios * _SCALE).astype(np.int32)
        )
        self.share = share
        self.seed = seed
        self.or_more = or_more

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        share: float | None = None,
        hash_bits: int = 17,
        smoothing: float = 10,
        max_target_documents: int = 50_000,
        seed: int = 0,
    ) -> ImportanceSampler:
        """Fit the raw model on all `documents` (doc_id, text) and the target model on those rated good in `labels`.

        The target is a sample of at most `max_target_documents` ids. `smoothing` is the pseudo-count of each
        target bucket; the raw model is smoothed proportionally, so rare n-grams have negligible weight. Without
        any target text, all weights are equal. If `share` is omitted, it is the fraction of rated documents that
        are good (1 without ratings) and `or_more` is enabled, so input cleaner than the rated set loses no good text.
        """
        ratings = aggregate_ratings(labels)
        or_more = share is None
        if or_more:
            share = ratings.agg(
                F.coalesce(F.avg(F.col("good").cast("int")), F.lit(1.0))
            ).first()[0]
        target_ids = sample_training_rows(
            ratings.filter("good"), max_target_documents, "doc_id"
        )
        flagged_df = documents.select("doc_id", "text").join(
            F.broadcast(target_ids), "doc_id", "left"
        )
        raw, target = _count_ngrams_by_bucket(
            flagged_df.selectExpr("text", "good IS NOT NULL AS is_target"),
            1 << hash_bits,
        )
        expected = raw * (target.sum() / max(raw.sum(), 1))
        return cls(
            documents.sparkSession,
            np.log((target + smoothing) / (expected + smoothing)),
            share,
            seed,
            or_more,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `log_weight`, the noisy `sampling_key` and a `kept` flag for each row of `documents`.

        Null or empty text has log weight 0. The noise is a hash of id and text, so retries produce the same
        sample, null ids need no special handling, and duplicate rows get the same result: all rows tied with
        the k-th key are kept. Other columns are ignored.
        """
        keys_df = self._stored_keys(documents)
        return keys_df.select(
            "doc_id",
            (F.col("weight") / _SCALE).alias("log_weight"),
            (F.col("key") / _SCALE).alias("sampling_key"),
            self._is_drawn(F.col("key"), keys_df).alias("kept"),
        )

    def select(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `score` keeps, with all their columns. Scores are recomputed to avoid a shuffle."""
        return documents.filter(
            self._is_drawn(self._weight() + self._noise(), self._stored_keys(documents))
        )

    def _stored_keys(self, documents: DataFrame) -> DataFrame:
        scored_df = documents.select(
            "doc_id", self._weight().alias("weight"), self._noise().alias("noise")
        )
        return materialize(
            scored_df.selectExpr("doc_id", "weight", "weight + noise AS key")
        )

    def _is_drawn(self, key: Column, keys_df: DataFrame) -> Column:
        total_count, non_negative_count = keys_df.selectExpr(
            "count(*)", "count_if(weight >= 0)"
        ).first()
        sample_size = max(
            round(self.share * total_count), non_negative_count if self.or_more else 0
        )
        return (
            key >= _select_kth_largest(keys_df, sample_size)
            if sample_size
            else F.lit(False)
        )

    def _weight(self) -> Column:
        log_ratios = self._ratios

        def compute_log_weight(column: pa.Array) -> pa.Array:
            sums = []
            for texts in Texts.of(column).portions():
                ngrams = _ngram_buckets(texts, len(log_ratios.value))
                sums.append(
                    sum(
                        row_sums(log_ratios.value[buckets], offsets)
                        for buckets, offsets in ngrams
                    )
                )
            return pa.array(np.concatenate(sums))

        return F.arrow_udf(compute_log_weight, "BIGINT")("text")

    def _noise(self) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12)
            + 0.5
        ) / float(1 << 52)
        return F.floor(-F.log(-F.log(uniform)) * _SCALE)


def _ngram_buckets(
    texts: Texts, num_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash buckets of the unigrams and of the bigrams, each with per-text offsets."""
    tokens = texts.words(_TOKEN_CLASSES)
    hashes = texts.hashes(tokens)
    row_indices = offsets_to_row_indices(tokens.offsets)
    is_same_text = row_indices[1:] == row_indices[:-1]
    # Hashing the difference maps all immediately repeated tokens to one bigram, so repetition is detected even in unseen words.
    bigrams = mix64(hashes[1:] - hashes[:-1])[is_same_text]
    bigram_offsets = np.searchsorted(
        row_indices[1:][is_same_text], np.arange(len(texts) + 1)
    )
    bucket_mask = np.uint64(num_buckets - 1)
    return [
        ((hashes & bucket_mask).view(np.int64), tokens.offsets),
        ((bigrams & bucket_mask).view(np.int64), bigram_offsets),
    ]


def _count_ngrams_by_bucket(
    flagged_df: DataFrame, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-bucket n-gram counts for all texts and for the target texts."""
    num_stripes = min(_STRIPES, num_buckets)
    stripe_size = 2 * num_buckets // num_stripes

    def to_record_batch(stripe_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "stripe": stripe_ids,
                "counts": pack_binary(
                    counts, np.arange(len(stripe_ids) + 1) * stripe_size
                ),
            }
        )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            is_target = batch["is_target"].to_numpy(False)
            for label, mask in enumerate([~is_target, is_target]):
                for texts in Texts.of(batch["text"].filter(mask)).portions():
                    for bucket_ids, _ in _ngram_buckets(texts, num_buckets):
                        counts[label] += np.bincount(bucket_ids, minlength=num_buckets)
        if counts.any():
            yield to_record_batch(np.arange(num_stripes), counts.ravel())

    def sum_by_stripe(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((num_stripes, stripe_size), np.int64)
        for batch in batches:
            partial_counts = unpack_binary(batch["counts"], np.int64)[0].reshape(
                -1, stripe_size
            )
            for stripe, stripe_counts in zip(
                batch["stripe"].to_pylist(), partial_counts
            ):
                counts[stripe] += stripe_counts
        return counts

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum_by_stripe(batches)
        nonzero_stripes = np.flatnonzero(counts.any(axis=1))
        yield to_record_batch(nonzero_stripes, counts[nonzero_stripes].ravel())

    schema = "stripe BIGINT, counts BINARY"
    counts_df = (
        flagged_df.mapInArrow(count_partition_ngrams, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    non_target_counts, target_counts = sum_by_stripe(
        counts_df.toArrow().to_batches()
    ).reshape(2, num_buckets)
    return non_target_counts + target_counts, target_counts


def _select_kth_largest(keys_df: DataFrame, rank: int) -> int:
    """Find the `rank`-th largest `key` by radix selection. Each pass resolves 16 bits from a histogram of at most 65,536 rows."""
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        leading_bits = F.shiftright("key", shift)
        histogram = (
            keys_df.groupBy(leading_bits.alias("prefix"))
            .count()
            .toArrow()
            .sort_by([("prefix", "descending")])
        )
        counts = histogram["count"].to_numpy()
        bin_index = int(np.searchsorted(np.cumsum(counts), rank))
        prefix = histogram["prefix"][bin_index].as_py()
        rank = rank - int(counts[:bin_index].sum())
        keys_df = keys_df.filter(leading_bits == prefix)
    return prefix
