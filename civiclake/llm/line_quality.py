"""Quality rules based on word, symbol and repetition counts, plus a sequence model that detects boilerplate.

A conditional random field labels each line of a document from its features and its neighbours' labels. The
document is kept if it passes the base rules and enough of it is content. Evaluation requires no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    run_start_mask,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    offsets_to_row_indices,
    unpack_binary,
)
from civiclake.llm.corpus import null_to_empty, aggregate_ratings, sample_training_rows
from civiclake.llm.crf import LinearChainCRF
from civiclake.llm.texts import Spans, Texts, window_hashes
from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_SENTENCE_ENDS = list(b".?!\"')")
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
# Line metrics are binarized into one feature per threshold.
_WORD_COUNT_THRESHOLDS = (2, 5, 10, 20, 40)
_SHARE_THRESHOLDS = (0.05, 0.2, 0.45)
_CHAIN_LINES = 32
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "content_share DOUBLE, boilerplate ARRAY<BOOLEAN>"
)


def evaluate_document_quality(
    documents: DataFrame, model: LinearChainCRF, min_content_share: float = 0.5
) -> DataFrame:
    """Compute quality metrics and flags for each row of `documents` (doc_id, text). Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (occurrences of `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in five-word windows that occur at least twice.
    - `base_failed`: fewer than ten words, or more than 20% of them repeated.
    - `kept`: the base rules pass and `content_share` is at least `min_content_share`.
    - `content_share`: the fraction of line bytes that the model classifies as content.
    - `boilerplate`: the label of each non-blank line.

    Null or empty text scores 0 on every metric and fails. Rows are evaluated independently, regardless of id
    or length; other columns are ignored.
    """

    def compute_metrics(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _TextLayout(texts).measures(model)
                for texts in Texts.of(column).portions()
            ]
        )

    metrics_df = documents.select(
        "doc_id", F.arrow_udf(compute_metrics, _METRICS_SCHEMA)("text").alias("m")
    ).select("doc_id", "m.*")
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    passes_checks = ~base_failed & (F.col("content_share") >= min_content_share)
    *base_cols, share_col, labels_col = metrics_df.columns
    return metrics_df.select(
        *base_cols,
        base_failed.alias("base_failed"),
        passes_checks.alias("kept"),
        share_col,
        labels_col,
    )


def fit_line_model(training_df: DataFrame, max_chains: int = 4000) -> LinearChainCRF:
    """Train the line model on `training_df` (text, boilerplate), which has one boolean label per non-blank line.

    Texts are split into chains of up to 32 lines, and at most `max_chains` are sampled for training. Rows whose
    labels do not match their lines are skipped. Without training data, the model classifies every line as content.
    """

    def extract_line_features(column: pa.Array) -> pa.Array:
        layout = _TextLayout(Texts.of(column))
        features = layout.features()
        packed_features = pack_binary(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
        return to_list_array(packed_features.cast(pa.binary()), layout.lines.offsets)

    features_df = training_df.select(
        F.arrow_udf(extract_line_features, "ARRAY<BINARY>")("text").alias("lines"),
        "boilerplate",
    )
    is_valid = "size(lines) > 0 AND size(lines) = size(boilerplate) AND size(lines) = size(array_compact(boilerplate))"
    exploded_df = features_df.selectExpr(
        "*",
        f"explode(if({is_valid}, sequence(1, size(lines), {_CHAIN_LINES}), NULL)) AS first",
    )
    chains = exploded_df.select(
        [
            F.slice(name, "first", _CHAIN_LINES).alias(name)
            for name in features_df.columns
        ]
    )
    sample = sample_training_rows(chains, max_chains, *chains.columns).toArrow()
    lines, labels = (column.combine_chunks() for column in sample.columns)
    num_features = _TextLayout(Texts.of(pa.array([], pa.string()))).features().shape[1]
    features = unpack_binary(lines.flatten())[0].reshape(-1, num_features).astype(float)
    return LinearChainCRF.fit(
        features,
        labels.flatten().to_numpy(False),
        lengths_to_offsets(lines.value_lengths().to_numpy()),
    )


def examples_from_ratings(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    min_doc_frequency: int = 10,
) -> DataFrame:
    """Infer line labels for `fit_line_model` from a sample of at most `max_documents` rated documents.

    All lines of a low-quality document are boilerplate. So are lines of a good document that appear in at least
    `min_doc_frequency` distinct texts of the sample, such as headers, footers and notices.
    """
    ratings = sample_training_rows(aggregate_ratings(labels), max_documents, "doc_id")
    texts = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(ratings), "doc_id"
    )
    distinct_texts = (
        texts.groupBy("text")
        .agg(F.min("good").alias("good"))
        .withColumn("key", F.xxhash64("text"))
    )
    sample = materialize(distinct_texts)
    lines = sample.select(
        "key", "good", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "line", F.xxhash64("line")
    )
    doc_frequencies = lines.groupBy("line").agg(F.count_distinct("key").alias("texts"))
    label = F.struct(
        "number",
        (~F.col("good") | (F.col("texts") >= min_doc_frequency)).alias("label"),
    )
    labelled_df = (
        null_safe_join(lines, doc_frequencies, ["line"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(label)).alias("lines"))
    )
    return sample.join(labelled_df, "key").select(
        "text", F.col("lines.label").alias("boilerplate")
    )


class _TextLayout:
    """The words and non-blank lines of a batch of texts."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.words = texts.words()
        self.word_hashes = texts.hashes(self.words)
        lines = texts.lines()
        self.lines = texts.select(lines, _count_within(self.words.starts, lines) > 0)
        line_keys = offsets_to_row_indices(self.lines.offsets) << 32 | texts.codes(
            self.lines
        )
        _, first_indices, inverse, counts = np.unique(
            line_keys, return_index=True, return_inverse=True, return_counts=True
        )
        self.is_repeat = first_indices[inverse] != np.arange(len(inverse))
        self.has_copy = counts[inverse] > 1

    def measures(self, model: LinearChainCRF) -> pa.StructArray:
        words, lines = self.words, self.lines
        is_boilerplate = model.decode(self.features(), lines.offsets)
        line_bytes = lines.ends - lines.starts
        content_bytes = row_sums(line_bytes * ~is_boilerplate, lines.offsets)
        columns = {
            "n_words": np.diff(words.offsets),
            "word_chars": row_sums(words.ends - words.starts, words.offsets)
            - self._per_text(_UTF8_CONTINUATIONS),
            "n_symbols": self._per_text(SYMBOLS),
            "n_dup_lines": row_sums(self.is_repeat, lines.offsets),
            "n_repeat_words": self._repeated_words(),
            "content_share": content_bytes
            / np.maximum(row_sums(line_bytes, lines.offsets), 1),
            "boilerplate": to_list_array(is_boilerplate, lines.offsets),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def features(self) -> np.ndarray:
        """Return a boolean feature matrix with one row per line. All features are language-independent."""
        lines, data = self.lines, self.texts.data
        line_indices = np.arange(len(lines.starts))
        row_indices = offsets_to_row_indices(lines.offsets)
        word_counts = _count_within(self.words.starts, lines)
        repeats_previous = ~run_start_mask(self.word_hashes)
        repeats_previous[np.searchsorted(self.words.starts, lines.starts)] = False
        shares = [
            _count_within(self._places(SYMBOLS), lines) / word_counts,
            _count_within(self.words.starts[repeats_previous], lines) / word_counts,
            *(
                _count_within(self._places(char_class.encode()), lines)
                / (lines.ends - lines.starts)
                for char_class in (
                    string.ascii_uppercase,
                    string.digits,
                    string.punctuation,
                )
            ),
        ]
        columns = [
            np.ones(len(line_indices), bool),
            line_indices == lines.offsets[row_indices],
            line_indices == lines.offsets[row_indices + 1] - 1,
            self.is_repeat,
            self.has_copy,
            np.isin(data[lines.ends - 1], _SENTENCE_ENDS),
            np.isin(data[lines.starts], list(string.ascii_lowercase.encode())),
            *(word_counts > threshold for threshold in _WORD_COUNT_THRESHOLDS),
            *(share > threshold for share in shares for threshold in _SHARE_THRESHOLDS),
        ]
        return np.stack(columns, axis=1)

    def _repeated_words(self) -> np.ndarray:
        row_indices = offsets_to_row_indices(self.words.offsets)
        windows = window_hashes(self.word_hashes, REPEAT_WINDOW)
        starts = np.flatnonzero(
            row_indices[: len(windows)] == row_indices[REPEAT_WINDOW - 1 :]
        )
        window_keys = windows[starts] + row_indices[starts].view(np.uint64)
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeat_starts = starts[counts[inverse] > 1]
        span_starts, span_ends = merge_spans(
            repeat_starts, repeat_starts + REPEAT_WINDOW
        )
        deltas = np.zeros(len(row_indices) + 1, np.int8)
        deltas[span_starts], deltas[span_ends] = 1, -1
        return row_sums(np.cumsum(deltas[:-1], dtype=np.int8), self.words.offsets)

    def _places(self, target_bytes: bytes) -> np.ndarray:
        return np.flatnonzero(
            self.texts.translated(
                bytes(byte in target_bytes for byte in range(256))
            ).view(bool)
        )

    def _per_text(self, target_bytes: bytes) -> np.ndarray:
        return np.diff(np.searchsorted(self._places(target_bytes), self.texts.offsets))


def _count_within(positions: np.ndarray, spans: Spans) -> np.ndarray:
    return np.searchsorted(positions, spans.ends) - np.searchsorted(
        positions, spans.starts
    )
