"""Detect and redact credentials using only built-in Spark expressions.

A high-recall regex extracts candidates: long tokens, assigned values, passwords in URLs and private keys.
Most of them are words, digests, ids or placeholders. A random forest trained on labelled findings filters out
these false positives based on length, character class transitions, dictionary coverage, the document's path and
the surrounding words (Saha et al., "Secrets in Source Code: Reducing False Positives Using Machine
Learning", 2020). Each text is scanned in full within its own row, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.corpus import evaluate_once, null_to_empty, sample_training_rows
from civiclake.llm.forest import Forest
from civiclake.session import materialize

CONTEXT_CHARS = 48

_CREDENTIAL_WORD = (
    r"(?i:secret|token|pass(?:word|wd|phrase)?|pwd|key|auth|bearer|credentials?)"
)
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_QUOTED_VALUE = r"""(?<=[=:]["']|[=:] ["'])[^\s"']++(?=["'])"""
_PADDING = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
# If a value contains a nested candidate, match that one instead, unless the value is assigned to a credential name.
_AFTER_CREDENTIAL = (
    rf"""(?<={_CREDENTIAL_WORD}["']?{_PADDING}[=:]{_PADDING})(?![\w+:]{{1,32}}//)"""
)
_HOLDS_NO_CANDIDATE = r"""(?![^\s"']*?(?:[=:]|[\w+/-]{16}))"""
_AFTER_SPACED_SIGN = rf"(?<=[=: \t][ \t]|[ \t]=)(?<=[=:]{_PADDING})(?:{_HOLDS_NO_CANDIDATE}|{_AFTER_CREDENTIAL})"
_BARE_VALUE = r"""(?<=\w=)[^\s"'&;,=][^\s"'&;,]{5,}+"""
# YAML- and INI-style values, where only a trailing separator ends the value.
_SPACED_VALUE = rf"""{_AFTER_SPACED_SIGN}(?!=)[^\s"']{{5,}}[^\s"';,]"""
_URL_PASSWORD = r"(?<=\w:)[^\s/:@]{6,}+(?=@\w)"
# Includes dot-separated parts and base64 padding, unless the trailing equals sign is an assignment.
_LONG_TOKEN = r"""[\w+/-]{16,}+(?:(?:\.[\w-]{12,}+){0,2}={0,2}(?!(?<==)[\w"']))?"""
# The two leading lookarounds cheaply rule out nearly every position in ordinary text.
_CANDIDATE = (
    r"""(?<![\w+/-])(?=[^\s"']{6})"""
    rf"(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|{_BARE_VALUE}|{_SPACED_VALUE}|{_URL_PASSWORD}|{_LONG_TOKEN})"
)
# Prefixes of common token issuers and key formats.
_ISSUER = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k[-_]|xox[abprs]-|hf_|eyJ|-----BEGIN)"
_CREDENTIAL_NAME = rf"(?i){_CREDENTIAL_WORD}[^a-z0-9]*$|://\w+:$"
_HARMLESS_NAME = r"(?i)(?:sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|uuid|(?<![a-z])id)[^a-z0-9]*$"
_EXAMPLE_WORD = (
    r"(?i)example|sample|dummy|placeholder|your|change.?me|redacted|xxxx|\$\{|\{\{"
)
_TEST_PATH = r"(?i)(?:^|[/_.-])(?:tests?|docs?|examples?|fixtures?|readme)(?:$|[/_.-])"
_SETTINGS_PATH = (
    r"(?i)\.env|config|settings|credentials|secrets|\.(?:ya?ml|ini|properties|pem)$"
)


class SecretScanner(NamedTuple):
    """Classifies a candidate as a secret if the fraction of trees voting for it is at least `threshold`."""

    forest: Forest
    dictionary: Sequence[str]
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 50_000,
        dictionary_size: int = 800,
        trees: int = 25,
        depth: int = 9,
    ) -> SecretScanner:
        """Train on a sample of at most `max_findings` rows of `findings` (value, before, after, path, is_secret).

        The dictionary is built from the most frequent context words. Null strings are treated as empty, and findings
        with no value or label are dropped. Raises ValueError unless the sample contains both labels.
        """
        text_columns = [
            null_to_empty(name).alias(name)
            for name in ("value", "before", "after", "path")
        ]
        labelled = findings.filter("is_secret IS NOT NULL AND value <> ''").select(
            *text_columns, "is_secret"
        )
        sample = materialize(
            sample_training_rows(labelled, max_findings, *labelled.columns)
        )
        if sample.select("is_secret").distinct().count() < 2:
            raise ValueError("training needs both true and false findings")
        context = F.lower(F.concat_ws(" ", "before", "after"))
        words = sample.select(
            F.explode(F.regexp_extract_all(context, F.lit("[a-z]{3,}"), 0)).alias(
                "word"
            )
        )
        top_words = (
            words.groupBy("word")
            .count()
            .orderBy(F.desc("count"), "word")
            .limit(dictionary_size)
        )
        dictionary = [row.word for row in top_words.collect()]
        features = _build_features(
            *map(F.col, ("value", "before", "after", "path")), dictionary
        )
        examples = sample.select(
            features.alias("features"), F.col("is_secret").alias("label")
        )
        return cls(Forest.fit(materialize(examples), trees, depth), dictionary)

    def findings(self, documents: DataFrame, path_col: str = "source") -> DataFrame:
        """Return one row per secret: `doc_id`, `start` and `length` in code points, `score` and `sha256`.

        The secret itself is not returned. Null and empty texts yield no findings, a null path is treated as empty,
        duplicate rows each get their own findings, and other columns are ignored.
        """
        pieces = F.posexplode_outer(
            self._pieces(F.col("text"), null_to_empty(path_col))
        ).alias("number", "piece")
        scanned = documents.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), "text", path_col
        )
        scanned = scanned.select("doc_id", "row", pieces)
        # Materialize because a retried task could generate different row ids.
        candidates = materialize(
            scanned.filter("piece.value IS NOT NULL").selectExpr(
                "* EXCEPT (piece)",
                "length(piece.gap) AS gap",
                "bigint(length(piece.value)) AS length",
                "piece.score",
                "sha2(piece.value, 256) AS sha256",
            )
        )
        end_offset = F.sum(F.col("gap") + F.col("length")).over(
            Window.partitionBy("row").orderBy("number")
        )
        spans = candidates.select(
            "doc_id",
            (end_offset - F.col("length")).alias("start"),
            "length",
            "score",
            "sha256",
        )
        return spans.filter(F.col("score") >= self.threshold)

    def redact(
        self, documents: DataFrame, path_col: str = "source", mask: str = "[REDACTED]"
    ) -> DataFrame:
        """Replace each secret in `text` with `mask`, preserving all rows and columns. Null text stays null."""

        def redact_piece(piece: Column) -> Column:
            return F.concat_ws(
                "",
                piece.gap,
                F.when(piece.score >= self.threshold, mask).otherwise(piece.value),
            )

        pieces = self._pieces(F.col("text"), null_to_empty(path_col))
        return documents.withColumn(
            "text",
            F.coalesce(F.array_join(F.transform(pieces, redact_piece), ""), "text"),
        )

    def _pieces(self, text: Column, path: Column) -> Column:
        """Split `text` into structs of preceding text (`gap`), candidate `value` and `score`; null if no candidates."""

        def score_candidate(values: Column, gaps: Column, index: Column) -> Column:
            # Include the previous candidate: a long name matches too, but is still context for its assigned value.
            before = F.concat_ws("", F.get(values, index - 1), gaps[index])
            return self.forest.vote(
                _build_features(
                    values[index], before, gaps[index + 1], path, self.dictionary
                )
            )

        def build_pieces(values: Column, gaps: Column) -> Column:
            return F.transform(
                gaps,
                lambda gap, index: F.struct(
                    gap.alias("gap"),
                    F.get(values, index).alias("value"),
                    F.when(
                        index < F.size(values), score_candidate(values, gaps, index)
                    ).alias("score"),
                ),
            )

        def split_on_candidates(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                evaluate_once(
                    F.split(text, _CANDIDATE), lambda gaps: build_pieces(values, gaps)
                ),
            )

        return evaluate_once(
            F.regexp_extract_all(text, F.lit(_CANDIDATE), 0), split_on_candidates
        )


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))
    length = F.length(value)

    def coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    features = [
        length,
        (F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1)
        / length,
        F.size(F.array_distinct(F.split(value, ""))),
        *map(
            coverage,
            (
                "[0-9]",
                "[A-Z]",
                "[^a-zA-Z0-9]",
                "[0-9a-fA-F]",
                _build_word_pattern(dictionary),
            ),
        ),
        value.rlike(_ISSUER),
        value.rlike(_EXAMPLE_WORD),
        path.rlike(_TEST_PATH),
        path.rlike(_SETTINGS_PATH),
        before.rlike(_CREDENTIAL_NAME),
        before.rlike(_HARMLESS_NAME),
        before.rlike(r"""[=:]\W{0,6}$"""),
        F.concat_ws(" ", before, after).rlike(_EXAMPLE_WORD),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _build_word_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for the lowercase `words`, grouped by two-letter prefix to limit backtracking."""
    sorted_words = sorted(words, key=lambda word: (word[:2], -len(word)))
    branches = (
        f"{prefix}(?:{'|'.join(word[2:] for word in group)})"
        for prefix, group in groupby(sorted_words, lambda word: word[:2])
    )
    return f"(?i){'|'.join(branches) or '(?!)'}"
