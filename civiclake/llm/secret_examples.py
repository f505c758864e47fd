"""Synthetic labelled findings to bootstrap a `SecretScanner` until a team has triaged findings of its own.

All credentials here are randomly generated and grant no access. Both secrets and harmless look-alikes are given
context words and paths sampled from the corpus, so the forest learns what its ordinary text looks like.
"""

import base64
import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.corpus import null_to_empty, sample_training_rows
from civiclake.session import materialize

_ALPHANUMERIC = string.ascii_letters + string.digits
# Widely used token formats, as (prefix, suffix alphabet, suffix length).
_TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _ALPHANUMERIC + "-_", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
]
_CREDENTIAL_NAMES = [
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "access_token",
    "auth",
    "SECRET_KEY",
]
_PASSWORD_NAMES = ["password", "passwd", "DB_PASSWORD", "pwd", "passphrase"]
_DIGEST_NAMES = [
    "commit",
    "sha256",
    "sha1",
    "md5",
    "checksum",
    "etag",
    "digest",
    "revision",
    "request_id",
]
_PLACEHOLDERS = [
    "your_api_key_here",
    "x" * 24,
    "changeme",
    "${ACCESS_TOKEN}",
    "{{secret}}",
    "[REDACTED]",
    "********",
]
_SIGNS_AND_QUOTES = [
    (" = ", '"'),
    (" = ", "'"),
    ("=", ""),
    (": ", '"'),
    ('": ', '"'),
    (": ", ""),
]
_PATHS = [
    "src/client.py",
    "config/settings.yaml",
    ".env",
    "docs/setup.md",
    "tests/test_login.py",
    "notes.txt",
    "",
]
_PLAIN_WORDS = "the and for with from this that user file name value server request message configuration".split()


def generate_synthetic_findings(
    documents: DataFrame,
    path_col: str = "source",
    count: int = 6000,
    max_documents: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Generate `count` synthetic findings (value, before, after, path, is_secret), a third of which are secrets.

    Context is drawn from at most `count` words, sampled from at most `max_documents` rows of `documents`.
    A few English words serve as a fallback if the corpus is empty.
    """
    sample = sample_training_rows(
        documents.select("doc_id", "text", null_to_empty(path_col).alias("path")),
        max_documents,
        "doc_id",
    )
    words = materialize(sample).select(
        "doc_id", "path", F.posexplode(F.split("text", r"\s+")).alias("place", "word")
    )
    word_rows = sample_training_rows(
        words.filter(F.col("word").rlike(r"^\D{1,40}$")), count, "doc_id", "place"
    ).collect()
    generator = _FindingGenerator(
        [row.word for row in word_rows] + _PLAIN_WORDS,
        [row.path for row in word_rows] or _PATHS,
        seed,
    )
    findings = [generator.finding(is_secret=i % 3 == 0) for i in range(count)]
    return documents.sparkSession.createDataFrame(pa.Table.from_pylist(findings))


class _FindingGenerator:
    def __init__(self, words: Sequence[str], paths: Sequence[str], seed: int):
        self._words = words
        self._plain = [
            word.lower() for word in words if word.isascii() and word.isalpha()
        ]
        self._paths = paths
        self._random = random.Random(seed)

    def finding(self, is_secret: bool) -> dict:
        choice = self._random.choice
        prefix, value, suffix = self._secret() if is_secret else self._look_alike()
        return {
            "value": value,
            "before": self._prose() + choice(" \n") + prefix,
            "after": suffix + choice(" \n") + self._prose(),
            "path": choice(choice([self._paths, _PATHS])),
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str, str]:
        choice = self._random.choice
        prefix, alphabet, length = choice(_TOKEN_FORMATS)
        api_token = prefix + self._drawn(alphabet, length)
        jwt = ".".join(
            part_prefix + self._drawn(_ALPHANUMERIC + "-_", 36)
            for part_prefix in ("eyJ", "eyJ", "")
        )
        password = choice(
            [
                self._drawn(_ALPHANUMERIC + "!#%*", choice(range(8, 24))),
                self._joined("", 6) + "73!",
            ]
        )
        private_key = f"-----BEGIN PRIVATE KEY-----\n{self._base64(choice([48, 600]))}\n-----END PRIVATE KEY-----"
        return choice(
            [
                ("", choice([api_token, api_token, jwt, private_key]), ""),
                self._assigned(choice(_CREDENTIAL_NAMES), api_token),
                self._assigned(choice(_CREDENTIAL_NAMES), self._hex()),
                self._assigned(choice(_CREDENTIAL_NAMES), self._opaque()),
                self._assigned(choice(_PASSWORD_NAMES), password),
                (
                    choice(["Authorization: Bearer ", "token ", "key "]),
                    choice([self._opaque(), self._hex()]),
                    "",
                ),
                (f"postgres://{choice(self._plain)}:", password, "@db.invalid/main"),
            ]
        )

    def _look_alike(self) -> tuple[str, str, str]:
        choice = self._random.choice
        long_word = choice([str.lower, str.lower, str.capitalize, str.upper])(
            self._joined("", 16)
        )
        name = choice([str.lower, str.upper, str.title])(
            self._joined(choice("_-/"), 16)
        )
        number = self._drawn(string.digits, choice([16, 16, 19, 24]))
        identifier = str(uuid.UUID(int=self._random.getrandbits(128), version=4))
        plain_word = choice([str.lower, str.capitalize, str.upper])(
            self._joined("", 5)
        ) + choice(["", "", ".", ":", "!!"])
        version = ".".join(str(choice(range(30))) for _ in range(3)) + choice(
            ["", "-rc1", "-beta"]
        )
        email = f"{self._joined('.', 6)}{number[: choice(range(4))]}@{choice(self._plain)}.invalid"
        return choice(
            [
                ("", long_word, choice(["", ",", "."])),
                (
                    choice([choice(self._words), choice(_CREDENTIAL_NAMES) + " "]),
                    long_word,
                    "",
                ),
                (
                    "",
                    choice(
                        [
                            name,
                            self._joined(" ", 20).title().replace(" ", ""),
                            choice("-_") * 30,
                        ]
                    ),
                    "",
                ),
                ("", number, ""),
                (
                    "",
                    choice(
                        [
                            identifier,
                            self._hex(),
                            "-".join(self._drawn(string.digits, 4) for _ in range(4)),
                        ]
                    ),
                    "",
                ),
                (choice(_DIGEST_NAMES) + " ", self._hex(), ""),
                self._assigned(
                    choice(_DIGEST_NAMES),
                    choice([self._hex(), identifier, self._base64(32)]),
                ),
                self._assigned(
                    choice(_CREDENTIAL_NAMES + _PASSWORD_NAMES), choice(_PLACEHOLDERS)
                ),
                self._assigned(
                    choice(self._plain),
                    choice([name, self._joined(".", 6), number[:8]]),
                ),
                (
                    choice(_CREDENTIAL_NAMES + _PASSWORD_NAMES) + choice([": ", " = "]),
                    plain_word,
                    "",
                ),
                self._assigned(
                    choice(self._plain), choice([plain_word, version, email])
                ),
            ]
        )

    def _assigned(self, name: str, value: str) -> tuple[str, str, str]:
        operator, quote = self._random.choice(_SIGNS_AND_QUOTES)
        return (
            self._random.choice([name, name.upper()]) + operator + quote,
            value,
            quote,
        )

    def _prose(self) -> str:
        return " ".join(
            self._random.choices(self._words, k=self._random.choice([0, 8, 8, 8]))
        )

    def _joined(self, separator: str, min_length: int) -> str:
        text = self._random.choice(self._plain)
        while len(text) < min_length:
            text += separator + self._random.choice(self._plain)
        return text

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _hex(self) -> str:
        digits = self._random.randbytes(self._random.choice([16, 20, 32])).hex()
        return digits.upper() if self._random.random() < 0.2 else digits

    def _base64(self, num_bytes: int) -> str:
        return base64.b64encode(self._random.randbytes(num_bytes)).decode()

    def _opaque(self) -> str:
        size = self._random.randrange(16, 48)
        return self._random.choice(
            [self._drawn(_ALPHANUMERIC, size), self._base64(size)]
        )
