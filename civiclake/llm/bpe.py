"""Byte-level BPE encoding and decoding as column expressions.

They need no shuffle, and only the vocabulary is broadcast. A task cuts its texts into pieces, encodes each
distinct piece once by `bpe_prefixes`, and spreads the ids back over the texts.
"""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from civiclake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from civiclake.llm.bpe_pieces import PreTokenizer
from civiclake.llm.bpe_prefixes import PrefixEncoder
from civiclake.llm.texts import Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_CHUNK_BYTES = 6 << 20
# Bytes that a byte-level vocabulary spells as themselves; the others are numbered on from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairTokenizer:
    """A byte-level BPE vocabulary in the JSON format of the `tokenizers` library, with the same ids.

    `path` is read where the job is submitted; it defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            vocabulary = _parse_vocabulary(json.load(file))
        self.special_ids: dict[str, int] = vocabulary["specials"]
        self._shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(self, text: Column | str) -> Column:
        """The ids of a whole text, none added. Null gives none; a special token's string gives its id."""
        encoder = self._per_worker(_Encoder)

        def encode(texts: pa.Array) -> pa.Array:
            return encoder().encode(texts)

        return F.arrow_udf(encode, "ARRAY<INT>")(text)

    def count(self, text: Column | str) -> Column:
        """The size of `encode(text)`, without handing the ids to Spark."""
        encoder = self._per_worker(_Encoder)

        def count(texts: pa.Array) -> pa.Array:
            return encoder().encode(texts).value_lengths().cast(pa.int64())

        return F.arrow_udf(count, "BIGINT")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of an array of ids. Null arrays, null ids and unknown ids give nothing, broken UTF-8 U+FFFD."""
        decoder = self._per_worker(_Decoder)

        def decode(rows: pa.Array) -> pa.Array:
            return decoder().decode(rows)

        return F.arrow_udf(decode, "STRING")(ids)

    def _per_worker(self, build: type):
        """Build a helper once in each Python worker, which keeps a broadcast value from task to task."""
        shared = self._shared

        def helper():
            if build.__name__ not in shared.value:
                shared.value[build.__name__] = build(shared.value["vocabulary"])
            return shared.value[build.__name__]

        return helper


def _parse_vocabulary(definition: dict) -> dict:
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        (model["type"], splitter.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    to_bytes = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100))
    return {
        "spellings": {
            token: spelling.translate(to_bytes).encode("latin-1")
            for spelling, token in ids.items()
        },
        "merges": np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ),
        "specials": {token["content"]: token["id"] for token in added},
    }


class _Encoder:
    def __init__(self, vocabulary: dict):
        self._specials = {
            content.encode(): token for content, token in vocabulary["specials"].items()
        }
        self._cutter = PreTokenizer(self._specials)
        self._prefixes = PrefixEncoder(vocabulary["spellings"], vocabulary["merges"])

    def encode(self, column: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._encode_texts(texts)
                for texts in Texts.of(column).portions(_CHUNK_BYTES)
            ]
        )

    def _encode_texts(self, texts: Texts) -> pa.ListArray:
        cuts = self._cutter.cuts(texts)
        pieces = pack_binary(texts.data, cuts).dictionary_encode()
        encoded = pack_binary(*self._prefixes.encode(Texts.of(pieces.dictionary)))
        special = pc.index_in(
            pieces.dictionary, pa.array(list(self._specials), pa.large_binary())
        )
        special_ids = pack_binary(
            np.array(list(self._specials.values()), np.int32),
            np.arange(len(self._specials) + 1),
        )
        ids, offsets = unpack_binary(
            pc.coalesce(special_ids.take(special), encoded).take(pieces.indices),
            np.int32,
        )
        return to_list_array(ids, offsets[np.searchsorted(cuts, texts.offsets)])


class _Decoder:
    def __init__(self, vocabulary: dict):
        known = vocabulary["spellings"] | {
            token: text.encode() for text, token in vocabulary["specials"].items()
        }
        self._unknown = max(known) + 1
        self._bytes = pa.array(
            [known.get(token, b"") for token in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        data, offsets = unpack_binary(
            self._bytes.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        texts = pack_binary(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_numpy(False)],
            pa.string(),
        )
