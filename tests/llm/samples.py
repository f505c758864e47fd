"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve é ñ ß".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "A  b c\x0bd\x1ce\n\n",
    "水漏れ 🌳 é\x00",
    "ab " * 4000,
    "x" * 5000,
]
# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "block digest kept key row n_tokens component_id good weight words m path piece copy _1".split()


def words(dice: random.Random, count: int) -> list[str]:
    return [
        "".join(dice.choices(SYLLABLES, k=dice.randint(1, 3))) for _ in range(count)
    ]


def prose(dice: random.Random, lines: int = 4) -> str:
    return "\n".join(
        " ".join(words(dice, dice.randint(12, 40))).capitalize() + "."
        for _ in range(lines)
    )


def junk(dice: random.Random, lines: int = 4) -> str:
    add_noise = dice.choice(
        [
            lambda w: w + "$$$",
            lambda w: w.upper() + "!!",
            lambda w: w + " |",
            lambda w: f"{w} {w} {w}",
        ]
    )
    return "\n".join(
        " ".join(map(add_noise, words(dice, dice.randint(12, 40))))
        for _ in range(lines)
    )


def apply_random_edits(dice: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = dice.randrange(len(tokens) + 1)
        tokens[index : index + 1] = words(dice, dice.choice([0, 1, 1, 2]))
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a `documents` DataFrame from (doc_id, text) tuples, filling in the remaining columns."""
    schema = {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source"], pa.string()),
        "n_chars": pa.int64(),
    }
    records = [
        dict(
            zip(
                schema, (doc_id, text, None, text and "src", text and len(text) or None)
            )
        )
        for doc_id, text in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(schema))
    ).coalesce(3)


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.builders.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def has_no_python_udfs(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return not any(node in plan for node in ("Python", "Pandas", "Arrow"))
