"""Strict string parsing. Invalid input becomes null instead of raising or being partially parsed."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from civiclake.schema import BIGINT, DEGREES, INT, TIME

# Spark's casts also accept '1.5', '2025' or 'NaN', so validate against these patterns before casting.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
    DEGREES: r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Random sentinel keys prevent JSON injection: input cannot close the wrapper document and forge another.
_OPENING = uuid.uuid4().hex[:12]
_CLOSING = uuid.uuid4().hex[:12]


def safe_cast_sql(text: str, data_type: DataType) -> str:
    """Build SQL that casts `text` to an integer, timestamp or coordinate, ignoring surrounding spaces.

    Coordinates are cast via a 32-bit float, so 40.7128 is stored as 40.7127991.
    """
    value = f"try_cast({text} AS FLOAT)" if data_type == DEGREES else text
    return rf"if({text} RLIKE r'\A *{TYPE_PATTERNS[data_type]} *\z', try_cast({value} AS {data_type.simpleString()}), NULL)"


def parse_json_strict(text: Column, ddl_type: str) -> Column:
    """Parse `text` as exactly one well-formed JSON value of the given type, or return null.

    Plain `from_json` ignores trailing text, accepts an object as a single-element array and returns
    partial results. Parsing the text inside a wrapper document detects all three cases.
    """
    document = F.concat(
        F.lit(f'{{"members":{{"{_OPENING}":'), text, F.lit(f',"{_CLOSING}":null}}}}')
    )
    parsed = F.from_json(
        document, f"members MAP<STRING, {ddl_type}>, corrupt STRING", _STRICT_JSON
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        is_valid = wrapper["corrupt"].isNull() & (
            F.map_keys(wrapper["members"]) == F.lit([_OPENING, _CLOSING])
        )
        return F.when(is_valid, F.map_values(wrapper["members"])[0])

    # Bind the parsed document to a lambda variable so that repeated references do not parse it again.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object."""
    return parse_json_strict(text, "STRUCT<unused: STRING>").isNotNull()


def quote_json_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote numeric values of the given JSON fields so the parser does not normalize them (1.50 to 1.5)."""
    number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    return F.regexp_replace(
        text,
        rf'("(?:{"|".join(field_names)})"\s*:\s*)({number_pattern})(?=\s*[,}}])',
        '$1"$2"',
    )
