"""Strict parsers for untrusted text. Values that are invalid for their type become null."""

import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from tallywatch.functions.arrays import evaluate_once, let

# Accepted format for each type. Spark's casts alone would also accept " 7", "1.5d", "NaN" or "2024-1".
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]+\z",
    FractionalType: r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z",
    DateType: r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Keys placed before and after the input in its JSON envelope. They are random so input cannot forge an envelope.
_SENTINELS = [uuid.uuid4().hex[:12] for _ in range(2)]


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as an integer, finite decimal or valid ``yyyy-MM-dd`` date. Strings pass through unchanged."""
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            value = text.try_cast(data_type)
            is_finite = (
                F.abs(value) < math.inf if base_type is FractionalType else F.lit(True)
            )
            return F.when(text.rlike(pattern) & is_finite, value)
    return text.try_cast(data_type)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with a struct or array ``schema``, returning null for malformed JSON or a wrong top-level type.

    ``from_json`` alone turns truncated input into a struct of nulls, ignores trailing garbage and accepts
    an object as a single-element array. To catch these cases, the text is parsed as the first value of a two-entry
    map whose parsed keys must match the sentinels exactly. A field of the wrong type becomes null without
    affecting other fields.

    The result is wrapped in ``evaluate_once``, so it must be a top-level expression in a ``select`` or ``withColumn``.
    """
    start_key, end_key = _SENTINELS
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"sealed":{{"{start_key}":'), text, F.lit(f',"{end_key}":null}}}}')
        ),
        f"sealed map<string, {schema}>, flawed string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed["sealed"]) == F.lit(_SENTINELS)
        is_valid_json = parsed["flawed"].isNull() | F.try_parse_json(text).isNotNull()
        return F.when(has_expected_keys & is_valid_json, parsed["sealed"][start_key])

    return evaluate_once(let(envelope, extract_payload))
