"""Parse review lines as Python literals, preserving quotes and decoding escape sequences.

Most lines are *simple*: they differ from JSON only in their single quotes and unquoted ``True``/``False`` flags.
Spark parses those natively, and only the rest fall back to a Python UDF.
"""

import ast
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, from_json, regexp_replace, when
from pyspark.sql.pandas.types import to_arrow_type

from scorepath.plans.evaluation import with_columns_once
from scorepath.plans.sizing import repartition_small_scan
from scorepath.reviews.records import (
    RECOMMEND_FIELD,
    get_valid_records,
    explode_reviews,
    parse_recommend_flag,
)
from scorepath.sources.schemas import REVIEW_SCHEMA, REVIEW_RECORD_SCHEMA

_SCALAR_TYPES = (str, bool, int, float, type(None))

# Grammar for simple lines. It only allows escapes that Python and Spark's JSON parser decode identically,
# and no string can contain text that looks like an unquoted ``recommend`` entry.
_ESCAPE_PATTERN = r"""\\[\\'"nrt]"""
_STRING_PATTERN = rf"""(?:'(?:[^'\\\x00-\x1f]++|{_ESCAPE_PATTERN})*+'|"(?:[^'"\\\x00-\x1f]++|'(?!: )|{_ESCAPE_PATTERN})*+")"""
_REVIEW_ENTRY_PATTERN = (
    rf"(?:'\w++': {_STRING_PATTERN}|'{RECOMMEND_FIELD}': (?:True|False))"
)
_REVIEW_PATTERN = rf"\{{{_REVIEW_ENTRY_PATTERN}(?:, {_REVIEW_ENTRY_PATTERN})*+\}}"
_RECORD_ENTRY_PATTERN = rf"(?:'(?!reviews')\w++': {_STRING_PATTERN}|'reviews': \[(?:{_REVIEW_PATTERN}(?:, {_REVIEW_PATTERN})*+)?+\])"
_SIMPLE_LINE_PATTERN = (
    rf"\A\{{{_RECORD_ENTRY_PATTERN}(?:, {_RECORD_ENTRY_PATTERN})*+\}}\z"
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_literal_reviews(lines: DataFrame) -> DataFrame:
    """Return one row per review, with a boolean ``recommend``, from lines holding a single valid record literal."""
    record_type = to_arrow_type(REVIEW_RECORD_SCHEMA)

    @arrow_udf(REVIEW_RECORD_SCHEMA)
    def parse_records_udf(batch: pa.Array) -> pa.Array:
        with warnings.catch_warnings():
            warnings.simplefilter(
                "ignore"
            )  # Python keeps invalid escape sequences as is, but warns about them
            return pa.array(
                [parse_literal_record(text) for text in batch.to_pylist()], record_type
            )

    line, is_simple = col("line"), col("plain")
    record = when(is_simple, _parse_simple_record(line)).otherwise(
        parse_records_udf(when(~is_simple, line))
    )
    parsed = with_columns_once(
        with_columns_once(
            repartition_small_scan(lines), {"plain": is_simple_line(line)}
        ),
        {"record": record},
    )
    return explode_reviews(get_valid_records(parsed)).withColumn(
        RECOMMEND_FIELD, parse_recommend_flag()
    )


def is_simple_line(line: Column) -> Column:
    """Return whether a line can be parsed without the Python UDF."""
    return line.rlike(_SIMPLE_LINE_PATTERN)


def _parse_simple_record(line: Column) -> Column:
    quoted = regexp_replace(line, f"('{RECOMMEND_FIELD}': )(True|False)", "$1'$2'")
    return from_json(quoted, REVIEW_RECORD_SCHEMA, {"allowSingleQuotes": "true"})


def parse_literal_record(line: str | None) -> dict | None:
    """Parse a line into a record, or return ``None`` if it is invalid. The input is never executed."""
    if not (source := (line or "").strip()):
        return None
    try:
        node = ast.parse(source, mode="eval").body
        if "#" in source and ast.get_source_segment(source, node) != source:
            return None
        record = _validate_type(_parse_literal_node(node), dict)
        reviews = _validate_type(record.get("reviews"), (list, type(None))) or []
        return {
            "user_id": _normalize_surrogates(record.get("user_id")),
            "user_url": _normalize_surrogates(record.get("user_url")),
            "reviews": [_review(_validate_type(review, dict)) for review in reviews],
        }
    except (SyntaxError, ValueError, TypeError, RecursionError, MemoryError):
        return None


def _review(review: dict) -> dict:
    text_fields = {
        name: _normalize_surrogates(review.get(name))
        for name in REVIEW_SCHEMA.names
        if name != RECOMMEND_FIELD
    }
    raw_flag = review.get(RECOMMEND_FIELD)
    return {
        **text_fields,
        RECOMMEND_FIELD: (
            _normalize_surrogates(str(raw_flag))
            if isinstance(raw_flag, (bool, str))
            else None
        ),
    }


def _parse_literal_node(node: ast.expr | None):
    """Evaluate a node like ``ast.literal_eval``, but reject tuples, sets, bytes and complex numbers."""
    if isinstance(node, ast.Dict):
        return {
            _parse_literal_node(key): _parse_literal_node(value)
            for key, value in zip(node.keys, node.values)
        }
    if isinstance(node, ast.List):
        return [_parse_literal_node(element) for element in node.elts]
    return _validate_type(
        node.value if isinstance(node, ast.Constant) else ast.literal_eval(node),
        _SCALAR_TYPES,
    )


def _normalize_surrogates(value) -> str | None:
    if value is None or _validate_type(value, str).isascii():
        return value
    # Combine escaped surrogate pairs into single code points, since UTF-8 cannot encode surrogates.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _validate_type(value, expected_type):
    if not isinstance(value, expected_type):
        raise TypeError(f"Unexpected {type(value).__name__}")
    return value
