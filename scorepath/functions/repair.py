"""Convert Python dict literals to JSON and parse the result strictly."""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def normalize_quotes(line: Column) -> Column:
    """Replace all single quotes, including apostrophes, with double quotes."""
    return replace(line, lit("'"), lit('"'))


def requote_text_field(line: Column, field: str) -> Column:
    """Replace double quotes with apostrophes inside each value of a free-text ``field``.

    A value runs from ``"field": "`` to the next ``"}``, so the field must be the last in its object. Unterminated
    values are left unchanged.
    """
    value_start = f'"{re.escape(field)}": "(?=.*?"\\}})'
    after_previous_quote = r"\G(?!\A)"
    return regexp_replace(
        line, f'(?s)((?:{after_previous_quote}|{value_start})[^"]*+)"(?!\\}})', "$1'"
    )


def quote_bare_value(line: Column, field: str) -> Column:
    """Quote each unquoted value of ``field``, such as Python's ``True``, that is followed by a comma."""
    return regexp_replace(line, f'("{re.escape(field)}":) ([^",]++),', '$1"$2",')


def escape_backslashes(line: Column) -> Column:
    """Escape every backslash so that invalid JSON escape sequences are preserved as literal text."""
    return replace(line, lit("\\"), lit("\\\\"))


def repair_line(line: Column, text_field: str, bare_field: str) -> Column:
    """Apply all three quote repairs in order. The result is usually, but not always, valid JSON."""
    return quote_bare_value(
        requote_text_field(normalize_quotes(line), text_field), bare_field
    )


def parse_strict_json(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct, returning null unless it is exactly one JSON object matching ``schema``.

    Missing keys are null and extra keys are ignored. Plain ``from_json`` is more permissive: it ignores content
    after the first object, returns partial results for malformed records and coerces any value to a string.
    """
    # Wrap the record in an array with a sentinel, which is the second element only if there is no trailing content.
    # The array's key and the sentinel are the input's own hash, so the input cannot spoof either.
    sentinel = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"lists":{"'),
        sentinel,
        lit('":['),
        text,
        lit(',{"_end":"'),
        sentinel,
        lit('"}]}}'),
    )
    lists_type = MapType(
        StringType(),
        ArrayType(StructType([*schema, StructField("_end", StringType())])),
    )
    envelope_schema = StructType(
        [StructField("lists", lists_type), StructField("corrupt", StringType())]
    )
    parsed = from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    items = try_element_at(parsed["lists"], sentinel)
    record = get(items, 0).dropFields("_end")
    is_well_formed = (
        parsed["corrupt"].isNull()
        & (array_size(items) == 2)
        & (get(items, 1)["_end"] == sentinel)
    )
    return when(
        is_well_formed
        & _string_fields_are_valid(text, record, schema)
        & _arrays_have_no_nulls(text, record, schema),
        record,
    )


def _arrays_have_no_nulls(text: Column, record: Column, schema: StructType) -> Column:
    no_nulls = lit(True)
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            no_nulls &= coalesce(
                forall(record[field.name], lambda element: element.isNotNull()),
                lit(True),
            )
    return ~text.contains("null") | no_nulls


def _string_fields_are_valid(
    text: Column, record: Column, schema: StructType
) -> Column:
    """Check that no string field holds a number, array or object. Only lines flagged by a regex are reparsed."""
    field_pattern = "|".join(re.escape(name) for name in _string_field_names(schema))
    needs_reparse = text.rlike(f'"(?:{field_pattern})"\\s*+:\\s*+[^"n]')
    json_options = {"ignoreNullFields": "false"}
    variant_record = from_json(text, _strings_to_variants(schema))
    return ~needs_reparse | (
        to_json(variant_record, json_options) == to_json(record, json_options)
    )


def _string_field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _string_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if isinstance(field.dataType, StringType)
                else _string_field_names(field.dataType)
            )


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_to_variants(field.dataType))
                for field in data_type
            ]
        )
    return VariantType() if isinstance(data_type, StringType) else data_type
