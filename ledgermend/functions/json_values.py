"""Strict JSON parsing and typed accessors, evaluated entirely in the JVM.

Valid JSON is exactly one RFC 8259 value: no single quotes, NaN, duplicate keys or trailing text.
Documents are parsed as variants, so unknown or mistyped fields never affect other fields.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get_json_object,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    rlike,
    schema_of_variant,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = uuid.uuid4().hex

# Limits of Spark's JSON parser, and the input size above which a variant may overflow.
_MAX_DEPTH = 1_000
_MAX_NUMBER = 1_000
_MAX_KEY = 50_000
_MAX_STRING = 20_000_000
_MAX_BYTES = 32 << 20
_STRING_CHAR_PATTERN = r'(?:[^"\\]|\\.)'


def with_parsed_json(df: DataFrame, output_col: str, text: Column | str) -> DataFrame:
    """Parse `text` into the variant column `output_col`, which is null for invalid JSON.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a random sentinel as the second element. The sentinel ends up at that
    index only if the text was exactly one value.

    Text that may have been rejected only for exceeding a parser limit fails the job, because
    returning null would misclassify a valid request as malformed.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_single_value = try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    limit_error = raise_error(
        "a JSON text is too long or too deeply nested for Spark's parser"
    )
    value = when(is_single_value, json_at(output_col, "$[0]")).when(
        _exceeds_parser_limits(text), limit_error
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(df, output_col, wrapped), output_col, value
    )


def _exceeds_parser_limits(text: Column | str) -> Column:
    """Check whether text looks like JSON (valid tokens, equal bracket counts) but exceeds a limit."""
    without_strings = regexp_replace(text, f'"{_STRING_CHAR_PATTERN}*+"', "")
    brackets = translate(
        regexp_replace(without_strings, r"[^\[\]{}]++", ""), "{}", "[]"
    )
    looks_like_json = without_strings.rlike(
        r"\A(?:[\s\[\]{}:,\d.eE+-]++|true|false|null)*+\z"
    ) & (2 * length(replace(brackets, lit("]"))) == length(brackets))
    # After shallow subtrees are stripped, only deeply nested documents have many brackets left.
    shallow_levels = 16
    deep_brackets = regexp_replace(
        brackets, r"(?:\[" * shallow_levels + r"\])*+" * shallow_levels, ""
    )
    allowed_string = rf'"{_STRING_CHAR_PATTERN}{{0,{_MAX_KEY}}}+"|"{_STRING_CHAR_PATTERN}{{0,{_MAX_STRING}}}+"(?!\s*+:)'
    exceeds_limit = (
        (length(deep_brackets) >= 2 * (_MAX_DEPTH - shallow_levels))
        | without_strings.rlike(rf"(?<![\d.eE+-])[\d.eE+-]{{{_MAX_NUMBER + 1}}}")
        | rlike(text, lit(rf'\A(?:[^"]++|{allowed_string})*+"'))
        | (octet_length(text) > _MAX_BYTES)
    )
    return (octet_length(text) > _MAX_NUMBER) & looks_like_json & exceeds_limit


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but never
    inlines through a generator.
    """
    return df.withColumn(output_col, explode(array(expr)))


def json_at(document: Column | str, path: str) -> Column:
    """Return the variant at `path`. A missing path yields SQL null; a JSON null does not."""
    if path == "$":
        return col(document) if isinstance(document, str) else document
    return try_variant_get(document, path, "variant")


def json_has(document: Column | str, path: str) -> Column:
    """Check whether `path` exists, regardless of its value."""
    return json_at(document, path).isNotNull()


def json_is_not_null(document: Column | str, path: str) -> Column:
    """Check whether `path` exists and its value is not JSON null."""
    return try_variant_get(document, path, "string").isNotNull()


def json_is_object(document: Column | str, path: str = "$") -> Column:
    """Check whether the value at `path` is an object."""
    return try_variant_get(document, path, "struct<>").isNotNull()


def json_string(document: Column | str, path: str = "$") -> Column:
    """Return the string at `path`, or null for any other type."""
    value = json_at(document, path)
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(document: Column | str, path: str = "$") -> Column:
    """Return the number at `path` as a double, or null for other types, including quoted numbers."""
    value = json_at(document, path)
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def json_text(document: Column | str, raw_json: Column | str, path: str) -> Column:
    """Return the value at `path` as text: strings unquoted, null for JSON null, else compact JSON.

    Variants drop a trailing `.0`, which is restored here. They also sort keys and shorten very long
    numbers, so those rare values are read from `raw_json`, the document's source text.
    """
    value = json_at(document, path)
    as_string = value.cast("string")
    value_type = schema_of_variant(value)
    zero_fraction = when(as_string.try_cast("bigint").isNull(), "").otherwise(".0")
    return (
        when(value_type.isin("STRING", "BIGINT", "BOOLEAN", "VOID"), as_string)
        .when(value_type.startswith("DECIMAL"), concat(as_string, zero_fraction))
        .when(value.isNotNull(), get_json_object(raw_json, path))
    )


def json_shape(text: Column | str) -> Column:
    """Mask the values in valid JSON: strings become empty and numbers become 0. Keys are kept."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"'
    # \G anchors each match to the end of the previous one, so no match starts inside a string.
    strings_masked = regexp_replace(
        text, rf'\G((?:[^"]++|{string_pattern}\s*+:)*+){string_pattern}', '$1""'
    )
    return regexp_replace(
        strings_masked, rf'\G((?:[^"\d-]++|{string_pattern})*+)[\d.eE+-]++', r"$1\0"
    )
