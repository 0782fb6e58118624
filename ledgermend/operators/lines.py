"""Numbering and classification of text lines stored as (`file_name`, `byte_offset`, `line_text`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnotnull, lit, when

from ledgermend.functions.json_values import (
    json_has,
    json_is_object,
    json_text,
    with_parsed_json,
)
from ledgermend.functions.text import trim_whitespace
from ledgermend.operators.envelope import field_path
from ledgermend.operators.ordering import OrderedGroups, sum_before

VALID = "valid"
BLANK = "blank"
MALFORMED = "malformed"
BAD_SHAPE = "bad_shape"
UNKNOWN_ID = "unknown"

# Limits how much of a file is sorted in one window partition, regardless of file size.
SLICE_BYTES = 4 << 20


def group_lines_by_file(lines_df: DataFrame) -> OrderedGroups:
    """Group lines by file, ordered and sliced by byte offset."""
    slice_id = floor(col("byte_offset") / SLICE_BYTES)
    return OrderedGroups.sliced_by(lines_df, ["file_name"], ["byte_offset"], slice_id)


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add `line_no`, the 1-based line number within each file."""
    numbered_df = (
        group_lines_by_file(lines_df).annotate(line_no=sum_before(lit(1))).rows
    )
    return numbered_df.withColumn("line_no", col("line_no") + 1)


def request_id(document_col: str, text_col: str) -> Column:
    """Extract a parsed request's id as a string: 'unknown' if missing, null if it is JSON null."""
    path = field_path("request_id")
    return when(
        json_has(document_col, path), json_text(document_col, text_col, path)
    ).otherwise(UNKNOWN_ID)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add `request` (the trimmed line), its parsed `document`, `line_class` and `request_id`.

    A line is valid if it is a single JSON object whose header, if present, is also an object.
    Nothing else is validated, so requests with unknown or missing fields are sent unchanged.
    `request_id` is null for invalid lines.
    """
    parsed_df = with_parsed_json(
        lines_df.withColumn("request", trim_whitespace("line_text")),
        "document",
        "request",
    )
    header_path = "$.headerInfo"
    is_valid_request = json_is_object("document") & (
        json_is_object("document", header_path) | ~json_has("document", header_path)
    )
    line_class = (
        when(is_valid_request, VALID)
        .when(isnotnull("document"), BAD_SHAPE)
        .when(col("request") == "", BLANK)
        .otherwise(MALFORMED)
    )
    request_id_col = when(is_valid_request, request_id("document", "request"))
    return parsed_df.withColumns(
        {"line_class": line_class, "request_id": request_id_col}
    )


def is_valid() -> Column:
    """Return whether a classified line is a valid request."""
    return col("line_class") == VALID


def filter_valid_requests(lines_df: DataFrame) -> DataFrame:
    """Classify lines and keep only the valid requests."""
    return classify_lines(lines_df).where(is_valid())
