"""Locate decrypted email addresses stored in plaintext, so they can be protected or deleted.

Addresses are hashed in the task that reads them; plaintext is never shuffled, stored or returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get_json_object,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    when,
)

from ledgermend.functions.json_values import json_string, with_parsed_json
from ledgermend.functions.text import WHITE_SPACE, ascii_lower
from ledgermend.operators.joins import lookup_semi_join
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import write_table
from ledgermend.storage.workspace import materialize, new_folder_path

_FILE_KEY = ["store", "run_id", "file_name"]
_LOCATION_KEY = [*_FILE_KEY, "byte_offset", "response_id"]
# Word delimiters for a regex character class. A backslash that starts no escape also ends a word.
_SEPARATORS = WHITE_SPACE + r"""\"',:;<>()\[\]{}"""
# An ASCII-only class is a single table lookup, whereas each Unicode space adds another check.
_ASCII_SEPARATORS = "".join(filter(str.isascii, _SEPARATORS))


def locate_addresses(
    replies: DataFrame,
    line_tables: dict[str, DataFrame],
    responses: DataFrame,
    output_path: str,
) -> DataFrame:
    """Count, per file, the records that contain an address returned by the decryption service.

    `line_tables` maps store names to line tables. The location of every matching record is
    written to `output_path`.
    """
    null_bigint = lit(None).cast("bigint")
    text_dfs = [
        lines.select(
            lit(name), "run_id", "file_name", "byte_offset", null_bigint, "line_text"
        )
        for name, lines in line_tables.items()
    ]
    location_cols = lit("post_response"), "run_id", lit(""), null_bigint, "response_id"
    text_dfs.append(
        responses.select(*location_cols, explode(array("request", "response_body")))
    )
    records = reduce(DataFrame.union, text_dfs).toDF(*_LOCATION_KEY, "text")

    candidates = materialize(_extract_words_with_at_sign(records))
    matches = materialize(
        lookup_semi_join(
            candidates, _get_address_hashes(replies), ["address"]
        ).distinct()
    )
    locations = write_table(matches.select(*_LOCATION_KEY).distinct(), output_path)
    address_counts = matches.groupBy(*_FILE_KEY).agg(
        count_distinct("address").alias("addresses")
    )
    return (
        locations.groupBy(*_FILE_KEY)
        .agg(count("*").alias("records"))
        .join(address_counts, _FILE_KEY)
    )


def _hash_address(column: str) -> Column:
    return sha2(ascii_lower(column), 256).alias("address")


def _get_address_hashes(replies: DataFrame) -> DataFrame:
    values = array(json_string("reply", "$.decrypted"), json_string("reply", "$.data"))
    decrypted = with_parsed_json(replies, "reply", "reply_body").select(
        explode(values).alias("value")
    )
    return decrypted.where(col("value").contains("@")).select(_hash_address("value"))


def _extract_email_candidates(text: Column) -> Column:
    """Extract substrings between ASCII separators that contain a literal or escaped @.

    The result may include empty strings. Each match scans to the next @ and only then backtracks
    to a separator, so most characters are only compared with @. The final match consumes the
    remaining text, which avoids rescanning it.
    """
    unescaped = regexp_replace(text, r"(?<!\\)\\++u0040", "@")
    normalized = when(text.contains(r"\u0040"), unescaped).otherwise(text)
    seps = _ASCII_SEPARATORS
    pattern = rf"(?:[^@]*[{seps}])?+(?:([^{seps}@]*+@[^{seps}]*+)|[^@]*+)"
    return regexp_extract_all(normalized, lit(pattern), 1)


def _extract_words_with_at_sign(records: DataFrame) -> DataFrame:
    """Return the hash and location of each word that contains an @.

    Only candidates with an @ are decoded. An escape or a Unicode space may split them further.
    """
    text = col("text")
    collapsed = regexp_replace(text, r"\\++", r"\\")
    escaped = regexp_replace(collapsed, r"\\(?!u\p{XDigit}{4})", " ")
    decoded = get_json_object(concat(lit('["'), escaped, lit('"]')), "$[0]")
    # split() compiles its regex for every row, so skip it for the common case of unescaped ASCII.
    unsplit = array(text)
    has_non_ascii = octet_length(text) > length(text)
    parts = when(has_non_ascii, split(text, f"[{_SEPARATORS}]")).otherwise(unsplit)
    words = when(text.contains("\\"), split(decoded, rf"[{_SEPARATORS}\\]")).otherwise(
        unsplit
    )
    return (
        records.withColumn("text", explode(_extract_email_candidates(text)))
        .withColumn("text", explode(parts))
        .where(text.contains("@"))
        .withColumn("word", explode(words))
        .where(col("word").contains("@"))
        .select(*_LOCATION_KEY, _hash_address("word"))
    )


def locate_decrypted_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the request files, reports and logged calls that expose decrypted addresses."""
    tables = InputTables(spark, data_dir)
    line_tables = {
        name: tables.read(name) for name in ("request_line", "audit_report_line")
    }
    output_path = new_folder_path(spark, "exposed-records")
    return locate_addresses(
        tables.decrypt_replies, line_tables, tables.responses, output_path
    )
