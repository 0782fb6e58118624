"""Web pages as WARC records, with every payload stored only once."""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    equal_null,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from ledgermend.llm.arrays import let
from ledgermend.llm.corpus import null_to_empty
from ledgermend.operators.joins import lookup_join
from ledgermend.storage.workspace import store

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The digits of `conv` in base 32, and those of RFC 4648.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """One record for `write_warc` per row of `page_id`, `url` and `html`.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest id is a
    `response`; the others are `revisit` records that refer to it and hold no payload. Only digests
    are grouped. A null `html` is an empty payload, a null `url` or id leaves its header out, and
    rows that share the largest id are all responses. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    # SHA-1 is what archives state, but different pages can be made to share it.
    content = sha2(payload, 256).alias("content")
    keyed = pages.select("page_id", "url", payload.alias("payload"), content)
    eligible = keyed.where(length("payload") >= min_revisit_bytes)
    groups = eligible.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    originals = store(groups.where("pages > 1").drop("pages"), "originals")
    marked = lookup_join(keyed, originals, ["content"])

    is_revisit = isnotnull("original") & ~equal_null("page_id", "original")
    other_headers = create_map(
        lit(PAGE_ID_HEADER),
        col("page_id").cast("string"),
        lit("WARC-Profile"),
        when(is_revisit, _REVISIT_PROFILE),
    )
    return marked.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), base32_sha1("payload")).alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        other_headers.alias("other_headers"),
        concat(lit(_HTTP_HEAD), length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def resolve_revisits(
    revisits: DataFrame, responses: DataFrame, take: Sequence[str]
) -> DataFrame:
    """Add to each stored revisit the columns `take` of its response, as `original_<column>`.

    They are null if that response is missing. Of responses that share an id, the lowest counts.
    """
    wanted = store(
        revisits.select(col("refers_to").alias("record_id")).distinct(), "revisited"
    )
    revisited = lookup_join(
        responses.select("record_id", *take), wanted, ["record_id"], "left_semi"
    )
    single = revisited.groupBy("record_id").agg(F.min(struct(*take)).alias("original"))
    originals = single.select(
        col("record_id").alias("refers_to"),
        *(col("original")[name].alias(f"original_{name}") for name in take),
    )
    return lookup_join(revisits, store(originals, "originals"), ["refers_to"])


def page_id() -> Column:
    """The id of the page behind a record that was read back."""
    return (
        col("other_headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    )


def base32_sha1(payload: Column | str) -> Column:
    """The digest as archives spell it. Ten hexadecimal digits make eight of base 32."""

    def recode(digest: Column) -> Column:
        parts = (
            conv(substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        padded = concat(*(lpad(part, 8, "0") for part in parts))
        return translate(padded, _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), recode)


def _record_id(page: str) -> Column:
    """A name-based UUID, so that a repeated task writes the same ids."""
    digest = md5(concat_ws(":", page, "content"))
    layout = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(digest, layout, "<urn:uuid:$1-$2-3$3-8$4-$5>")
