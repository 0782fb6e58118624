"""Extract URL components. A missing component is returned as an empty string, never null."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from ledgermend.llm.corpus import null_to_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    return _extract_url_part(url, 3)


def last_host_labels(host: Column | str, num_labels: int) -> Column:
    """Return the last labels of a hostname, without the port: 1 for the TLD, 2 for the domain."""
    return substring_index(regexp_replace(host, r"\.?(:\d*)?\z", ""), ".", -num_labels)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PATTERN, group)
