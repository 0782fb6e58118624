"""Classify the HTTP status codes of posting requests. A null status means a transport error.

The predicates never return null, so they are safe to negate.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, when


def is_posted(status_col: str = "status_code") -> Column:
    """Check whether the service accepted the payment (2xx)."""
    return _in_status_class(status_col, 200)


def is_rejected(status_col: str = "status_code") -> Column:
    """Check whether the service rejected the request (4xx)."""
    return _in_status_class(status_col, 400)


def is_unavailable(status_col: str = "status_code") -> Column:
    """Check whether the service was unreachable or returned a server error (5xx)."""
    return isnull(status_col) | _in_status_class(status_col, 500)


def is_transient(status_col: str = "status_code") -> Column:
    """Check whether the request is retryable: the service was unavailable or throttling (429)."""
    return is_unavailable(status_col) | (
        col(status_col) == HTTPStatus.TOO_MANY_REQUESTS.value
    )


def outcome(status_col: str = "status_code") -> Column:
    """Map the status code to an outcome label."""
    return (
        when(isnull(status_col), "transport_error")
        .when(is_posted(status_col), "posted")
        .when(is_rejected(status_col), "rejected")
        .when(is_unavailable(status_col), "server_error")
        .otherwise("other")
    )


def _in_status_class(status_col: str, base_code: int) -> Column:
    return isnotnull(status_col) & col(status_col).between(base_code, base_code + 99)
