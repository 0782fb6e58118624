"""Build and parse payment status UPDATE statements. They are for human use, never executed here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, replace

from ledgermend.functions.text import NUMERIC_ID_PATTERN, trim_whitespace
from ledgermend.schemas import SETTLED

# Template for one line of an update script.
UPDATE_TEMPLATE = (
    "UPDATE payment SET PAYMENT_STATUS_CD = '{status}' WHERE PAYMENT_ID = '{id}';"
)


def update_statement(payment_id: Column, status: str = SETTLED) -> Column:
    """Build the UPDATE for a numeric or string id, escaping quotes. A null id yields null."""
    prefix, suffix = _split_template_at_id(status)
    escaped_id = replace(payment_id.cast("string"), lit("'"), lit("''"))
    return concat(lit(prefix), escaped_id, lit(suffix))


def parse_settled_payment_id(line: Column | str) -> Column:
    """Extract the payment id, or null unless the line is exactly one UPDATE to `SETTLED`."""
    prefix, suffix = _split_template_at_id(SETTLED)
    pattern = rf"\A\Q{prefix}\E({NUMERIC_ID_PATTERN})\Q{suffix}\E\z"
    return regexp_extract(trim_whitespace(line), pattern, 1).try_cast("bigint")


def _split_template_at_id(status: str) -> tuple[str, str]:
    prefix, suffix = UPDATE_TEMPLATE.split("{id}")
    return prefix.format(status=status.replace("'", "''")), suffix
