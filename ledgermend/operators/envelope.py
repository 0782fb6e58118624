"""The posting service's request schema and its mapping from payment columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_json,
    try_variant_get,
    upper,
)

from ledgermend.functions.json_values import json_at, json_number, json_string
from ledgermend.functions.times import EASTERN, format_process_date, format_zoned_iso


class RequestField(NamedTuple):
    """A request field's JSON key, column name, source payment column and SQL type."""

    key: str
    name: str
    source: str | None = None
    sql_type: str = "string"


# The request schema, in field order. `build_requests` derives the fields that have no source.
HEADER_FIELDS = (
    RequestField("requestId", "request_id", "request_id"),
    RequestField("sendTimeStamp", "send_time_stamp"),
    RequestField("srcApplicationCd", "src_application_cd", "source_application_cd"),
    RequestField("inputChannelCd", "input_channel_cd", "input_channel_cd"),
)
PAYMENT_FIELDS = (
    RequestField(
        "maskedAccountNumber", "masked_account_number", "masked_payment_accnt_no"
    ),
    RequestField("bankAccountType", "bank_account_type"),
    RequestField("cardType", "card_type", "card_type_cd"),
    RequestField("customerEmail", "customer_email", "email_adrs"),
    RequestField(
        "convenienceFeeAmount",
        "convenience_fee_amount",
        "convenience_fee_amt",
        "decimal(18,2)",
    ),
    RequestField("paymentAmount", "payment_amount", None, "double"),
    RequestField("paymentProcessDate", "payment_process_date"),
    RequestField("paymentMethodCd", "payment_method_cd", "payment_method_cd"),
    RequestField("paymentTypeCd", "payment_type_cd", "payment_type_cd"),
    RequestField(
        "paymentSubmittedBy", "payment_submitted_by", "created_application_cd"
    ),
    RequestField("customerType", "customer_type", "customer_type_cd"),
    RequestField("paymentScheduleCd", "payment_schedule_cd", "payment_schedule_cd"),
    RequestField("orderOrInvoiceNumber", "order_or_invoice_number", "order_no"),
    RequestField("businessName", "business_name"),
    RequestField("customerFirstName", "customer_first_name", "first_nm"),
    RequestField("customerLastName", "customer_last_name", "last_nm"),
    RequestField(
        "billingApplicationCd", "billing_application_cd", "billing_application_cd"
    ),
    RequestField(
        "billingAccountNumber", "billing_account_number", "billing_application_accnt_id"
    ),
    RequestField("vendorPaymentId", "vendor_payment_id", "vendor_payment_id"),
    RequestField("initiationIPAddress", "initiation_ip_address"),
    RequestField("checkId", "check_id", "check_no"),
    RequestField("payerFirstName", "payer_first_name", "payer_first_nm"),
    RequestField("payerLastName", "payer_last_name", "payer_last_nm"),
    RequestField("currencyCd", "currency_cd"),
)
FIELDS = {field.name: field for field in HEADER_FIELDS + PAYMENT_FIELDS}
HEADER_PARENTS = ("headerInfo",)
PAYMENT_PARENTS = ("requestInfo", "paymentInfo")
CURRENCY = "USD"
NAME_PLACEHOLDER = "."
FIRST_REQUEST_ID = 134255678

# Defaults for columns missing from the input; any other missing column becomes an empty string.
# Nulls in existing columns are preserved.
MISSING_COLUMN_DEFAULTS = {"payment_amt": 0.0, "billing_application_cd": "ENS"}


@dataclass(frozen=True)
class RequestOptions:
    """Settings shared by a run's requests. A single `instant` gives them the same process date."""

    instant: datetime
    origin_address: str
    first_request_id: int = FIRST_REQUEST_ID
    zone: str = EASTERN


def build_requests(
    df: DataFrame,
    run_timestamp: Column,
    origin_address: str,
    time_zone: str = EASTERN,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Build one column per request field from a `request_id` and any available payment columns.

    `run_timestamp` is in UTC. The process date comes from the run, not from the payment.
    The columns in `keep` are passed through ahead of the request fields.
    """
    input_cols = set(df.columns)

    def col_or_default(name: str) -> Column:
        return (
            col(name)
            if name in input_cols
            else lit(MISSING_COLUMN_DEFAULTS.get(name, ""))
        )

    business_name_cols = [
        name for name in ("business_nm", "first_nm") if name in input_cols
    ]
    derived_cols = {
        "send_time_stamp": format_zoned_iso(run_timestamp, time_zone),
        "bank_account_type": lit(""),
        "payment_amount": col_or_default("payment_amt").cast("double"),
        "payment_process_date": format_process_date(run_timestamp, time_zone),
        "business_name": coalesce(*business_name_cols, lit(NAME_PLACEHOLDER)),
        "initiation_ip_address": lit(origin_address),
        "currency_cd": lit(CURRENCY),
    }
    request_cols = (
        (col_or_default(field.source) if field.source else derived_cols[name]).alias(
            name
        )
        for name, field in FIELDS.items()
    )
    return df.select(*keep, *request_cols)


def request_json() -> Column:
    """Serialize a `build_requests` row as single-line nested JSON, keeping field order and nulls."""

    def build_section(
        fields: tuple[RequestField, ...], parents: tuple[str, ...]
    ) -> Column:
        nested = [col(field.name).alias(field.key) for field in fields]
        for parent in reversed(parents):
            nested = [struct(*nested).alias(parent)]
        return nested[0]

    request = struct(
        build_section(HEADER_FIELDS, HEADER_PARENTS),
        build_section(PAYMENT_FIELDS, PAYMENT_PARENTS),
    )
    return to_json(request, {"ignoreNullFields": "false"})


def normalized_card_type() -> Column:
    """Return the card type as sent by a full run: uppercase, with null as an empty string."""
    return coalesce(upper("card_type_cd"), lit(""))


def field_path(name: str) -> str:
    """Return the JSON path of a request field."""
    field = FIELDS[name]
    parents = HEADER_PARENTS if field in HEADER_FIELDS else PAYMENT_PARENTS
    return ".".join(["$", *parents, field.key])


def typed_field(document_col: Column | str, name: str) -> Column:
    """Extract a field from a parsed request, or null if its JSON type does not match the schema."""
    return _to_field_type(json_at(document_col, field_path(name)), FIELDS[name]).alias(
        name
    )


def with_payment_fields(df: DataFrame, document_col: str) -> DataFrame:
    """Add every payment field, typed as in `typed_field`, in a single pass over the JSON object."""
    fields_ddl = ", ".join(f"{field.key} variant" for field in PAYMENT_FIELDS)
    payment_struct = try_variant_get(
        document_col, ".".join(["$", *PAYMENT_PARENTS]), f"struct<{fields_ddl}>"
    )
    flattened_df = df.select(
        "*",
        inline(array(payment_struct)).alias(*(field.name for field in PAYMENT_FIELDS)),
    )
    return flattened_df.withColumns(
        {field.name: _to_field_type(col(field.name), field) for field in PAYMENT_FIELDS}
    )


def _to_field_type(value: Column, field: RequestField) -> Column:
    return json_string(value) if field.sql_type == "string" else json_number(value)
