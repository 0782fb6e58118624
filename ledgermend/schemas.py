"""Input table schemas, shared column names and code values."""

from __future__ import annotations

from collections.abc import Mapping

TableSchema = Mapping[str, str]
"""Column names and their Spark SQL types, in table order."""

# Payment statuses, and the rule that allows a payment to be posted again.
FAILED = "Posting_Error"
SETTLED = "Settlement_Completed"
VENDOR_RULE = "VendorForPayment"

# A full run decrypts, normalizes and requires approval; a basic export does none of these.
FULL_PROFILE = "full"

ACCOUNT = "billing_application_accnt_id"
STATUS = "payment_status_cd"
SOURCE = "source_application_cd"
ROUTE = (SOURCE, "input_channel_cd")
REQUEST_KEY = ("run_id", "request_id")

# The payment columns used to build a request.
POSTABLE_SCHEMA: TableSchema = {
    "payment_id": "bigint",
    "source_application_cd": "string",
    "input_channel_cd": "string",
    "masked_payment_accnt_no": "string",
    "card_type_cd": "string",
    "email_adrs": "string",
    "payment_amt": "decimal(18,2)",
    "payment_method_cd": "string",
    "payment_type_cd": "string",
    "created_application_cd": "string",
    "customer_type_cd": "string",
    "payment_schedule_cd": "string",
    "order_no": "string",
    "business_nm": "string",
    "first_nm": "string",
    "last_nm": "string",
    "billing_application_cd": "string",
    "billing_application_accnt_id": "string",
    "vendor_payment_id": "string",
    "payer_first_nm": "string",
    "payer_last_nm": "string",
    "convenience_fee_amt": "decimal(18,2)",
    "check_no": "string",
}

PAYMENT_SCHEMA: TableSchema = {
    **POSTABLE_SCHEMA,
    "payment_create_dt": "timestamp_ntz",
    "payment_status_cd": "string",
}

RULE_SCHEMA: TableSchema = {
    "source_application_cd": "string",
    "input_channel_cd": "string",
    "rule_nm": "string",
}

STATUS_CHANGE_SCHEMA: TableSchema = {
    "change_id": "bigint",
    "payment_id": "bigint",
    "payment_status_cd": "string",
    "changed_by": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

RUN_SCHEMA: TableSchema = {
    "run_id": "bigint",
    "run_profile": "string",
    "started_at": "timestamp_ntz",
    "approval_answer": "string",
}

MANIFEST_SCHEMA: TableSchema = {
    "run_id": "bigint",
    "request_id": "string",
    "payment_id": "bigint",
    "staged_at": "timestamp_ntz",
}

RESPONSE_SCHEMA: TableSchema = {
    "response_id": "bigint",
    "run_id": "bigint",
    "request_id": "string",
    "status_code": "int",
    "response_body": "string",
    "request": "string",
    "sent_at": "timestamp_ntz",
    "elapsed_ms": "int",
    "logged_at": "timestamp_ntz",
}

DECRYPT_REPLY_SCHEMA: TableSchema = {
    "call_id": "bigint",
    "token": "string",
    "status_code": "int",
    "reply_body": "string",
    "called_at": "timestamp_ntz",
}

TEXT_LINE_SCHEMA: TableSchema = {
    "file_name": "string",
    "byte_offset": "bigint",
    "run_id": "bigint",
    "line_text": "string",
}


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
