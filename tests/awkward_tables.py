"""Small, low-cardinality input tables with frequent ties, duplicates, nulls and boundary values.

All data is synthetic, including the malformed JSON and SQL. One hot key accounts for about a third
of each table, and timestamps fall on and around the thresholds that the jobs check.
"""

import base64
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from ledgermend.operators.lines import SLICE_BYTES
from ledgermend.schemas import FAILED, SETTLED, VENDOR_RULE

HOT_PAYMENT_ID = 7
MICROSECOND = timedelta(microseconds=1)

# The selection cutoff, a time in New York's DST gap, both New York DST transitions in UTC, and a
# day in the models' holdout set.
ANCHOR_TIMES = [
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 20),
    datetime(2025, 3, 9, 6, 50),
    datetime(2024, 11, 3, 5, 50),
    datetime(2025, 6, 10, 23, 50),
]
STATUSES = (
    [FAILED] * 5 + [SETTLED] * 3 + ["Pending", "posting_error", f"{FAILED} ", "", None]
)
SOURCES = ["PORTAL"] * 6 + ["KIOSK"] * 2 + ["portal", "", None]
CHANNELS = ["WEB"] * 6 + ["APP", "WEB ", None]
ACCOUNTS = ["A1"] * 12 + [f"B{n}" for n in range(14)] + ["é", "\uffee", "😀", "", None]
AMOUNTS = ["10.00"] * 4 + [
    "10.01",
    "10.02",
    "9.97",
    "0.00",
    "-5.50",
    "9999999999.99",
    None,
]
EMAILS = [
    *(f"user{n}@example.test" for n in range(40)),
    *(base64.b64encode(f"User{n}@example.test".encode()).decode() for n in range(10)),
    *(f"\u00a0user{n}@example.test".encode().hex() for n in range(10, 20)),
    *["no.reply@example.test"] * 15,
    *["none", "abc", "QUJD\n", "QQ==", "====", "ff40", "4040", "", None] * 25,
]
HTTP_STATUSES = (
    [200] * 3 + [199, 299, 300, 400, 409, 429, 499, 600] + [500, 599, None] * 4
)
REQUEST_IDS = [*map(str, range(100, 125)), "007", "9" * 18, "9" * 19, "", "unknown"]
RESPONSE_BODIES = [
    '{"result":"ok","fee":2.50,"notes":[]}',
    '{"result":5}',
    '{"result":"a","result":"b"}',
    '{"result":"ok"} done',
    '{"errors":[{"message":"Card 12  NOT\\tok"},{"message":"card 7 not ok"},{"message":"É"}]}',
    '{"errors":[{"message":5},"text",null]}',
    '{"errors":{"message":"not a list"}}',
    "Request failed: Request failed: timeout",
    " Ledger 44 busy\r\nsecond line",
    "Response:\nStatus Code: 200\n" + "-" * 50,
    '"quoted \\u00e9"',
    "null",
    "NaN",
    "",
]
INVALID_LINES = [
    *(
        "",
        "\t\u3000",
        "\x1c",
        "null",
        "[1]",
        '"text"',
        '{"a":',
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
    ),
    *('{"a":1} x', '{"a":1},0] x', '{"a":{"b":1,"b":2}}'),
    *('{"headerInfo":null}', '{"headerInfo":[]}'),
]
EDGE_CASE_REQUESTS = [
    "{}",
    '{"headerInfo":{},"requestInfo":[]}',
    '{"HeaderInfo":5,"a.b":1,"a":{"b":2.5e3,"":[[1,-2],{"c":"x\\":\\\\"},null]},"7":true}',
    '{"headerInfo":{"requestId":{"z":1, "a":[true]}},"requestInfo":{"paymentInfo":"x"}}',
]
TIMESTAMP_STRINGS = [
    *("2025-03-09T03:00:00-04:00", "2025-03-08T21:30:00.5-05:00"),
    "2025-03-09T02:30:00.000123+05:30",
    *(
        "2025-02-30T00:00:00-05:00",
        "2025-03-09T03:00:00",
        "2025-03-09T03:00:00.1234567-04:00",
        5,
    ),
]
REPLY_BODIES = [
    *('{"decrypted":"a@x","data":"b@x"}', '{"data":"b@x"}', '{"decrypted":" c\\n"}'),
    *(
        '{"decrypted":null,"data":"b@x"}',
        '{"data":{"z":100.0, "a":[]}}',
        '{"data":12.5}',
    ),
    *('{"data":true}', '{"Data":"x"}', '["data"]', '{"data":"x"}}', "", None),
]
SETTLE_SQL_TEMPLATE = "UPDATE payment SET PAYMENT_STATUS_CD = 'Settlement_Completed' WHERE PAYMENT_ID = '{}';"


class _RandomDataGenerator(random.Random):
    def payment_id(self):
        return HOT_PAYMENT_ID if self.random() < 0.3 else self.randrange(-3, 150)

    def run_id(self):
        return self.choice([1, 1, 1, 2, 3, 4, 5, 6, 99])

    def time(self):
        offset_minutes = self.choice([0, 0, 1, 5, 10, 10, 20, 40, 70, 168 * 60])
        jitter = self.choice([0, 0, 0, 1, -1]) * MICROSECOND
        return self.choice(ANCHOR_TIMES) + timedelta(minutes=offset_minutes) + jitter

    def delay(self):
        return timedelta(
            hours=self.choice([0, 0, 0, 1, 4, 24, 500, -30])
        ) + self.choice([timedelta(), timedelta(), MICROSECOND])

    def with_copies(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.shuffle(with_duplicates)
        return with_duplicates

    def in_files(self, chunks):
        """Distribute chunks of lines across files, at byte offsets that span many slices."""
        offsets = {}
        for chunk in chunks:
            run_id = self.run_id()
            file_name = f"file-{run_id}-{self.choice('aab')}"
            for text in chunk:
                offsets[file_name] = offsets.get(file_name, 0) + self.choice(
                    [1, 90, SLICE_BYTES // 3]
                )
                yield file_name, offsets[file_name], run_id, text


def generate_edge_case_tables(seed=1):
    rng = _RandomDataGenerator(seed)
    payments = [_make_payment(rng) for _ in range(450)]
    payments += [
        {**row, "payment_create_dt": rng.time()} for row in rng.sample(payments, 20)
    ]
    manifest = {
        (rng.run_id(), rng.choice(REQUEST_IDS)): (rng.payment_id(), rng.time())
        for _ in range(160)
    }
    return {
        "payment": rng.with_copies(payments),
        "payment_process_rule_ref": [
            *[("PORTAL", "WEB", VENDOR_RULE)] * 2,
            ("KIOSK", "WEB", VENDOR_RULE),
            ("PORTAL", None, VENDOR_RULE),
            ("PORTAL", "APP", VENDOR_RULE.lower()),
            ("UNUSED", "WEB", VENDOR_RULE),
            (None, None, None),
        ],
        "payment_status_change": rng.with_copies(
            [_make_status_change(rng, n) for n in range(500)]
        ),
        "repost_run": [
            (1, "full", ANCHOR_TIMES[2], "y"),
            (2, "full", ANCHOR_TIMES[2], "\u00a0Y\t"),
            (3, "basic", ANCHOR_TIMES[1], None),
            (4, "full", ANCHOR_TIMES[0], "yes"),
            (5, "Full", ANCHOR_TIMES[3], "y"),
            (6, "full", ANCHOR_TIMES[4], None),
            (8, "full", ANCHOR_TIMES[1], ""),
        ],
        "request_manifest": rng.with_copies(
            [(*key, *entry) for key, entry in manifest.items()]
        ),
        "post_response": rng.with_copies(
            [_make_response(rng, n, payments) for n in range(400)]
        ),
        "decrypt_reply": [_make_decrypt_reply(rng, n) for n in range(200)],
        "request_line": [
            (
                file_name,
                offset,
                run_id,
                _make_request_line(rng, run_id, manifest, payments),
            )
            for file_name, offset, run_id, _ in rng.in_files([[None]] * 400)
        ],
        "update_script_line": list(
            rng.in_files([_make_script_line(rng)] for _ in range(300))
        ),
        "audit_report_line": list(
            rng.in_files(_make_report_block(rng, payments) for _ in range(60))
        ),
    }


def _make_payment(rng):
    amount = rng.choice(AMOUNTS)
    return {
        "payment_id": rng.payment_id(),
        "source_application_cd": rng.choice(SOURCES),
        "input_channel_cd": rng.choice(CHANNELS),
        "masked_payment_accnt_no": rng.choice(["XXXX1"] * 8 + ["", None]),
        "card_type_cd": rng.choice(["credit", "débit", "straße", "", None]),
        "email_adrs": rng.choice(EMAILS),
        "payment_amt": amount and Decimal(amount),
        "payment_method_cd": rng.choice(["CARD", "BANK", None]),
        "payment_type_cd": rng.choice(["BILL", "BILL", None]),
        "customer_type_cd": rng.choice(["PERSON", "BUSINESS"]),
        "order_no": rng.choice([f"O{rng.randrange(60)}", "", None]),
        "business_nm": rng.choice(['O\'Neil "& Co"\n\\', "", None, None]),
        "first_nm": rng.choice([" Zoë", "😀\r", "", None]),
        "billing_application_cd": rng.choice(["ENS"] * 8 + ["ens", None]),
        "billing_application_accnt_id": rng.choice(ACCOUNTS),
        "vendor_payment_id": rng.choice([f"V{rng.randrange(400)}", "", "", None]),
        "convenience_fee_amt": rng.choice([Decimal("1.50"), Decimal("-0.25"), None]),
        "payment_create_dt": rng.time() if rng.random() < 0.95 else None,
        "payment_status_cd": rng.choice(STATUSES),
    }


def _make_status_change(rng, change_id):
    changed_at = rng.time()
    return (
        change_id,
        rng.payment_id(),
        rng.choice(STATUSES),
        None,
        changed_at,
        changed_at + rng.delay(),
    )


def _make_response(rng, response_id, payments):
    is_hot_key = rng.random() < 0.3
    request_id = "100" if is_hot_key else rng.choice([*REQUEST_IDS, None])
    request = _make_request(rng, request_id, rng.choice(payments))
    sent_at = rng.time()
    return {
        "response_id": response_id,
        "run_id": 1 if is_hot_key else rng.run_id(),
        "request_id": request_id,
        "status_code": rng.choice(HTTP_STATUSES),
        "response_body": rng.choice(RESPONSE_BODIES),
        "request": rng.choice([request] * 40 + INVALID_LINES + EDGE_CASE_REQUESTS),
        "sent_at": sent_at,
        "elapsed_ms": rng.choice([None, 0, -1, 1, 30_000, 300_000, 600_000, 4_000_000]),
        "logged_at": sent_at + rng.delay(),
    }


def _make_decrypt_reply(rng, call_id):
    token = rng.choice(["hot"] * 10 + ["", "Hot", *map(str, range(20))])
    status_code = rng.choice([200, 200, 399, 400, None])
    return call_id, token, status_code, rng.choice(REPLY_BODIES), rng.time()


def _make_request(rng, request_id, payment):
    amount = payment["payment_amt"]
    payment_info = {
        "maskedAccountNumber": payment["masked_payment_accnt_no"],
        "customerEmail": payment["email_adrs"],
        "businessName": payment["business_nm"],
        "convenienceFeeAmount": rng.choice([1.5, 2, "1.5", None]),
        "paymentAmount": None if amount is None else float(amount),
        "paymentProcessDate": rng.choice(
            ["2025-03-09T00:00:00", "2025-01-31T00:00:00", 9]
        ),
        "orderOrInvoiceNumber": payment["order_no"],
        "billingAccountNumber": payment["billing_application_accnt_id"],
        "vendorPaymentId": payment["vendor_payment_id"],
    }
    if rng.random() < 0.3:
        payment_info[rng.choice(list(payment_info))] = rng.choice(
            [True, 10, "10.0", [], None]
        )
    if rng.random() < 0.3:
        del payment_info[rng.choice(list(payment_info))]
    header = {"requestId": request_id, "sendTimeStamp": rng.choice(TIMESTAMP_STRINGS)}
    return json.dumps(
        {"headerInfo": header, "requestInfo": {"paymentInfo": payment_info}}
    )


def _make_request_line(rng, run_id, manifest, payments):
    if rng.random() < 0.25:
        return rng.choice(INVALID_LINES + EDGE_CASE_REQUESTS)
    request_id = rng.choice([*REQUEST_IDS, 101, 10.5, None, True])
    payment_id, _ = manifest.get((run_id, request_id), (None, None))
    payment = rng.choice(
        [row for row in payments if row["payment_id"] == payment_id] or payments
    )
    return (
        rng.choice(["", "\u00a0"])
        + _make_request(rng, request_id, payment)
        + rng.choice(["", " \t"])
    )


def _make_script_line(rng):
    line = SETTLE_SQL_TEMPLATE.format(
        rng.choice([rng.payment_id()] * 12 + ["007", "1" * 19, "1' OR '1"])
    )
    corrupted_lines = [
        f"\u3000{line}\t",
        line.lower(),
        line[:-1],
        f"-- {line}",
        f"{line} COMMIT;",
        " ",
    ]
    return rng.choice([line] * 20 + corrupted_lines)


def _make_report_block(rng, payments):
    typical_request = _make_request(rng, "100", rng.choice(payments))
    request = rng.choice([typical_request] * 8 + EDGE_CASE_REQUESTS + ["[]"])
    body = rng.choice(
        [{"result": "ok", "notes": []}, "Request:\n" + "-" * 50, "", None, [1]]
    )
    lines = [
        "Request:",
        *json.dumps(json.loads(request), indent=2).split("\n"),
        "Response:",
        f"Status Code: {rng.choice([200, 200, 404, None, None, 20])}",
        *f"Response Body: {json.dumps(body, indent=2)}".split("\n"),
        "-" * 50,
    ]
    edit_index = rng.choice([0, len(lines) - 1, len(lines), rng.randrange(len(lines))])
    if rng.random() < 0.5:
        lines[edit_index : edit_index + rng.randrange(2)] = rng.choice(
            [[], [""], [" "], ["Response:"]]
        )
    return lines
