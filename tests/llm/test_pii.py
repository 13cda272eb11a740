"""Personal-data spans against a plain Python search.  All personal data here is made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from noticeyard.llm import pii
from tests.llm.samples import documents, stored_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def expected(text):
    spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "")
             if valid(k, m.group())]
    digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
    return tuple(sum(s[0] == k for s in spans) for k in PATTERNS) + (digest,)


TEXTS = [
    None, "", "no data", "write to a.b@mail.example.com_x@foo.example.org or a@b or @x.y or é@x.y.z.",
    "hosts 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.255", "card 4111 1111 1111 1111, 4111-1111-1111-1112 4 1",
    "call +1 (377) 555-0271 or +12 or +44 20 7946 0958 ext", "𝔘𝔫𝔦 x@y.example 😀 +49 30 1234567 😀 4111111111111111",
    "1.1.1.1@2.2.2.2 " * 40, "a" * 3000, "9" * 3000, "+" + "1" * 14 + "(" * 5000, "x@y.z " * 2000,
]


def test_spans_equal_a_plain_search(spark):
    rows = pii.personal_data_report(documents(spark, TEXTS)).collect()
    for row in rows:
        assert tuple(row)[1:6] == expected(TEXTS[row["doc_id"]]), TEXTS[row["doc_id"]] and TEXTS[row["doc_id"]][:60]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents(spark, scale):
    docs = stored_documents(spark, scale)
    got = sorted(tuple(r)[:6] for r in pii.personal_data_report(docs).collect() if r["doc_id"] is not None)
    assert got == sorted((r["doc_id"], *expected(r["text"])) for r in docs.collect() if r["doc_id"] is not None)


def test_very_long_runs_are_read_in_linear_time(spark):
    texts = ["a" * 1_000_000, "9" * 1_000_000, "1.1.1. " * 30_000, "+1" + "(" * 500_000]
    assert [r["n_email"] for r in pii.personal_data_report(documents(spark, texts)).collect()] == [0] * 4


def test_checksums_and_context_decide_further_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 please", "code GB82 WEST 1234 5698 7654 32 please",
             "iban GB83WEST12345698765432", "ssn 123-45-6789", "part 123-45-6789"]
    rows = pii.personal_data_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert ["account" in r["spans"] or "national_id" in r["spans"] for r in rows] == [True, True, False, True, False]


def test_accounts_end_where_their_country_says(spark):
    account = "GB82 WEST 1234 5698 7654 32"
    texts = [f"IBAN {account} BIC NWBKGB2L", f"pay {account} USD 100", f"to {account}", "NO93 8601 1117 947 NOK 5"]
    rows = pii.personal_data_report(documents(spark, texts)).orderBy("doc_id").collect()
    starts = [5, 4, 3, 0]
    assert all(f"account:{a}:{a + n}" in r["spans"].split(",") for r, a, n in zip(rows, starts, [27, 27, 27, 18]))


def test_masking_keeps_rows_and_columns(spark):
    docs = documents(spark, ["mail a@b.example now", None, "ip 1.1.1.1@2.2.2.2 end", "clean"])
    masked = pii.mask_documents(docs)
    assert masked.columns == docs.columns
    texts = [r["text"] for r in masked.orderBy("doc_id").collect()]
    assert texts == ["mail <EMAIL> now", None, "ip <EMAIL> end", "clean"]
    assert pii.personal_data_report(docs.limit(0)).count() == 0
