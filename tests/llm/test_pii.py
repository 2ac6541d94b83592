"""Personal data in small texts. All numbers and addresses are made up for the tests."""

import re

import pytest

from flowlens.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def found(text):
    return [(s["kind"], text[s["start"]:s["end"]]) for s in pii.find_spans(text)]


@pytest.mark.parametrize("text, expected", [
    ("write to a.b+c@x-y.example.org.", [("email", "a.b+c@x-y.example.org")]),
    ("é 10.0.0.255 and 10.0.0.256", [("ip", "10.0.0.255")]),
    ("4111 1111 1111 1111 but not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")]),
    ("paid 4111-1111-1111-1111.", [("card", "4111-1111-1111-1111")]),
    ("+1 (555) 010-9999", [("phone", "+1 (555) 010-9999")]),
    ("account GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("account GB83 WEST 1234 5698 7654 32", []),
    ("DE89 3704 0044 0532 0130 00 BIC: COBADEFF", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("DE89370400440532013000 EUR 500", [("iban", "DE89370400440532013000")]),
    ("DE89370400440532013000 GB82WEST12345698765432", [("iban", "DE89370400440532013000"), ("iban", "GB82WEST12345698765432")]),
    ("call 555 010 9999 now", [("local_phone", "555 010 9999")]),
    ("in 555 010 9999 now", []),
    ("555 010 9999 (mobile)", [("local_phone", "555 010 9999")]),
    ("078-05-1120 (SSN)", [("national_id", "078-05-1120")]),
    ("555 010 9999" + " " * 37 + "telling", []),
    ('token = "0123456789abcdef0123456789abcdef"', [("secret", "0123456789abcdef0123456789abcdef")]),
    ("", []), ("plain words only", [])])
def test_spans(text, expected):
    assert found(text) == expected


def test_emails_equal_their_pattern():
    for text in ["a@b.c@d.e", "@a.b", "a@@b.c", "x@y", "a@b.c.d..e@f.g", "a@b-.c@", "1@2.3 4@5.6", "a@b.c%d@e.f"]:
        assert pii.find_emails(text) == [m.span() for m in EMAIL.finditer(text)]


def test_long_texts_take_linear_time():
    assert found("a" * 300_000 + "@" + "1" * 300_000) == []


def test_tables(docs):
    table = docs((1, None), (2, "mail me@x.org or me@y.org"), (2, "mail me@x.org or me@y.org"), (3, ""))
    assert [len(r.spans) for r in pii.detect(table).collect()] == [0, 2, 2, 0]
    assert [r.text for r in pii.redact(table).collect()] == [None, *["mail <email> or <email>"] * 2, ""]
    assert pii.detect(docs()).count() == pii.redact(docs()).count() == 0
