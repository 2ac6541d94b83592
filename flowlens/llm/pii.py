"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowlens.llm.tables import text_or_empty
from flowlens.session import ship_package

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    "local_phone": re.compile(r"(?<![+\w.)-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{20,}"),
}
#: From each possible start, the longest text that an account number could fill.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")
#: Characters of an account number by country. Numbers of other countries may have any length from IBAN_LEAST up.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
IBAN_LEAST = 15
WORD_END = re.compile(r"(?<=\w)(?!\w)")
#: Order of kinds in every list of spans.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "national_id", "secret")
#: Score of a confirmed span before its context is read. Spans from 0.5 up are reported.
BASE_SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "national_id": 0.3, "secret": 0.3}
#: Words that raise a span's score by CONTEXT_BONUS when one stands within CONTEXT_CHARS before or after it.
CONTEXT_WORDS = {
    "email": "mail|contact", "ip": "ip|address|host|server", "card": "card|visa|credit|payment", "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank", "local_phone": "phone|tel|call|mobile|fax|telefon|t[eé]l[eé]fono?",
    "national_id": "ssn|social security|tax id|national id", "secret": "token|secret|password|passwd|api.?key|access.?key|credential",
}
CONTEXT = {kind: re.compile(rf"(?<![^\W_])(?:{words})(?![^\W_])", re.IGNORECASE) for kind, words in CONTEXT_WORDS.items()}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def confirmed(kind: str, found: str) -> bool:
    """Whether a proposed span is well-formed: part sizes, number of digits, checksum."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "local_phone":
        return 7 <= len(digits) <= 12
    if kind == "secret":
        return bool(digits) and len(digits) < len(found)
    return True


def find_emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ signs so that time is linear in the text."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return spans


def find_ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers, each as long as its country prescribes, whatever capitals and digits follow."""
    spans, free = [], 0
    for match in IBAN.finditer(text):
        start, longest = match.span(1)
        length = IBAN_LENGTHS.get(text[start:start + 2])
        for end in range(longest, start + IBAN_LEAST - 1, -1) if start >= free else ():
            account = text[start:end].replace(" ", "")
            if len(account) >= IBAN_LEAST and length in (None, len(account)) and WORD_END.match(text, end) and passes_mod_97(account):
                spans.append((start, end))
                free = end
                break
    return spans


def has_context(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a context word stands whole within CONTEXT_CHARS on either side of a span."""
    if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
        return True
    # One character more is searched, to see whether a word at the edge goes on.
    after = CONTEXT[kind].search(text, end, end + CONTEXT_CHARS + 1)
    return after is not None and after.end() <= end + CONTEXT_CHARS


def find_spans(text: str) -> list[dict]:
    """All reported spans by kind, then start: kind, start, end (exclusive) in code points, and score."""
    proposed = [("email", *span) for span in find_emails(text)]
    if re.search("[0-9]", text):
        proposed += [(kind, *m.span()) for kind, pattern in NUMBER_PATTERNS.items() for m in pattern.finditer(text)
                     if confirmed(kind, m.group())]
        proposed += [("iban", *span) for span in find_ibans(text)]
        proposed.sort(key=lambda p: KINDS.index(p[0]))
    spans = []
    for kind, start, end in proposed:
        score = min(1.0, BASE_SCORES[kind] + (CONTEXT_BONUS if has_context(kind, text, start, end) else 0.0))
        if score >= 0.5:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def redacted(text: str) -> str:
    """The text with each reported span, or run of overlapping spans, as its kind in angle brackets."""
    out, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


SPAN_TYPE = "array<struct<kind string, start int, end int, score double>>"
ARROW_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def detect(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` with all personal data of every whole text; a null or empty text has none.

    Rows are independent: equal rows get equal spans. A column named ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py()) for t in texts], ARROW_SPAN_TYPE)

    return docs.withColumn("spans", spans(text_or_empty(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by the name of its kind. Null texts stay null; nothing else changes."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else redacted(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text, clean(F.col(text).cast("string")))


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
