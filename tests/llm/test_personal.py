import random
import re

from cdcflow.llm import personal
from tests.llm.rows import ODD, documents, prose

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


KINDS = [
    ("email", EMAIL, lambda m: True),
    ("ip", IP, lambda m: all(int(part) <= 255 for part in m.split("."))),
    ("card", CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15),
]


def plain(text):
    found = [(m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(KINDS) for m in pattern.finditer(text or "") if good(m[0])]
    return [(KINDS[k][0], start, end) for start, k, end in sorted(found)]


def noise(seed):
    """Made-up text of the characters that decide where a datum ends."""
    draw = random.Random(seed)
    parts = ["@", "@", ".", "..", "-", " ", "  ", "+", "(", ")", "é", "a", "b_c", "x%", "1", "22", "255", "256", "007", "4111 1111-1111 1111", "1.2.3.4", "a@b.co", "+1 (555) 010-9999", "\n", "://", "account "]
    return "".join(draw.choice(parts) for _ in range(draw.randrange(60)))


# All personal data below are made up for these tests.
TEXTS = ODD + [noise(k) for k in range(3000)] + ["1" * 5000, "1 " * 3000, "@" * 3000, "a@b@c.org.", "x@a.com@b.org", "1.2.3.4.5.6.7.8", prose(3, 50) + " jo.doe+x@mail.example.org, 192.0.2.7"]


def spans(spark, texts):
    rows = documents(spark, texts).select("doc_id", personal.spans("text").alias("spans")).collect()
    return [[tuple(span) for span in row["spans"]] for row in sorted(rows)]


def test_plain_kinds_stand_where_the_patterns_match(spark):
    for text, found in zip(TEXTS, spans(spark, TEXTS), strict=True):
        assert [span for span in found if span[0] in personal.PLAIN] == plain(text), text


def test_announced_numbers_and_logins(spark):
    texts = {
        "é IBAN: GB82 WEST 1234 5698 7654 32.": ["GB82 WEST 1234 5698 7654 32"],
        "IBAN: GB83 WEST 1234 5698 7654 32": [],
        "Social Security number 536-22-8712": ["536-22-8712"],
        "SSN 000-22-8712, ssn 536-22-87123": [],
        "Account no. 0012-345678; accounts 12": ["0012-345678"],
        "on account of 1234567 reasons": [],
        "see ftp://ann:pw@files.example.org/x and https://example.org/@ann": ["ftp://ann:pw@files.example.org"],
    }
    for (text, expected), found in zip(texts.items(), spans(spark, list(texts)), strict=True):
        assert [text[start:end] for kind, start, end in found if kind not in personal.PLAIN] == expected


def test_clean_prose_has_no_spans(spark):
    assert not any(spans(spark, [prose(k, 300) for k in range(40)]))


def test_masking_keeps_all_other_text(spark):
    docs = documents(spark, ["é a@b.org, +1 555 010 9999!", "clean", None, "x://ann@b.org"])
    assert [row[0] for row in docs.orderBy("doc_id").select(personal.masked("text")).collect()] == ["é [email], [phone]!", "clean", "", "[login]"]
    assert docs.limit(0).select(personal.spans("text")).count() == 0
