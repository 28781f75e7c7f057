"""Find personal data in texts: addresses, numbers of cards and phones, accounts.

One automaton passes over each text and finds anchors: at-signs, plus signs,
the mark after a URL's scheme, neighbouring digits, and words that announce an
identifier.  A small parser for each kind then works outwards from the anchor,
finds where the datum begins and ends, and checks it.  Text without anchors is
never parsed, and every parser begins where the one before it stopped, so the
work grows with the length of a text, whatever it holds.

Positions are counted in code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The kinds that a pattern alone defines, and those that need an announcing word or a checked form.
PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, "login", "iban", "ssn", "account")

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

#: Words, in lower case, after which an account or identity number may stand.
CUES = {
    "iban": "iban",
    "ssn": "ssn",
    "social security": "ssn",
    "account": "account",
    "acct": "account",
    "konto": "account",
    "cuenta": "account",
    "compte": "account",
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = "0123456789. -"
_NUMBER = re.compile(r"[0-9. -]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@:\"'<>]++(?::[^\s/?#@\"'<>]*+)?@[A-Za-z0-9.-]++")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")

#: What may stand between an announcing word and its number, and the number itself.
_AFTER = r"(?: (?:no|nr|number|num))?\.?[ :=#]{1,3}"
_NAMED = {
    "iban": re.compile(_AFTER + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.A),
    "ssn": re.compile(r"(?: (?:no|nr|number|num))?\.?[ :=#]{1,3}((?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})(?![0-9])"),
    "account": re.compile(_AFTER + r"([0-9](?:[ -]?[0-9]){5,16})(?![0-9])"),
}


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    """Every anchor with the parser that it calls and its length."""
    found = ahocorasick.Automaton()
    digits = "0123456789"
    anchors = {"@": "email", "+": "phone", "://": "login"} | {a + between + b: "number" for a in digits for between in ("", " ", "-", ".") for b in digits} | CUES
    for anchor, parser in anchors.items():
        found.add_word(anchor, (parser, len(anchor)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_iban(text: str) -> bool:
    """Whether a bank account number's check digits are right."""
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or "0") < 256


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Network addresses and card numbers in a stretch of digits, dots, hyphens and spaces."""
    for match in _IP.finditer(text, start, end):
        if all(map(_small, match[0].split("."))):
            yield "ip", match.start(), match.end()
    for match in _CARD.finditer(text, start, end):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() < 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield "card", match.start(), match.end()


def find(text: str, lower: str) -> list[tuple[int, int, int]]:
    """Start, place of the kind in KINDS, and end of every datum, in order.

    ``lower`` is the text with A-Z as a-z.
    """
    found: list[tuple[int, str, int]] = []
    mail, sign, number = 0, 0, 0  # where the last address ended, the last at-sign and the last stretch of digits
    for last, (parser, size) in _anchors().iter(lower):
        at = last + 1 - size
        if parser == "number":
            if at >= number:
                begin = number + len(text[number:at].rstrip(_NUMBERS))
                number = _NUMBER.match(text, at).end()
                found += ((start, kind, end) for kind, start, end in _numbers(text, begin, number))
        elif parser == "email":
            begin = max(mail, sign)
            begin += len(text[begin:at].rstrip(_LOCAL))
            domain = _DOMAIN.match(text, at + 1) if begin < at else None
            sign = at + 1
            if domain:
                mail = domain.end()
                found.append((begin, "email", mail))
        elif parser == "phone":
            match = _PHONE.match(text, at)
            if match and 9 <= sum(c.isdecimal() for c in match[0]) <= 15:
                found.append((at, "phone", match.end()))
        elif parser == "login":
            match, scheme = _LOGIN.match(text, at), _SCHEME.search(text[max(0, at - 20) : at])
            if match and scheme:
                found.append((at - len(scheme[0]), "login", match.end()))
        else:
            match = _NAMED[parser].match(text, last + 1)
            if match and (parser != "iban" or _is_iban(match[1])):
                found.append((match.start(1), parser, match.end(1)))
    return sorted((start, KINDS.index(kind), end) for start, kind, end in set(found))


def _found(column: pa.Array) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    column = pc.fill_null(column, "")
    for text, lower in zip(column, pc.ascii_lower(column)):
        text = text.as_py()
        yield text, find(text, lower.as_py())


def spans(text: Column | str) -> Column:
    """The personal data in a text: an array of kind, start and end, by start and then kind.

    ``email``, ``ip``, ``card`` and ``phone`` stand for themselves.  ``login`` is a
    URL with a user's name, up to the end of the host; ``iban``, ``ssn`` and
    ``account`` are numbers after a word that announces them.  A number can be of
    several kinds.  A null or empty text has none.
    """

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found] for _, found in _found(column)]
        return pa.array(rows, pa.list_(_SPAN))

    return spans(text)


def masked(text: Column | str) -> Column:
    """The text with each datum replaced by its kind in brackets; of data that overlap, the first counts for all.

    A null text becomes empty.
    """

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        texts = []
        for text, found in _found(column):
            parts, at = [], 0
            for start, kind, end in found:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            texts.append("".join(parts) + text[at:])
        return pa.array(texts, pa.string())

    return mask(text)
