"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby
raise or lower their score.

Mail and IP addresses, payment cards and phone numbers are reported whenever their form and
checksum hold; context only moves their score. Bank accounts (IBAN) need a valid checksum.
Credentials have no checksum, so a word such as "token" or "password" must introduce them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
BASE_KINDS = KINDS[:4]

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

# Possessive and anchored forms keep every search linear in the text, whatever it holds.
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Characters of an IBAN by the country that it starts with.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
# A lookahead, so that an account is also found behind a word that looks like the start of one.
_IBAN = re.compile(rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_ACCOUNTS})(?![A-Za-z0-9]))")
# The word may end a longer name (API_TOKEN) and may stand in quotes, as in JSON.
_SECRET = re.compile(
    r"(?i)(?<![^\W_])(?:token|secret|password|passwd|(?:api|access|secret)[_ -]?key)[\"']?[ \t]{0,8}[=:][ \t]{0,8}[\"']?([A-Za-z0-9_/+=-]{16,})"
)

#: Words that make a kind likelier when they stand within CONTEXT characters before a span.
CONTEXT = 40
SUPPORT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|mail)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|client)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telephone)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|transfer)\b"),
    "secret": re.compile(r"(?i)\b(?:bearer|auth|login|credentials?)\b"),
}
#: Words that speak against personal data: what follows is a version, a part number or an example.
AGAINST = re.compile(r"(?i)\b(?:version|release|isbn|serial|order no|example)\b")
#: Score of a span whose form and checksum hold, before its context counts.
START_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.8}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an IBAN hold."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor = 0
    for m in _DOMAIN.finditer(text):
        before = text[floor : m.start()]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        if local:
            yield m.start() - local, m.end()
        floor = m.end() if local else m.start() + 1


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod97(m[1].replace(" ", "")):
            yield "iban", *m.span(1)
    for m in _SECRET.finditer(text):
        yield "secret", *m.span(1)


def spans_of(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span, in code points, by start and then kind."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = text[max(0, start - CONTEXT) : start]
        score = START_SCORE[kind] + 0.1 * bool(SUPPORT[kind].search(near)) - 0.2 * bool(AGAINST.search(near))
        found.append((kind, start, end, round(score, 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _found(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, s)) for s in spans_of(t)] for t in texts.to_pylist()], _ARROW_SPANS)


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else redact_text(t) for t in texts.to_pylist()], pa.string())


def redact_text(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end, _ in spans_of(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find(text: Column | str) -> Column:
    """An array of (kind, start, end, score) per text, positions in code points. Null and
    empty texts have an empty array; every text is searched whole."""
    return F.arrow_udf(_found, SPANS)(text)


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The same rows and columns with personal data in `text` replaced by its kind, such as
    [EMAIL]; the column `length`, if there is one, follows the new text. Null stays null."""
    out = docs.withColumn(text, F.arrow_udf(_redacted, "string")(text))
    if length in docs.columns:
        out = out.withColumn(length, F.length(text).cast(docs.schema[length].dataType))
    return out


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
