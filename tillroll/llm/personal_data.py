"""Personal data in texts: addresses and numbers, plain or disguised.

Plain emails, IP addresses, card and phone numbers are found as written.
Disguised ones are found in a normalised text: letters that only look Latin
become Latin, spelled digits become digits, and "(at)" and "dot" become signs.
Every normalised character remembers the stretch of the source it stands for,
so a finding is reported where it stands in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGIT = re.compile(r"[0-9]")
# A run of digits can only match from its start, so no other start is tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip("абвгеіјкмнорсѕтухАВЕІЈКМНОРСЅТУХαινορτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "a6BreijkmhopcstyxABEIJKMHOPCSTYXaivoptuABEZHIKMNOPTYX"))
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
DISGUISED_DOT = r"(?:\s+dot\s+|\s*[(\[{<]\s*dot\s*[)\]}>]\s*)"
# A bare "at" is an everyday word; it counts only before a name with a disguised dot and an ending.  "At the dot" and
# "dot and" are no addresses, so neither such a name nor such an ending counts.
NO_NAME = r"(?!(?:the|an?|this|that|these|those|each|every|any|some|one|my|your|his|her|its|our|their)\s)"
ENDING = r"(?!(?:the|and|or|of|was|were|are|with|for|from|that|this|then|when|which)(?!\w))[a-z]{2,}"
# White space before a sign is taken from its start only, so long runs of it are read once.
REWRITTEN = re.compile(
    r"(?:(?<!\s)\s+)?[(\[{<]\s*(?:(?P<at>at)|(?P<dot>dot))\s*[)\]}>]\s*"
    rf"|(?<!\s)\s+(?P<plain_at>at)\s+(?={NO_NAME}[\w.-]+(?:{DISGUISED_DOT}[\w.-]+)*?{DISGUISED_DOT}{ENDING}(?!\w))|(?<!\s)\s+(?P<plain_dot>dot)\s+"
    rf"|(?<![^\W_])(?P<digit>{'|'.join(DIGIT_WORDS)})(?![^\W_])|(?<![^\W_])(?P<plus>plus)\s+(?={'|'.join(DIGIT_WORDS)}|[0-9])"
    r"|(?P<foreign>[Ͱ-ӿ！-～])",
    re.IGNORECASE,
)
SIGNS = {"at": "@", "plain_at": "@", "dot": ".", "plain_dot": ".", "plus": "+"}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each "@" outwards: a known domain after it, and the longest run of fitting characters before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                done = domain.end()
                yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))


def _count(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def plain(text: str) -> list[Span]:
    """Identifiers as written; within a kind, leftmost matches that do not overlap."""
    found = list(_emails(text)) if "@" in text else []
    if DIGIT.search(text):
        found += (Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *m.span()))
        found += (Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= _count(m[0]) <= 15)
    return found


def normalised(text: str) -> tuple[str, list[int], list[int], list[bool]]:
    """The text without disguises; for each character the start and end of its source, and whether it was rewritten."""
    out, starts, ends, new, done = [], [], [], [], 0

    def copied(upto: int) -> None:
        out.append(text[done:upto])
        starts.extend(range(done, upto))
        ends.extend(range(done + 1, upto + 1))
        new.extend([False] * (upto - done))

    for m in REWRITTEN.finditer(text):
        kind = m.lastgroup
        if kind == "digit":
            sign = str(DIGIT_WORDS.index(m[kind].lower()))
        elif kind == "foreign":
            sign = LOOKALIKES.get(m[0]) or (chr(ord(m[0]) - 0xFEE0) if m[0] >= "！" else m[0])
        else:
            sign = SIGNS[kind]
        copied(m.start())
        out.append(sign)
        starts.append(m.start())
        ends.append(m.end())
        new.append(sign != m[0])
        done = m.end()
    copied(len(text))
    return "".join(out), starts, ends, new


def disguised(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only in the normalised text and overlap with none of ``known``."""
    if not REWRITTEN.search(text):
        return []
    clean, starts, ends, new = normalised(text)
    found = []
    for kind, a, b in plain(clean):
        start, end = starts[a], ends[b - 1]
        if any(new[a:b]) and not any(k.start < end and start < k.end for k in known):
            found.append(Span(kind, start, end))
    return found


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, findings)`` for every row of ``docs``.

    ``findings`` are structs of ``kind``, ``start`` and ``end`` (characters,
    end exclusive) and ``disguised``, ordered by kind as in :data:`KINDS`, then
    start.  A null or empty text has none; a repeated row repeats its own.
    Other columns of ``docs`` are not read.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = plain(text)
                every = [(*s, False) for s in known] + [(*s, True) for s in disguised(text, known)]
                every.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[3]))
                rows.append([dict(zip(("kind", "start", "end", "disguised"), s)) for s in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, FINDINGS)], ["doc_id", "findings"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(searched, f"doc_id {kind}, findings array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")
