"""The text rules against their independent SQL formulations on random strings.

The strings are made up for the test: random digits, separators, spaces,
times and letters in the shapes the exports use, plus noise.
"""

from __future__ import annotations

import random

import duckdb
import pytest

from tillroll.functions.dates import parse_lenient_date
from tillroll.functions.email import email_status
from tillroll.functions.numbers import parse_number
from tillroll.plans import cleaning_sql

SEPARATORS = ["-", "/", ".", " ", "--", ":", ""]


def _num(rng: random.Random) -> str:
    return rng.choice(
        [
            str(rng.randint(0, 9)),
            f"{rng.randint(0, 99):02d}",
            str(rng.randint(0, 40)),
            str(rng.randint(1000, 2999)),
            f"{rng.randint(0, 9999):04d}",
            str(rng.randint(0, 99999)),
        ]
    )


def date_texts(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.6:
            s = _num(rng) + rng.choice(SEPARATORS) + _num(rng) + rng.choice(SEPARATORS) + _num(rng)
            if rng.random() < 0.2:
                s += rng.choice([" 10:30", " 1:05:09", " 23:59:59.123", "T10:00", " x"])
        elif kind < 0.75:
            s = f"{rng.randint(1800, 2100)}{rng.randint(0, 13):02d}{rng.randint(0, 32):02d}"
        elif kind < 0.85:
            s = f"{rng.randint(1000, 2999)}-{rng.randint(0, 13)}"
        else:
            s = "".join(rng.choice("0123456789-/. abNA") for _ in range(rng.randint(0, 12)))
        if rng.random() < 0.1:
            s = rng.choice([" ", "  "]) + s + rng.choice(["", " "])
        out.append(s)
    return out


def number_texts(n: int, seed: int = 6) -> list[str]:
    rng = random.Random(seed)
    pieces = ["", "-", "+", " ", "."] + [str(d) for d in range(10)] + ["e", "E", "e-", "x", ",", "$", "d", "NaN", "inf"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def email_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    pieces = ["a", "Z", "0", ".", "_", "%", "+", "-", "@", "..", "x.co", ".com", " ", "\n", "\r", "é", "example", "c"]
    local_chars = "abcXYZ019._%+- é"
    domain_chars = "abc019.-_"

    def word(chars: str, low: int, high: int) -> str:
        return "".join(rng.choice(chars) for _ in range(rng.randint(low, high)))

    out = []
    for _ in range(n):
        if rng.random() < 0.6:
            s = word(local_chars, 0, 6) + "@" + word(domain_chars, 0, 6) + "." + word("abcZé1", 0, 4)
            s += rng.choice(["", "", "", "\n", "\r", "\n\n", " ", "."])
        else:
            s = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 10)))
        out.append(s)
    return out


def _duck(values: list[str], expr: str) -> list:
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return [r[0] for r in con.execute(f"SELECT {expr} FROM t ORDER BY i").fetchall()]


def _spark(spark, values: list[str], column) -> list:
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r[0] for r in df.orderBy("i").select(column).collect()]


@pytest.mark.parametrize(
    "make, spark_expr, sql_expr",
    [
        (date_texts, lambda: parse_lenient_date("v"), cleaning_sql.parsed_date("v")),
        (number_texts, lambda: parse_number("v"), cleaning_sql.number("v")),
        (email_texts, lambda: email_status("v"), cleaning_sql.email_status("v")),
    ],
    ids=["dates", "numbers", "emails"],
)
def test_rule_agrees_with_sql(spark, make, spark_expr, sql_expr):
    values = make(3000)
    got = _spark(spark, values, spark_expr())
    want = _duck(values, sql_expr)
    diffs = [(v, a, b) for v, a, b in zip(values, got, want) if a != b]
    assert not diffs, diffs[:10]
