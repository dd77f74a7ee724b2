import random
import re

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm import personal_data as pd

# Made-up addresses and numbers.
PLAIN = "a@b.c_d@e.f jan+x@mail.example.org, 1.2.3.4.5 999.1.1.1 010.0.0.255 4111 1111-1111 1111 +49 (30) 1234-567 89 +1 2 x@y @z.de"


def slow(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and pd.luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_plain_findings_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b", "@", ".", "-", "_", "+", " ", "1", "25", "4111111111111111", "(", "é"]) for _ in range(rng.randint(0, 25)))
        assert sorted(pd.plain(text)) == sorted(slow(text)), text
    assert sorted(pd.plain(PLAIN)) == sorted(slow(PLAIN))


def test_disguises_are_found_where_they_stand():
    cases = {
        "write to jan.doe (at) example (dot) com today": ("email", "jan.doe (at) example (dot) com"),
        "jane at mail dot example dot org": ("email", "jane at mail dot example dot org"),
        "mail anna at example dot se today": ("email", "anna at example dot se"),
        "or anna at example dot museum": ("email", "anna at example dot museum"),
        "by jаn@exаmple.com": ("email", "jаn@exаmple.com"),  # Cyrillic а
        "call plus four nine three zero one two three four five": ("phone", "plus four nine three zero one two three four five"),
    }
    for text, (kind, source) in cases.items():
        known = pd.plain(text)
        assert source in [text[s.start : s.end] for s in known + pd.disguised(text, known) if s.kind == kind], text
    everyday = (
        "we met at the house. Then one or two left", "look at that dot on the wall", "Привет, это обычный текст.", "Look at the dot product of both",
        "we stopped at every dot along the line", "she left at noon. A dot remained", "at last dot and dash were sent", "point at a dot near you",
    )
    for clean in everyday:
        assert pd.disguised(clean, pd.plain(clean)) == []


def test_each_disguise_is_found_alone():
    # Made-up addresses and numbers.
    cases = {
        "anna { at } example.com": "email", "anna < at > example.com": "email", "anna (  at  ) example.com": "email", "anna[\tAT ]example.com": "email",
        "anna@example { dot } com": "email", "plus 44 20 7946 0123": "phone", "+44 20 7946 zero one two": "phone", "10.0.0.one": "ip",
    }
    for text, kind in cases.items():
        assert pd.disguised(text, pd.plain(text)) == [(kind, 0, len(text))], text


def test_odd_rows(spark):
    rows = odd_texts(random.Random(1)) + [(9, PLAIN)]
    found = pd.find(documents(spark, rows)).collect()
    assert len(found) == len(rows) and [len(r.findings) > 0 for r in found if r.doc_id == 9] == [True]
    assert all(r.findings == [] for r in found if r.doc_id != 9)
    assert pd.find(documents(spark, [])).collect() == []


def test_very_long_runs_take_linear_time():
    assert pd.plain("a" * 300_000 + " " + "1" * 300_000 + "." * 300_000) == []
    assert pd.disguised((" " * 300_000 + "x") * 2 + "one", []) == []
    assert invented(random.Random(1), 3)
