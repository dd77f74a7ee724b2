import hashlib
import random
import uuid

import pytest

from tests.llm.rows import invented
from tillroll.llm import warc
from tillroll.session import shared_dir

SCHEMA = "page_id long, url string, html string, payload string, key string, digest int, original string"


def pages(spark, rows):
    """Rows with columns named like those that the operator uses inside."""
    return spark.createDataFrame([(i, u, h, "p", "k", 1, "o") for i, u, h in rows], SCHEMA)


def archived(spark, rows, least=100):
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(pages(spark, rows), folder, "page_id", "url", "html", least)
    return folder


def odd_pages():
    rng = random.Random(4)
    again, other = invented(rng, 200), "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    rows = [(1, "http://a/", again), (7, None, again), (3, "http://c/\nd e", again), (4, "u", None), (5, "u", ""), (6, "u", "short"), (2, "u", "short")]
    return rows + [(8, "u", other), (9, "u", other), (10, "u", invented(rng, 60_000)), (None, "u", again), (11, "u", "\r\n\r\n"), (12, "u", "x" * 99), (13, "u", "x" * 99), (14, "u", "y" * 100), (15, "u", "y" * 100)]


def test_archives_give_back_every_page(spark):
    rows = odd_pages()
    found = warc.resolve_revisits(warc.read_archives(spark, archived(spark, rows)), with_payload=True).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    for i, _, html in rows:
        row, body = by_id[None if i is None else str(i)], (html or "").encode()
        original = largest[html or ""]
        revisit = len(body) >= 100 and original != i
        assert bytes(row.payload) == body and row.payload_bytes == len(body)
        assert row.payload_digest == hashlib.sha1(body).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", str(original)) if revisit else ("response", None))


def test_repeated_payloads_are_stored_once(spark):
    long = invented(random.Random(5), 5000)
    folder = archived(spark, [(i, "u", long) for i in range(20)] + [(19, "u", long)])
    content = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(folder).collect())
    assert content.count(long.encode()) == 2  # the row of the original is there twice
    records = warc.read_archives(spark, folder)
    assert records.where("record_type = 'revisit' and payload is null").count() == 19
    assert warc.resolve_revisits(records).where(f"payload_bytes = {len(long.encode())}").count() == 21


def test_compressed_archives_of_others(spark):
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    record = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <{}>\r\n{}Content-Length: {}\r\n\r\n{}\r\n\r\n"
    info = record.format("warcinfo", 1, "", 5, "a: b\n")
    lone = record.format("revisit", 2, "WARC-Refers-To: <9>\r\nWARC-Payload-Digest: sha1:ABC\r\n", 0, "")
    spark.createDataFrame([(info + lone,)], "value string").write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)
    found = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert found["<1>"].payload == b"a: b\n" and found["<2>"].payload is None
    assert warc.resolve_revisits(warc.read_archives(spark, folder)).where("record_type = 'revisit'").first().payload_bytes is None


def test_damaged_archives_fail(spark):
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    spark.createDataFrame([("WARC/1.1\r\nContent-Length: 99\r\n\r\nshort",)], "value string").write.text(folder)
    with pytest.raises(Exception, match="the archive ends within record"):
        warc.read_archives(spark, folder).count()


def test_empty_table(spark):
    folder = archived(spark, [])
    assert warc.resolve_revisits(warc.read_archives(spark, folder)).collect() == []
