"""Archives by an exact round trip, and archives that are damaged. All pages are made up for the tests."""

import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest

from driftlake.llm import warc

SAME = "<p>the same page</p>" * 100


def test_archives_give_back_all_pages(spark, tmp_path):
    pages = [(1, "http://a.example/", SAME), (7, "http://b.example/ü", SAME), (7, "http://b.example/ü", SAME),
             (None, "http://c.example/\r\nX-Field: 1", SAME), (2, None, "short"), (3, "", "short"), (4, "u", None),
             (5, "u", "long" * 5_000_000), (6, "u", "é\0\r\n\r\n\x1f")]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    warc.write_archives(rows.coalesce(2), path)
    found = {}
    for r in warc.read_archives(spark, path).collect():
        found.setdefault(r.record_id, []).append(r)
    assert sum(map(len, found.values())) == len(pages)
    for page_id, url, html in pages:
        body = (html or "").encode()
        for r in found[f"<urn:page:{'' if page_id is None else page_id}>"]:
            assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
            revisit = html == SAME and page_id != 7
            assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:7>") if revisit else ("response", None))
            assert (r.payload, r.intact) == ((None, None) if revisit else (body, True))
            assert r.url == (None if url is None else url.replace("\r\n", ""))
    # Any gzip reader finds the same records, one a member.
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path).glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == len(pages)
    warc.write_archives(rows.limit(0), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_long_archives_are_read_as_a_stream(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages.coalesce(1), path)
    monkeypatch.setattr(warc, "WHOLE_BYTES", 0)
    assert sorted(r.payload.decode() for r in warc.read_archives(spark, path).collect()) == sorted(f"page {i}" for i in range(50))


def record(payload, page_id=1):
    return warc.pack_record(page_id, "u", payload, hashlib.sha1(payload).digest(), None, False, "2026-01-01T00:00:00Z")


def test_records_are_framed_and_checked():
    good = [record(b"x" * n, n) for n in (0, 10, 600_000)]
    zeros = b"\0" * 300_000
    found = list(warc.read_records(io.BytesIO(good[0] + zeros + good[1] + good[2] + zeros)))
    assert [len(warc._row(r)[5]) for r in found] == [0, 10, 600_000]
    assert list(warc.read_records(io.BytesIO(b""))) == []
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[2][:-30])))
    text = gzip.decompress(good[1])
    changed = next(warc.read_records(io.BytesIO(gzip.compress(text.replace(b"xxx", b"xyx", 1)))))
    assert warc._row(changed)[-1] is False
    for broken in (text[:-5], text + b"more", text.replace(b"WARC/1.1", b"HTTP/1.1"), b"no record at all"):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(gzip.compress(broken))))
    with pytest.raises(zlib.error):
        list(warc.read_records(io.BytesIO(b"plain text")))
