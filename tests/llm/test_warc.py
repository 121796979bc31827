"""ARC to WARC conversion: exact round trips of made-up archives."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from vitrine.llm import warc
from vitrine.llm.queries import converted_pages

BODY = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n%s"


def arc(version, docs, cut=0):
    more = b" 200 - - 0 f.arc" if version == 2 else b""
    about = b"%d 0 maker\nURL IP-address Archive-date\n" % version
    out = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (more, len(about), about)
    for url, date, body in docs:
        out += b"%s 192.0.2.7 %s text/html%s %d\n%s\n" % (url, date, more, len(body), body)
    return out[: len(out) - cut]


def test_header_lines_of_both_versions_and_odd_records():
    docs = [(b"http://a/b c", b"20010203040506", b"line\nWARC/1.1\r\n\x00\xff"), (b"dns:x", b"2001", b"")]
    for version in (1, 2):
        info, first, second = warc.parse_arc(arc(version, docs))
        assert info["url"].startswith("filedesc:") and int(info["length"]) == len(info["body"])
        assert (first["url"], first["body"]) == ("http://a/b c", docs[0][2])
        assert (second["url"], second["body"], second["truncated"]) == ("dns:x", b"", False)
        assert ("checksum" in first) == (version == 2)
    assert warc._iso("2001") == "2001-01-01T00:00:00Z"
    cut = list(warc.parse_arc(arc(1, [(b"http://a", b"2001", b"0123456789")], cut=4)))[-1]
    assert cut["truncated"] and cut["body"] == b"0123456"
    assert list(warc.parse_arc(b"")) == [] and list(warc.parse_arc(b"no length here\n")) == []


def test_records_survive_writing_and_reading(spark, scratch):
    same = ("é" * 60).encode()
    odd = b"WARC/1.1\r\n\r\n\r\n" + bytes(range(256))
    files = [("a", arc(1, [(b"http://x/%d" % i, b"20200101000000", BODY % (i, p)) for i, p in ((5, same), (3, b""), (9, odd))])),
             ("b", arc(2, [(b"http://x/%d" % i, b"20200101000000", BODY % (i, p)) for i, p in ((2, same), (7, same), (8, b""))])),
             ("c", None)]
    table = spark.createDataFrame(files, "path string, content binary")
    got = {r.page_id: r for r in converted_pages(table).collect()}
    want = {5: same, 3: b"", 9: odd, 2: same, 7: same, 8: b""}
    assert set(got) == set(want)
    for page, payload in want.items():
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[page].refers_to == (2 if page in (5, 7) else None)
        assert got[page].record_type == ("revisit" if page in (5, 7) else "response")
    records = warc.mark_revisits(warc.convert_arc(table), F.col("url"))
    warc.write_warc(records, f"{scratch}/w")
    back = warc.read_warc(spark, f"{scratch}/w").filter("warc_type != 'revisit'").collect()
    assert all(r.intact for r in back) and {bytes(r.payload) for r in back} >= {same, odd, b""}
    assert converted_pages(table.filter(F.lit(False))).count() == 0
