"""Archives written and read back: payloads, segments, revisits, and damaged files."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from graphloom.llm.warc import decode_response, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, segment int"


def round_trip(spark, path, pages, **sizes):
    write_archives(spark.createDataFrame([(*p, "d", 1) for p in pages], SCHEMA), str(path), **sizes)
    return read_archives(spark, str(path)).collect()


def expected(pages):
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        if len((html or "").encode()) >= 100:
            first.setdefault(html, page_id)
    out = collections.Counter()
    for page_id, url, html in pages:
        body = (html or "").encode()
        refers = first.get(html, page_id)
        again = refers != page_id
        out[page_id, url, "revisit" if again else "response", None if again else body, len(body),
            hashlib.sha256(body).hexdigest(), refers if again else None] += 1
    return out


def found(rows):
    return collections.Counter((r.page_id, r.url, r.record_type, None if r.payload is None else bytes(r.payload),
                                r.payload_bytes, r.payload_digest, r.refers_to) for r in rows)


@pytest.mark.parametrize("sizes", [{}, {"segment_bytes": 50, "chunk_bytes": 7, "archive_bytes": 30_000, "compression": "none"}])
def test_round_trip(spark, tmp_path, sizes):
    draw = random.Random(5)
    letters = ["a", "é", "\U0001f600", "\r\n", "\r\n\r\n", "0\r\n\r\n", "\n", "WARC/1.1\r\n", "\x00", " "]
    pages = [(i, f"http://a.example/{i}", "".join(draw.choices(letters, k=draw.randint(0, 200)))) for i in range(40)]
    pages += [(100 + i, None, "the same page " * 20) for i in range(30)] + [(50, "http://b.example", "the same page " * 20)]
    pages += [(200, "", None), (201, "x", ""), (202, "x", "short"), (203, "x", "short"), (204, "x", "long " * (2000 if sizes else 200_000))]
    pages += [(50, "http://b.example", "the same page " * 20)]
    assert found(round_trip(spark, tmp_path / "warc", pages, **sizes)) == expected(pages)


def test_pages_without_an_id(spark, tmp_path):
    page = "a page of some length " * 10
    rows = round_trip(spark, tmp_path / "a", [(None, "u", page), (None, "u", page)])
    assert [(r.page_id, r.record_type) for r in rows] == [(None, "response")] * 2
    rows = round_trip(spark, tmp_path / "b", [(None, "a\r\nb", page), (4, "u", page)])
    assert sorted((r.url, r.record_type, r.refers_to) for r in rows) == [("a%0D%0Ab", "revisit", 4), ("u", "response", None)]


def test_no_pages(spark, tmp_path):
    assert round_trip(spark, tmp_path / "warc", []) == []


def records(*pieces):
    """A page in segments, made up for the test: (number, text, total length or None)."""
    out = b""
    for number, text, total in pieces:
        kind = "WARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nPage-ID: 1" if number == 1 else (
            f"WARC-Type: continuation\r\nWARC-Record-ID: <urn:b{number}>\r\nWARC-Segment-Origin-ID: <urn:a>")
        length = f"WARC-Segment-Total-Length: {total}\r\n" if total else ""
        out += (f"WARC/1.1\r\n{kind}\r\nWARC-Segment-Number: {number}\r\n{length}Content-Length: {len(text)}\r\n\r\n"
                f"{text}\r\n\r\n").encode()
    return out


def test_segments_in_several_archives(spark, tmp_path):
    (tmp_path / "1.warc").write_bytes(records((3, "3\r\nxyz\r\n0\r\n\r\n", 60)))
    (tmp_path / "2.warc").write_bytes(records((2, "ed\r\n\r\n", None), (1, "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunk", None)))
    assert bytes(read_archives(spark, str(tmp_path)).first().payload) == b"xyz"


@pytest.mark.parametrize("content", [
    records((1, "HTTP/1.1 200 OK", None), (3, "\r\n\r\nabc", 22)), records((1, "HTTP/1.1 200 OK\r\n\r\nab", 99)),
    records((1, "HTTP/1.1 200 OK\r\n\r\nab", 21))[:-6], b"not an archive\r\n\r\n"])
def test_damaged_archives_fail(spark, tmp_path, content):
    (tmp_path / "1.warc").write_bytes(content)
    with pytest.raises(Exception, match="missing|length says|no record begins"):
        read_archives(spark, str(tmp_path)).collect()


def test_chunks():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert decode_response(head + b"5;name=value\r\nab\r\nc\r\n1\r\nd\r\n0\r\n\r\n") == b"ab\r\ncd"
    with pytest.raises(ValueError):
        decode_response(head + b"2\r\nabc\r\n0\r\n\r\n")
