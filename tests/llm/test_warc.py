import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

from apptrail.llm.warc import read_archive, read_chunks, write_archive

#: Made-up pages: equal and empty payloads, record separators and record starts inside a payload.
LONG = "<p>päge</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
PAGES = [(1, "http://a.example/x y", LONG), (2, "http://a.example/", LONG), (3, None, None), (4, "u", ""),
         (5, "u", "short"), (6, "u", "short"), (7, "u\r\nEvil: 1", "z" * 100), (None, "u", "z" * 100), (7, "u", "z" * 100)]


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    path = write_archive(pages, f"{scratch}/pages-one", chunk_bytes=97)
    got = Counter(map(tuple, read_archive(spark, path).collect()))
    firsts = {LONG: 1, "z" * 100: 7}
    want = Counter()
    for page, _, html in PAGES:
        raw = (html or "").encode()
        first = firsts.get(html)
        revisit = first is not None and page != first
        want[page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response",
             first if revisit else None] += 1
    assert got == want
    chunks = read_chunks(spark, path)
    assert chunks.where("octet_length(chunk) > 97").count() == 0
    assert chunks.where("page_id = 1").count() == -(-len(LONG.encode()) // 97)


def test_files_parse_by_content_length(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = write_archive(pages, f"{scratch}/pages-two")
    records = 0
    for file in Path(path).glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert rest[size:size + 4] == b"\r\n\r\n"
            data, records = rest[size + 4:], records + 1
    assert records == len(PAGES)


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(spark, write_archive(pages, f"{scratch}/none")).count() == 0
