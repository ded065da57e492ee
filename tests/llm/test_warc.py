import base64
import hashlib

from tickframe.llm import warc
from tickframe.session import scratch_path

PAGES = [(1, "http://a.example/x", "<p>" + "é" * 50), (2, None, None), (3, "http://b.example/ y", ""), (4, "u", "<p>" + "é" * 50),
         (5, "u", "long " * 60_000), (-6, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n")]


def _round_trip(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, _digest string")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path, archive_bytes=100_000, **options)
    return {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}


def test_round_trip_and_revisits(spark):
    found = _round_trip(spark, PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row["payload"] == (None if row["record_type"] == "revisit" else data)
    assert {i: r["refers_to"] for i, r in found.items()} == {1: None, 2: None, 3: 2, 4: 1, 5: None, -6: None}


def test_pages_without_an_id_and_spaces_in_urls(spark):
    big = 2**53 + 1
    found = _round_trip(spark, [(None, " http://a.example/b c\n", "<p>x"), (big, "u", "<p>x"), (big + 2, "u", "<p>x")])
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {None: ("response", None), big: ("response", None), big + 2: ("revisit", big)}
    assert found[None]["url"] == "http://a.example/b%20c" and found[None]["payload"] == b"<p>x"


def test_small_payloads_can_stay_responses(spark):
    assert [r["record_type"] for _, r in sorted(_round_trip(spark, PAGES, min_revisit_bytes=1).items())].count("revisit") == 1


def test_no_pages(spark):
    assert _round_trip(spark, []) == {}
