import hashlib

from eventlake.llm import warc


def archive(spark, scratch, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_archives(warc.resolve_revisits(pages), scratch)
    return {r.page_id: r for r in warc.read_archives(spark, scratch).collect()}


def test_pages_survive_the_round_trip(spark, scratch):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 20
    texts = {3: long, 8: long, 5: long, 9: "short", 2: "short", 1: None, 4: "", None: long, 6: "x" * 300_000}
    rows = [(i, f"http://site.example/{i}\r\nX-Added: 1", t, 0) for i, t in texts.items()]
    found = archive(spark, scratch, rows)
    assert set(found) == set(texts)
    for page, text in texts.items():
        payload = (text or "").encode()
        again = text == long and page != 3
        row = found[page]
        assert (row.record_type, row.refers_to) == (("revisit", 3) if again else ("response", None))
        assert row.payload == (None if again else payload)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.url.endswith("%20%20X-Added:%201")


def test_repeated_rows_and_missing_urls(spark, scratch):
    pages = spark.createDataFrame([(1, None, "y" * 200)] * 2, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), scratch)
    assert [r.record_type for r in warc.read_archives(spark, scratch).collect()] == ["response"] * 2


def test_no_pages(spark, scratch):
    assert archive(spark, scratch, []) == {}
