import gzip
import hashlib

from zonelens.llm.web_archives import archived_pages, read_captures, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark):
    long, odd = "é" * 60, "WARC/1.1\r\n\r\n\r\n<p>" + "x" * 100_000 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    html = {1: None, 2: "", 3: "short", 4: "short", 9: long, 7: long, 8: long, 5: odd, 6: "\n"}
    rows = [(i, f"http://a/{i}\r\nX: y" if i % 2 else None, h, "clash") for i, h in html.items()] + [(None, "u", "x", "y"), (6, "u", "\n", "y")]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(pages).collect()}
    for i, text in html.items():
        data = (text or "").encode()
        again = i in (8, 9)
        assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", 7 if again else None)
    assert len(found) == len(html) + 1 and found[None][0] == 1
    captures = {r.capture_id: r for r in read_captures(spark, write_archives(pages)).collect()}
    assert bytes(captures["<urn:page:5:response>"].response.payload).decode() == odd
    assert captures["<urn:page:5:response>"].request.target_uri == "http://a/5%0D%0AX: y"
    assert archived_pages(pages.limit(0)).count() == 0


def test_every_row_is_a_capture(spark):
    long = "x" * 200
    rows = [(1, "a", "one"), (1, "b", "two"), (1, "b", "two"), (2, "c", long), (2, "d", long), (3, "e", long), (None, "f", long), (None, "g", "one"), (None, "g", "one")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, len(text), digest(text), *(("revisit", 3) if text == long and i != 3 else ("response", None))) for i, _, text in rows]
    assert sorted(map(tuple, archived_pages(pages).collect()), key=str) == sorted(expected, key=str)
    captures = read_captures(spark, write_archives(pages)).collect()
    assert sorted(r.response.target_uri for r in captures) == sorted(r.request.target_uri for r in captures) == sorted(url for _, url, _ in rows)
    assert all(len(r.metadata) == 1 for r in captures)


def test_archives_of_others(spark, scratch):
    record = lambda kind, name, more, body: (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n").encode()
    http = "Content-Type: application/http; msgtype=response\r\n"
    parts = [record("warcinfo", "i", "", "software: x"), record("response", "a", http, "HTTP/1.1 200 OK\r\n\r\nhello"),
             record("request", "b", "WARC-Concurrent-To: <a>\r\n", "GET /"), record("request", "c", "", "GET /lost")]
    with open(f"{scratch}/each.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, parts)))
    rows = {r.capture_id: r for r in read_captures(spark, scratch).collect()}
    assert rows["<a>"].response.payload == b"hello" and rows["<a>"].request.record_id == "<b>"
    assert rows["<c>"].response is None and rows["<c>"].request.record_id == "<c>"


def test_large_payloads_are_passed_on_in_parts(spark, monkeypatch):
    pages = spark.createDataFrame([(i, "u", f"{i}" * 400) for i in range(10, 20)], "page_id long, url string, html string")
    monkeypatch.setattr("zonelens.llm.web_archives.BATCH_BYTES", 1000)
    captures = read_captures(spark, write_archives(pages)).collect()
    assert sorted(bytes(r.response.payload).decode() for r in captures) == [f"{i}" * 400 for i in range(10, 20)]
