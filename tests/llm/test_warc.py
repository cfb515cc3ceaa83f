import base64
import hashlib
import json
import time

from pyspark.sql import functions as F

from cohortlens.llm.warc import archive, derive_records, page_links, page_text, page_title, read_records

SCHEMA = "record_id string, target_uri string, date string, status int, headers map<string,string>, payload string, content string"
# A made-up page for the test.
PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <a href="no"> -->
<script>var a = "<a href='no'>";</script><h1>Top</h1><p>One <b>bold</b>&nbsp;word<br>next 1 < 2</p>
<a class="x" href="/a?b=1&amp;c=2">in</a><a href='http://[bad'>odd</a><A HREF=other.html>out</A></body></html>"""


def responses(spark):
    return spark.createDataFrame([
        ("<urn:uuid:1>", "http://x.org/d/", "2023-01-01T00:00:00Z", 200, {"Server": "s"}, PAGE, "old"),
        (None, None, None, None, None, None, None),
        ("<urn:uuid:2>", "http://x.org/é", "2023-01-01T00:00:00Z", 404, {}, "plain ütext\r\n\r\nWARC/1.1", None),
    ], SCHEMA)


def test_each_response_gives_linked_metadata_and_text(spark):
    rows = {(r.refers_to, r.record_type): r for r in derive_records(responses(spark)).collect()}
    assert len(rows) == 6
    metadata, text = rows["<urn:uuid:1>", "metadata"], rows["<urn:uuid:1>", "conversion"]
    assert text.content == "Top\nOne bold word\nnext 1 < 2\ninoddout"
    found = json.loads(metadata.content)
    assert (found["title"], found["status"], found["headers"]) == ("A & B", 200, {"Server": "s"})
    assert found["links"] == [{"href": "/a?b=1&c=2", "url": "http://x.org/a?b=1&c=2"}, {"href": "http://[bad"},
                              {"href": "other.html", "url": "http://x.org/d/other.html"}]
    payload = "sha1:" + base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    assert metadata.payload_digest == text.payload_digest == payload
    assert text.target_uri == "http://x.org/d/" and text.content_length == len(text.content.encode())
    assert rows[None, "conversion"].content == ""
    assert len({r.record_id for r in rows.values()}) == 6


def test_records_survive_a_file(spark):
    rows = archive(derive_records(responses(spark))).collect()
    back = list(read_records(b"".join(bytes(r.warc) for r in rows)))
    assert len(back) == len(rows)
    for r, b in zip(rows, back):
        assert b == {k: r[k] for k in b} and set(b) >= {"record_id", "record_type", "content", "block_digest"}
        assert all(k in b for k in ("refers_to", "target_uri", "date") if r[k])


def test_archived_payload_digests_are_kept(spark):
    """The digest is made up; it stands for one of a compressed payload."""
    kept = F.when(F.col("record_id") == "<urn:uuid:1>", "sha1:ARCHIVED")
    rows = derive_records(responses(spark).withColumn("payload_digest", kept)).collect()
    computed = {r.refers_to: r.payload_digest for r in derive_records(responses(spark)).collect()}
    assert len(rows) == 6
    for r in rows:
        assert r.payload_digest == ("sha1:ARCHIVED" if r.refers_to == "<urn:uuid:1>" else computed[r.refers_to])


def test_no_rows(spark):
    assert derive_records(responses(spark).limit(0)).count() == 0


def test_text_of_broken_markup():
    assert page_text("") == "" and page_text("<p>a<p>b</div") == "a\nb</div"
    assert page_text("a" * 100_000 + "<" * 1000) == "a" * 100_000 + "<" * 1000


def test_markup_that_nothing_closes():
    assert page_text("<p>a<script>b<!-- c <i>d</i>") == "abd"
    assert page_text("a<!-- b --><script>c<script>d</script>e") == "a e"
    assert page_links("<a href='x'<a <a title=1 href=y", "http://h/") == [
        {"href": "x", "url": "http://h/x"}, {"href": "y", "url": "http://h/y"}]
    assert page_title("<title>a") is page_title("<title") is page_title("") is None
    assert page_title("<TITLE lang=en> a &lt; b </title ><title>c</title>") == "a < b"


def test_long_broken_pages_take_little_time():
    start = time.monotonic()
    for part in ("<script>", "<!--", "<head ", "<p ", "<a ", "<a href=\"", "<a href='\"", "<title>", "<title ", "< ", "</script "):
        page = part * (1_000_000 // len(part))
        page_text(page), page_links(page, "http://h/"), page_title(page)
    assert time.monotonic() - start < 60
