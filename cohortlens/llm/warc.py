"""Build derived WARC records: link metadata and plain text for each archived response.

A response gives two records. The ``metadata`` record describes it as JSON: status, headers, title and
outgoing links. The ``conversion`` record holds its text without markup. Both name the response in
WARC-Refers-To and keep its target, date and payload digest, so that they can be traced back and
stored apart from it. ``write_record`` and ``read_records`` turn records into WARC files and back.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--|<(?:script|style|template|noscript)\b", re.I)
HEAD = re.compile(r"<head\b", re.I)
TITLE = re.compile(r"<title\b", re.I)
ANCHOR = re.compile(r"<a\b", re.I)
HREF = re.compile(r"""[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|"
                   r"blockquote|pre|form|main|aside|hr|dd|dt|dl)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
BLANKS = re.compile(r"[ \t\r\f\v ]+")
LINES = re.compile(r" ?\n[ \n]*")

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "date string, content_type string, block_digest string, payload_digest string, "
                 "content_length long, content string")


def digest(data: bytes) -> str:
    """A WARC digest: the algorithm's name and the SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """An identifier that depends only on what the record is made from, so that reruns agree."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(parts))}>"


def closing(opening: str) -> re.Pattern[str]:
    """What ends the markup that starts like this."""
    return re.compile("-->" if opening == "<!--" else rf"</{opening[1:]}\s*>", re.I)


def cut(page: str, openings: re.Pattern[str]) -> str:
    """The page with a space in place of each element that starts so; those that nothing closes stay.

    One pass forward: a closing tag that is missing once is not looked for again.
    """
    kept, start, place, unclosed = [], 0, 0, set()
    while found := openings.search(page, place):
        place, name = found.end(), found[0].lower()
        end = None if name in unclosed else closing(name).search(page, place)
        if end:
            kept.append(page[start:found.start()])
            start = place = end.end()
        else:
            unclosed.add(name)
    return " ".join([*kept, page[start:]])


def page_title(page: str) -> str | None:
    """The text of the page's first title, if it has one."""
    found = TITLE.search(page)
    start = page.find(">", found.end()) + 1 if found else 0
    end = closing("<title").search(page, start) if start else None
    return html.unescape(page[start:end.start()]).strip() if end else None


def page_text(page: str) -> str:
    """The text of an HTML page: one line for each block, without scripts, styles and markup."""
    body = BLANKS.sub(" ", cut(cut(page, HEAD), HIDDEN).replace("\n", " "))
    # Behind the last ">" no tag ends, so none is looked for there.
    end = body.rfind(">") + 1
    text = html.unescape(TAG.sub("", BREAK.sub("\n", body[:end])) + body[end:])
    return LINES.sub("\n", BLANKS.sub(" ", text)).strip()


def page_links(page: str, base: str) -> list[dict[str, str]]:
    """The page's links in order, each resolved against the page's address where that is possible."""
    links = []
    for anchor in ANCHOR.split(cut(page, HIDDEN))[1:]:
        match = HREF.match(anchor)
        if not match:
            continue
        target = html.unescape(next(g for g in match.groups() if g is not None)).strip()
        try:
            links.append({"href": target, "url": urljoin(base, target)})
        except ValueError:
            links.append({"href": target})
    return links


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response.

    ``responses`` has the columns record_id, target_uri, date, status (int), headers (map of strings)
    and payload (the decoded page); other columns are ignored. A null payload counts as empty and a
    null header map as no headers; a null record_id gives a null ``refers_to``. Repeated responses
    give repeated records. ``content_length`` and ``block_digest`` are of the record's own content in
    UTF-8. An optional column payload_digest has the digests of the archived payloads, which are kept as
    they are; where it is missing or null, the digest is that of the decoded page in UTF-8. Pages are read whole, in time that
    grows with their length, broken markup included. An empty table gives no rows.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for source, uri, date, status, headers, payload, archived in batch.itertuples(index=False, name=None):
                page, uri = payload or "", uri or ""
                of_payload = archived or digest(page.encode())
                headers = dict(headers) if headers is not None else {}
                metadata = json.dumps({
                    "status": None if pd.isna(status) else int(status), "headers": headers,
                    "title": page_title(page),
                    "links": page_links(page, uri)}, ensure_ascii=False, sort_keys=True)
                for kind, content_type, content in (
                        ("metadata", "application/json", metadata),
                        ("conversion", "text/plain", page_text(page))):
                    data = content.encode()
                    records.append((record_id(kind, source or "", uri, of_payload), kind, source, uri, date,
                                    content_type, digest(data), of_payload, len(data), content))
            yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])

    archived = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    columns = responses.select("record_id", "target_uri", F.col("date").cast("string"),
                               F.col("status").cast("int"), "headers", "payload", archived.cast("string"))
    return columns.mapInPandas(derive, RECORD_SCHEMA)


HEADER_OF = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To",
             "target_uri": "WARC-Target-URI", "date": "WARC-Date", "block_digest": "WARC-Block-Digest",
             "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type"}


def write_record(record: dict[str, str | None]) -> bytes:
    """One record as it stands in a WARC file; fields without a value are left out."""
    content = (record["content"] or "").encode()
    head = [f"{name}: {record[field]}" for field, name in HEADER_OF.items() if record.get(field)]
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(content)}", "", ""]).encode() + content + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[dict[str, str]]:
    """The records of an uncompressed WARC file, with their headers under the names used here."""
    field_of, start = {name.lower(): field for field, name in HEADER_OF.items()}, 0
    while (end := data.find(b"\r\n\r\n", start)) >= 0:
        headers = dict(line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:])
        body, length = end + 4, int(headers.pop("Content-Length"))
        yield ({field_of[k.lower()]: v for k, v in headers.items() if k.lower() in field_of}
               | {"content": data[body:body + length].decode()})
        start = body + length + 4


def archive(records: DataFrame) -> DataFrame:
    """The records with a column ``warc``: the bytes to append to a WARC file."""
    fields = [*HEADER_OF, "content"]

    @F.pandas_udf("binary")
    def serialise(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([write_record(dict(zip(fields, row))) for row in rows.itertuples(index=False, name=None)])

    return records.withColumn("warc", serialise(F.struct(*fields)))
