"""WARC derivatives: metadata and plain-text conversion records made from web responses.

A record is a row: ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
``date``, ``content_type``, ``headers`` (the complete WARC header block) and
``block`` (its bytes).  A record's bytes in a file are its headers, its block and two line ends.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import mapped

RECORD = ("record_id string, record_type string, refers_to string, target_uri string, "
          "date string, content_type string, headers string, block binary")
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAK = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|"
                   r"blockquote|pre|title|head|body|main|aside|dd|dt|form|option)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def digest(data: bytes) -> str:
    """The usual digest label: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """An identifier that depends on the parts only, so reruns name a record alike."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(map(str, parts)))}>"


def header_block(fields: dict[str, str | None]) -> str:
    """WARC header lines; absent fields are left out and line breaks in values become blanks."""
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""])


def visible_text(page: str) -> str:
    """A page's text: one line per block, without markup, scripts, styles and comments."""
    text = TAG.sub("", BREAK.sub("\n", UNSEEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def header_fields(lines: str) -> dict[str, str]:
    """Header lines by lower-case name."""
    pairs = (line.partition(":") for line in lines.split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (lower-case names) and body of an HTTP response.

    A block that does not start with a status line is all body.
    """
    if not block.startswith(b"HTTP/"):
        return "", {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    status, _, lines = head.decode("latin-1").partition("\r\n")
    return status, header_fields(lines), body


def joined_chunks(body: bytes) -> bytes:
    """A body without the frames of its chunks; one that has no such frames stays as it is."""
    out, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        out.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(out) if out or size else body


def inflated(data: bytes, window: int) -> bytes:
    """All members of a compressed body, as far as they go."""
    out = []
    while data:
        member = zlib.decompressobj(window)
        out.append(member.decompress(data))
        data = member.unused_data.lstrip(b"\0")
    return b"".join(out)


def plain_body(body: bytes, fields: dict[str, str]) -> bytes:
    """The body without its transfer and content encodings.

    Crawlers often store a decoded body under its old headers, so a body that isn't
    encoded as they say stays as it is.  A body in an encoding unknown here becomes empty.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    for name in reversed(fields.get("content-encoding", "").lower().split(",")):
        name = name.strip()
        if name in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
            ways = [lambda data: inflated(data, 31)]
        elif name == "deflate":
            ways = [lambda data: inflated(data, 15), lambda data: inflated(data, -15)]
        elif name == "zstd" and body.startswith(b"\x28\xb5\x2f\xfd"):
            ways = [lambda data: zstandard.ZstdDecompressor().decompressobj().decompress(data)]
        elif name in ("", "identity", "gzip", "x-gzip", "zstd"):
            continue
        else:
            return b""
        for way in ways:
            try:
                body = way(body)
                break
            except (zlib.error, zstandard.ZstdError):
                continue
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body as text, in the encoding that its header or its first bytes name (else UTF-8)."""
    named = CHARSET.search(content_type.encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def _keyed(records: DataFrame, key: str, kind: str) -> DataFrame:
    return records.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)


def response_records(pages: DataFrame, url: str = "url", page: str = "html", key: str = "page_id",
                     date: str | Column = "1970-01-01T00:00:00Z") -> DataFrame:
    """Stored pages as WARC response records, one per row, with ``key`` in front.

    A NULL page has an empty body; a NULL URL leaves out the target.  Rows equal in
    key, URL and page get the same identifier.
    """
    when = F.lit(date) if isinstance(date, str) else date
    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(page).cast("string"), F.lit("")).alias("page"), when.alias("date"))

    def build(parts: Iterator[list[list]]) -> Iterator[list]:
        for part in parts:
            out = []
            for own, target, text, at in zip(*part):
                body = text.encode("utf-8", errors="replace")
                block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                         b"Content-Length: %d\r\n\r\n" % len(body)) + body
                name, kind_of = record_id("response", own, target, digest(body)), "application/http; msgtype=response"
                headers = header_block({
                    "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": at, "WARC-Target-URI": target,
                    "WARC-Payload-Digest": digest(body), "WARC-Block-Digest": digest(block),
                    "Content-Type": kind_of, "Content-Length": str(len(block))})
                out.append((own, name, "response", None, target, at, kind_of, headers, block))
            yield list(zip(*out))

    return _keyed(mapped(rows, f"key string, {RECORD}", build), key, kind)


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two records for every response: its ``metadata`` and its text as a ``conversion``.

    Both refer to the response's identifier and keep its target and date.  The
    metadata record lists the source's status, its HTTP headers, its WARC headers, its
    payload digest (computed if it has none), the page's title and its links; it also
    names the conversion.  The conversion record holds the visible text of the decoded
    body and its own digests.

    A NULL or empty block gives an empty text; NULL targets and dates are left out.
    Repeated responses give repeated records.  Other columns are not read.
    """
    kind = responses.schema[key].dataType.simpleString()
    rows = responses.where(F.col("record_type") == "response").select(
        F.col(key).cast("string").alias("key"), "record_id", "target_uri", "date", "headers", "block")

    def build(parts: Iterator[list[list]]) -> Iterator[list]:
        for part in parts:
            out = []
            for own, source, target, date, given, block in zip(*part):
                status, fields, body = split_response(bytes(block or b""))
                page = decoded(plain_body(body, fields), fields.get("content-type", ""))
                kept = {n: v for n, v in header_fields(given or "").items() if n.startswith("warc-")}
                payload = kept.pop("warc-payload-digest", None) or digest(body)
                text = visible_text(page).encode("utf-8", errors="replace")
                converted = record_id("conversion", source)
                title = TITLE.search(page)
                links = [html.unescape(next(filter(None, m), "")) for m in LINK.findall(page)]
                facts = [("source-status", status), *((f"source-{n}", v) for n, v in fields.items()),
                         *((f"source-{n}", v) for n, v in kept.items()),
                         ("source-payload-digest", payload), ("conversion", converted),
                         ("title", html.unescape(title[1]) if title else ""),
                         *(("outlink", link) for link in links)]
                notes = "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in facts if v).encode(
                    "utf-8", errors="replace")
                for sort, name, content, data in (
                        ("metadata", record_id("metadata", source), "application/warc-fields", notes),
                        ("conversion", converted, "text/plain; charset=utf-8", text)):
                    headers = header_block({
                        "WARC-Type": sort, "WARC-Record-ID": name, "WARC-Refers-To": source,
                        "WARC-Target-URI": target, "WARC-Date": date, "WARC-Block-Digest": digest(data),
                        "Content-Type": content, "Content-Length": str(len(data))})
                    out.append((own, name, sort, source, target, date, content, headers, data))
            yield list(zip(*out))

    return _keyed(mapped(rows, f"key string, {RECORD}", build), key, kind)
