"""WARC derivatives: metadata and plain-text records made from responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import map_arrow

_UNSEEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|title|pre|blockquote|"
                     r"main|aside|form|dd|dt|dl)\b[^>]*>", re.I)
_TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def without_unseen(page: str) -> str:
    """The page without comments, scripts and other parts that no reader sees.

    A part without an end stays, and its kind isn't looked for again, so that the time
    grows with the page's length, however many parts lack their ends.
    """
    shown, at, endless = [], 0, set()
    for opening in _UNSEEN.finditer(page):
        kind = (opening[2] or "").lower()
        if opening.start() < at or kind in endless:
            continue
        end = re.compile(rf"</{kind}\s*>" if kind else "-->", re.I).search(page, opening.end())
        if end:
            shown.append(page[at:opening.start()])
            at = end.end()
        else:
            endless.add(kind)
    return "".join(shown) + page[at:]


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = without_unseen(page.replace("\n", " "))
    closed = text.rfind(">") + 1  # no tag ends behind it
    text = _TAGS.sub("", _BREAKS.sub("\n", text[:closed])) + text[closed:]
    lines = (" ".join(line.split()) for line in (html.unescape(text) if "&" in text else text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_http(block: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Headers in their order, repeated ones too (names in lower case), and payload of an HTTP response."""
    head, _, payload = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return [(name.strip().lower(), value.strip()) for name, _, value in fields], payload


def joined_chunks(payload: bytes) -> bytes:
    """The body of a chunked transfer, as far as it goes; a body that was stored without chunks stays."""
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        at = size.end() + int(size[1], 16)
        parts.append(payload[size.end():at])
        at += 2
    return b"".join(parts) if at else payload


def inflated(payload: bytes) -> bytes:
    """The content of a gzip or deflate body up to its end or first fault; one that isn't compressed stays."""
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, without any
        parts, rest = [], payload
        try:
            while rest:
                stream = zlib.decompressobj(form)
                for at in range(0, len(rest), 1 << 16):
                    parts.append(stream.decompress(rest[at:at + (1 << 16)]))
                    if stream.eof:
                        break
                rest = stream.unused_data + rest[at + (1 << 16):] if stream.eof else b""
        except zlib.error:
            pass
        if any(parts) and (form > 0 or stream.eof):  # plain text can begin like a stream without a header
            return b"".join(parts)
    return payload


def content(headers: dict[str, str], payload: bytes) -> bytes | None:
    """What a payload holds once its transfer and content encodings are undone; None if one is unknown."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = joined_chunks(payload)
    for name in reversed(headers.get("content-encoding", "").lower().split(",")):
        if name.strip() in ("gzip", "x-gzip", "deflate"):
            payload = inflated(payload)
        elif name.strip() not in ("", "identity"):
            return None
    return payload


def _record(kind: str, source: dict, content_type: str, block: bytes) -> dict:
    """A record of ``kind`` that refers to ``source``; its identifier follows from both."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source['record_id']} {source['target_uri']} {source['date']}")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": source["date"],
        "WARC-Target-URI": source["target_uri"], "WARC-Refers-To": source["record_id"],
        "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return {"record_id": fields["WARC-Record-ID"], "warc_type": kind, "refers_to": source["record_id"],
            "target_uri": source["target_uri"], "block_digest": fields["WARC-Block-Digest"],
            "record": b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def derive(source: dict) -> Iterator[dict]:
    """The records that one response gives: metadata, and its text if it is text."""
    block = source["block"] or b""
    headers, payload = parse_http(block)
    kind = dict(headers).get("content-type", "")
    found = [("source-payload-digest", source["payload_digest"] or digest(payload)), ("source-length", str(len(payload))),
             *((f"source-{name}", value) for name, value in headers)]
    yield _record("metadata", source, "application/warc-fields",
                  "".join(f"{k}: {v}\r\n" for k, v in found).encode())
    body = content(dict(headers), payload) if kind.lower().startswith(("text/", "application/xhtml")) else None
    if body is not None:
        charset = _CHARSET.search(kind)
        try:
            text = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = body.decode("utf-8", "replace")
        text = text if kind.lower().startswith("text/plain") else page_text(text)
        yield _record("conversion", source, "text/plain; charset=utf-8", text.encode())


def derive_records(responses: DataFrame) -> DataFrame:
    """Make the metadata and plain-text conversion records of every response record.

    ``responses`` has record_id, target_uri, date (all as in the WARC headers),
    payload_digest and block (the HTTP response). Each response gives a metadata record with
    its HTTP headers and payload digest, and, where its content is text, a conversion record
    with the visible text. Chunked, gzip and deflate bodies are undone for the text, while
    digest and length are those of the payload as stored; text in any other encoding gives no
    conversion record. Both refer to it by its record_id. Columns: record_id, warc_type,
    refers_to, target_uri, block_digest and record, the whole record as WARC/1.1 bytes;
    records put one after another make a WARC file. A null block counts as empty, a null
    digest is computed anew and other null fields are left out. Repeated responses give
    equal records.
    """
    kinds = {"record_id": pa.string(), "warc_type": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(),
             "block_digest": pa.string(), "record": pa.binary()}

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(batch), 1024):
            rows = [made for source in batch.slice(start, 1024).to_pylist() for made in derive(source)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    return map_arrow(responses.select(*(F.col(c).cast("string") for c in ("record_id", "target_uri", "date", "payload_digest")),
                                      F.col("block").cast("binary")), convert,
                     "record_id string, warc_type string, refers_to string, target_uri string, block_digest string, "
                     "record binary")
