"""Metadata and plain-text records derived from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.texts import pieces

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|header|footer|nav|main|aside|form|"
                    r"blockquote|pre|figure|title|body|head|option|select)\b", re.IGNORECASE)
_OPENING = re.compile(r"<(?=/?[a-zA-Z!?])")
_TITLE, _TITLE_END = re.compile(r"<title\b", re.IGNORECASE), re.compile(r"</title", re.IGNORECASE)
_LANGUAGE = re.compile(r"<html\b[^>]*\blang\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_COLUMNS = ("record_id", "headers", "date")


def digest(block: bytes) -> str:
    """A block's SHA-1 as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def tags(page: str) -> Iterator[tuple[int, int]]:
    """Start and end of each tag, found in one pass; what opens and never closes is text."""
    end = 0
    for opening in _OPENING.finditer(page):
        if opening.start() >= end:
            end = page.find(">", opening.end()) + 1
            if not end:
                return
            yield opening.start(), end


def plain_text(page: str) -> str:
    """What a page shows, a line for each block, without blank lines."""
    page = _HIDDEN.sub(" ", page).replace("\n", " ")
    parts, after = [], 0
    for start, end in tags(page):
        parts += [page[after:start], "\n" if _BREAK.match(page, start) else ""]
        after = end
    lines = (" ".join(line.split()) for line in html.unescape("".join([*parts, page[after:]])).split("\n"))
    return "\n".join(line for line in lines if line)


def described(page: str, url: str) -> str:
    """Title, language and links of a page as named fields, one a line."""
    page = _HIDDEN.sub(" ", page)
    title = language = None
    links: dict[str, None] = {}  # in order, each once
    for start, end in tags(page):
        if title is None and _TITLE.match(page, start):
            close = _TITLE_END.search(page, end)
            title = page[end:close.start()] if close else ""
        elif match := _LINK.match(page, start):
            links[next(filter(None, match.groups()), "")] = None
        elif language is None and (match := _LANGUAGE.match(page, start)):
            language = match[1]
    fields = [(name, html.unescape(value)) for name, value in (("title", title), ("language", language)) if value is not None]
    for link in links:
        try:
            fields.append(("outlink", urljoin(url, html.unescape(link).strip())))
        except ValueError:
            fields.append(("outlink", html.unescape(link).strip()))  # not a valid address: as written
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)


def record_id(*parts: str) -> str:
    """The same identifier for the same parts in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record of a WARC 1.1 file."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in [*headers, ("Content-Length", str(len(block)))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def derive_records(responses: DataFrame, created: str) -> DataFrame:
    """A metadata record and a conversion record for every archived response.

    ``responses`` needs ``page_id``, ``url`` and ``html``.  If it has them,
    ``record_id`` names the source record (else an identifier made of address
    and content does), ``date`` is when it was captured (else ``created``) and
    ``headers`` are its HTTP header lines, which the metadata record keeps as
    ``http-header`` fields.  Null texts count as empty, further columns are
    ignored; repeated rows give repeated records.

    Returns two rows per response: ``page_id``, ``type``, ``record_id``,
    ``refers_to``, ``target_uri``, ``source_digest``, ``block_digest`` and
    ``record``, the bytes to append to a WARC file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 128):
            rows = []
            for page_id, url, page, source, http, date in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                url, page = url or "", page or ""
                source_digest = digest(page.encode())
                source = source or record_id("response", url, source_digest)
                kept = "".join(f"http-header: {line.strip()}\r\n" for line in (http or "").splitlines() if line.strip())
                blocks = (("metadata", "application/warc-fields", described(page, url) + kept),
                          ("conversion", "text/plain; charset=utf-8", plain_text(page)))
                for kind, content, text in blocks:
                    block, own = text.encode(), record_id(kind, source, source_digest)
                    headers = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source), ("WARC-Target-URI", url),
                               ("WARC-Date", date or created), ("WARC-Source-Digest", source_digest),
                               ("WARC-Block-Digest", digest(block)), ("Content-Type", content)]
                    rows.append((page_id, kind, own, source, url, source_digest, digest(block), record(headers, block)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["page_id", "type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest", "record"]
    types = [pa.int64(), *[pa.string()] * 6, pa.binary()]
    given = [F.col(name).cast("string") if name in responses.columns else F.lit(None).cast("string").alias(name) for name in _COLUMNS]
    columns = responses.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), *given)
    return columns.mapInArrow(run, ", ".join(f"{n} {'long' if t == pa.int64() else 'binary' if t == pa.binary() else 'string'}"
                                             for n, t in zip(names, types, strict=True)))
