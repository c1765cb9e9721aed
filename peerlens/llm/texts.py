"""Small text helpers that run inside tasks, shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_BLANKS = b"\t\n\x0b\x0c\r"
_TO_SPACE = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))
_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def collapse_blanks(text: bytes) -> bytes:
    """Every run of space, tab, line feed, vertical tab, form feed or carriage return as one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:  # each pass halves the longest run
        text = text.replace(b"  ", b" ")
    return text


def lower_ascii(text: bytes) -> bytes:
    """A to Z in lower case; every other character as it is."""
    return text.translate(_TO_LOWER)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of few rows, so that a task holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
