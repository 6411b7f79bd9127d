"""Byte-level text helpers shared by the Arrow-batched operators.

Texts stay UTF-8 bytes inside the tasks: ``bytes.lower`` changes A-Z only and
``bytes.split`` cuts at ASCII white space only, so accented letters and other
scripts pass through unchanged, and both run at C speed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Texts held as Python objects at once.
SLICE_ROWS = 256


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of ``SLICE_ROWS``, so a worker's memory follows its texts and not Arrow's batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The column's strings as bytes; a null text is an empty one."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def space_words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return text.lower().split()


_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PLAIN = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters and digits; ASCII punctuation separates words, other characters belong to them."""
    return text.translate(_PLAIN).split()
