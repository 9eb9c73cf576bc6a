"""Word splitting on UTF-8 bytes, shared by the corpus operators.

Texts are handled as bytes: lower-casing A-Z, splitting and matching then never
decode a text, and bytes above 0x7F (all non-ASCII letters) stay inside words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_KEEP = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_UPPER = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_ALPHANUMERIC = bytes(b if b in _KEEP else b + 32 if b in _UPPER else 0x20 for b in range(256))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, as written."""
    return text.split() if text else []


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALPHANUMERIC).split() if text else []


def text_column(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes | None]:
    """The texts of a record batch as UTF-8 bytes, one at a time."""
    column = batch.column(name)
    column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())
    return (value.as_py() for value in column)
