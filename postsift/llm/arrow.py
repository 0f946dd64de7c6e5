"""Small helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows turned into Python objects at a time, so a batch is never held twice.
ROWS = 256


def utf8_values(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column as UTF-8 bytes, null as ``None``."""
    for start in range(0, len(column), ROWS):
        yield from column.slice(start, ROWS).cast(pa.binary()).to_pylist()


def string_values(column: pa.Array) -> Iterator[str | None]:
    """The values of a string column, null as ``None``."""
    for start in range(0, len(column), ROWS):
        yield from column.slice(start, ROWS).to_pylist()
