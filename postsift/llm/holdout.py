"""The rows that models may learn from, and those kept apart to measure them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str, parts: int = 3, part: int = 1) -> Column:
    """True for one in ``parts`` of all ids: those whose text has a CRC-32 of ``part`` modulo ``parts``.

    A null id is never held out.
    """
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of ``rows``, or all if there are no more than that.

    Rows are taken by a hash of their id, so every run takes the same ones.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) < int(share * (1 << 30)))
