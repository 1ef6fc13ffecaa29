"""Row keys built from several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_


def row_key(*parts, sep: str = "|") -> Column:
    """Pipe-joined key; any NULL part makes the key NULL (``concat``, not ``concat_ws``)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col_(p).cast("string"))
    return F.concat(*pieces)


def hashed_key(*parts, length: int = 12, sep: str = "|") -> Column:
    """First ``length`` hex digits of the MD5 of the pipe-joined key; NULL when any part is NULL."""
    return F.substring(F.md5(row_key(*parts, sep=sep)), 1, length)
