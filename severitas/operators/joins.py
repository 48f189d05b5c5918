"""Lookup joins whose small side is broadcast only when its size is proven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from severitas.session import checkpointed

# Largest lookup table broadcast to every task, by rows and by bytes of data;
# larger ones are joined by a shuffle, where adaptive execution splits skewed keys.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes counted for a value of a fixed-width type; nested values count as printed.
_FIXED_WIDTH = 8


def _value_bytes(df: DataFrame):
    parts = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.lit(_FIXED_WIDTH))
            continue
        parts.append(F.coalesce(F.octet_length(value), F.lit(0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def sized_lookup(
    small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, int]:
    """Materialise a lookup table, measure it, and hint a broadcast if it fits.

    One job counts the rows and the bytes of their values. Returns the table
    (checkpointed, with a broadcast hint when it has at most ``max_rows`` rows
    and ``max_bytes`` bytes of data) and its row count.
    """
    table = checkpointed(small)
    size = table.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_value_bytes(table)), F.lit(0)).alias("bytes")
    ).first()
    rows, data_bytes = int(size["rows"]), int(size["bytes"])
    fits = rows <= max_rows and data_bytes <= max_bytes
    return (F.broadcast(table) if fits else table), rows
