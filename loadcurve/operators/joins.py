"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides below this many rows are shipped to every task.  Weather is
# one row per hour (about 9,000 a year) and holidays a few dozen a year, so
# both stay far below it; anything that grows with meters does not qualify.
BROADCAST_MAX_ROWS = 2_000_000
# Size of all rows written as JSON, which is near that of the rows in memory.
BROADCAST_MAX_BYTES = 128 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` is small, in rows and in bytes.

    Above either bound the side is returned unhinted and Catalyst/AQE choose a
    shuffle join.  The check reads only the (small) side itself, while the query is built.
    """
    row = F.octet_length(F.to_json(F.struct("*")))
    n, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(row), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


# A filter list is shipped inside the query plan, so keep it short; calendar
# sets (touched days of a batch) are at most a few thousand values.
FILTER_LIST_MAX = 5_000


def restrict_to_values(df: DataFrame, values: DataFrame, column: str,
                       max_values: int = FILTER_LIST_MAX) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the (distinct) values of ``values``.

    When there are at most ``max_values`` of them the values become an
    ``IN`` filter, which prunes partition folders and reaches the Parquet
    reader as a pushed filter; otherwise the restriction is a semi-join.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    head = distinct.limit(max_values + 1).collect()
    if len(head) <= max_values:
        return df.where(F.col(column).isin([r[0] for r in head]))
    return df.join(distinct, column, "left_semi")
