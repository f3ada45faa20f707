"""When to broadcast.

Broadcast joins copy one side to every executor, so that side must have a
known bound. The library follows three rules:

* Tables built on the driver (tree edges, frontier lists, partition offsets)
  have a size known when they are built; :func:`broadcast_built` broadcasts
  them when that size is under a limit.
* Small inputs read from files (a stop-word list) are counted with a bounded
  scan (:func:`broadcast_if_small`), which stops after ``max_rows + 1`` rows.
* Tables derived from the data (aggregates, distinct keys) are joined
  without a hint. Adaptive execution measures the shuffled side at runtime
  and switches to a broadcast join when it is under
  ``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join stays
  a sort-merge join with skew splitting. This never computes a table twice
  just to size it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows we are willing to copy to every executor for a lookup join.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_built(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a table built on the driver with ``rows`` rows, if that is within the limit."""
    return F.broadcast(df) if rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a small input after a bounded count (it stops after ``max_rows + 1`` rows)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
