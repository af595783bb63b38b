"""Size-checked broadcasting of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (languages, namespaces, rules, roots) are a few thousand rows
# in practice; anything above this bound is joined by shuffle instead.
LOOKUP_MAX_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the frame
    is returned unhinted, so the join falls back to a shuffle join (which
    adaptive execution can still turn into a broadcast from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
