"""Split series into stretches of steady level, to find where a meter was replaced or rescaled."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least rows of a segment, and what another segment costs in squared log units.
SHORTEST = 14
PENALTY = 0.5
#: Costs that differ by less than this are equal; it covers rounding.
_EQUAL = 1e-9

SEGMENTS = pa.schema([("entity_id", pa.string()), ("segment", pa.int32()), ("first_ts", pa.int64()), ("last_ts", pa.int64()),
                      ("n_rows", pa.int64()), ("level", pa.float64()), ("ratio", pa.float64())])


def best_cuts(x: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut ``x`` so that squared distances to segment means plus ``penalty`` per segment are least.

    Among equal costs, the fewest segments win, then the earliest cuts.  The
    best way to cut the first ``j`` values extends the best way to cut fewer,
    so each ``j`` needs one pass over the places of the last cut.
    """
    n = len(x)
    x = x - x.mean()
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    cost, cuts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    cost[0] = 0.0
    for j in range(shortest, n + 1):
        i = np.arange(j - shortest + 1)
        total = cost[i] + squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + penalty
        ties = np.flatnonzero(total <= total.min() + _EQUAL)
        last = min(ties, key=lambda k: (len(cuts[k]), cuts[k] + [int(k)])) if len(ties) > 1 else ties[0]
        cost[j], cuts[j] = total[last], cuts[last] + [int(last)] if last else []
    return cuts[n]


def level_changes(current_daily: DataFrame, shortest: int = SHORTEST, penalty: float = PENALTY) -> DataFrame:
    """Stretches of steady level of each entity's daily series, numbered from 1 in time order.

    ``entity_id, segment, first_ts, last_ts, n_rows, level, ratio``: ``level``
    is the geometric mean, ``ratio`` compares it with the segment before.
    Levels are compared by their logarithm, so a meter's scale doesn't matter;
    values of 0 or less are left out.  Series shorter than one segment give
    nothing.  A series has a row a day, so a task can hold one.
    """
    def split(rows: pa.Table) -> pa.Table:
        if len(rows) < shortest:
            return SEGMENTS.empty_table()
        rows = rows.sort_by("timestamp")
        at, x = rows.column("timestamp").to_pylist(), np.log(rows.column("value").to_numpy())
        found, before = [], None
        for number, (start, end) in enumerate(pairwise([0, *best_cuts(x, shortest, penalty), len(x)]), 1):
            level = float(x[start:end].mean())
            found.append({"entity_id": rows.column("entity_id")[0].as_py(), "segment": number, "first_ts": at[start],
                          "last_ts": at[end - 1], "n_rows": end - start, "level": float(np.exp(level)),
                          "ratio": None if before is None else float(np.exp(level - before))})
            before = level
        return pa.Table.from_pylist(found, SEGMENTS)

    value = F.col("value")
    return (current_daily.where((value > 0) & (value < float("inf"))).select("entity_id", "timestamp", "value")
            .groupBy("entity_id").applyInArrow(split, "entity_id string, segment int, first_ts long, last_ts long, n_rows long, "
                                                      "level double, ratio double"))
