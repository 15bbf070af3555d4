"""Pool adjacent violators algorithm (PAVA), the executor-side step of isotonic regression."""

from __future__ import annotations

import pandas as pd

BLOCK = ["run_id", "low", "high", "total", "pairs"]


def pool_adjacent(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge each run's adjacent blocks until their means strictly increase. Input must be sorted."""
    pooled: list[tuple] = []
    for run_id, low, high, total, count in blocks[BLOCK].itertuples(index=False):
        while pooled:
            prev_run_id, prev_low, _, prev_total, prev_count = pooled[-1]
            if prev_run_id != run_id or prev_total / prev_count < total / count:
                break
            low = prev_low
            total = total + prev_total
            count = count + prev_count
            pooled.pop()
        pooled.append((run_id, low, high, total, count))
    return pd.DataFrame(pooled, columns=BLOCK)
