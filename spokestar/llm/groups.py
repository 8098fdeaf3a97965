"""Read rows that Spark has sorted by group, one whole group at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each value of ``key`` from batches that are sorted by it.

    A group may span batches.  Callers bound the size of their groups.
    """
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if rest and rest[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(rest, ignore_index=True)
            rest = []
        begin = 0
        for end in starts:
            part = batch.iloc[begin:end]
            yield pd.concat([*rest, part], ignore_index=True) if rest else part
            rest, begin = [], end
        rest.append(batch.iloc[begin:])
    if rest:
        yield pd.concat(rest, ignore_index=True)
