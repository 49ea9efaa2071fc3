"""Reading a sorted stream run by run."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd


def whole_runs(batches: Iterator[pd.DataFrame], key: Callable[[pd.DataFrame], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by a key so that no key's rows are split between two."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = key(batch)
        last = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
        if last or (waiting and key(waiting[-1].iloc[-1:])[0] != keys[0]):
            done = [*waiting, batch.iloc[:last]] if last else waiting
            yield pd.concat(done, ignore_index=True)
            waiting = []
        waiting.append(batch.iloc[last:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
