"""Whole groups from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 1) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``keys`` into tables of ``rows`` rows or more that hold
    every group whole. A table is larger only where its last group is."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if count >= rows:
            # The held rows end in an open group: it goes on as long as its key does.
            change = _first_change(held[-1], batch, keys)
            if change is not None:
                held.append(batch.slice(0, change))
                yield pa.Table.from_batches(held)
                held, count, batch = [], 0, batch.slice(change)
        held.append(batch)
        count += batch.num_rows
    if count:
        yield pa.Table.from_batches(held)


def _first_change(last: pa.RecordBatch, batch: pa.RecordBatch, keys: list[str]) -> int | None:
    same = np.ones(batch.num_rows, bool)
    for key in keys:
        value = last.column(key)[-1]
        same &= pc.equal(batch.column(key), value).to_numpy(zero_copy_only=False)
    return None if same.all() else int(np.argmin(same))


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """First index of every run of equal keys, and the length of the arrays at the end."""
    change = np.zeros(len(keys[0]), bool)
    change[:1] = True
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(change), len(change))
