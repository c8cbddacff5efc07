"""Sorted rows in batches that never part rows with equal keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_edges(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where a new key begins, the first row and the end of the table included."""
    fresh = np.zeros(table.num_rows + 1, dtype=bool)
    fresh[[0, -1]] = True
    for key in keys:
        values = table.column(key).to_numpy()
        fresh[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables made of whole runs of equal ``keys``, with the edges of the runs.

    The rows must be sorted by the keys, which are columns of numbers without
    nulls.  A run that spans several batches is gathered first.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = key_edges(pa.Table.from_batches([batch]), keys)[-2]
        if last == 0 and held and all(held[0].column(k)[-1] == batch.column(k)[0] for k in keys):
            held.append(batch)
            continue
        whole = pa.Table.from_batches([*held, batch.slice(0, last)])
        if whole.num_rows:
            yield whole, key_edges(whole, keys)
        held = [batch.slice(last)]
    if held:
        whole = pa.Table.from_batches(held)
        yield whole, key_edges(whole, keys)
