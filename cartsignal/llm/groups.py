"""Groups of consecutive rows with equal keys, read from sorted partitions many at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def changes(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which sorted rows get another key, from 0."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = rows[key].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], size: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about `size` rows that cut no group."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= size:
            rows = pa.Table.from_batches(held).combine_chunks()
            last = int(changes(rows, keys)[-1])
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
