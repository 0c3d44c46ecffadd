"""Arrow batches of a sorted partition, regrouped so that no key is split between tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int = 1, rows: int = 500_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows, each with all rows of the keys in its first ``keys`` columns.

    A key with more rows than that makes one larger table.
    """
    held: list[pa.RecordBatch] = []
    size, enough = 0, rows
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < enough:
            continue
        table = pa.Table.from_batches(held)
        cut = int(np.flatnonzero(group_starts(table, keys))[-1])
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        size -= cut
        enough = max(rows, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def group_starts(table: pa.Table, keys: int = 1) -> np.ndarray:
    """True at the first row of each group of equal keys."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for column in table.columns[:keys]:
        values = column.to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new
