"""Work through sorted Arrow batches group by group.

For many small groups this costs far less than a grouped map, which starts a new
batch for each of them.  The caller repartitions by the keys and sorts within
partitions; only one group is held at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: int, at_least: int = 1) -> Iterator[pa.RecordBatch]:
    """One record batch for each run of equal values in the first ``keys`` columns (integers).

    Runs of fewer than ``at_least`` rows are left out.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)])
        starts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        edges = np.array([0, *starts, batch.num_rows])
        wanted = np.diff(edges) >= at_least
        wanted[[0, -1]] = True  # these may go on in the batch before or after
        for start, stop in zip(edges[:-1][wanted].tolist(), edges[1:][wanted].tolist()):
            key = tuple(columns[:, start])
            if held and key != last:
                if sum(part.num_rows for part in held) >= at_least:
                    yield held[0] if len(held) == 1 else pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if sum(part.num_rows for part in held) >= max(1, at_least):
        yield pa.concat_batches(held)
