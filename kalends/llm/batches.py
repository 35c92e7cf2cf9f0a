"""Work on the Arrow batches that Spark hands to a Python worker, a few rows at a time."""

from __future__ import annotations

from typing import Callable, Iterator

import pyarrow as pa

ROWS = 500


def in_parts(batches: Iterator[pa.Array], work: Callable[[pa.Array], pa.Array], rows: int = ROWS) -> Iterator[pa.Array]:
    """``work`` done on at most ``rows`` rows at a time, each result handed on at once.

    A batch may hold thousands of long texts.  Results for all of them would be
    held by the worker and then by Spark, and a worker keeps much of the memory
    that it once took for as long as it lives.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield work(batch[at : at + rows])
    pa.default_memory_pool().release_unused()
