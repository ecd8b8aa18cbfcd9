"""One-time Python worker setup, which avoids repeating work across the many short tasks of a model fit."""

from __future__ import annotations

import gc
import weakref

import numpy as np
from pyspark.sql import functions as F
from downdraft.plans import workers
from downdraft.plans.blocks import RowBlocks


def test_worker_gc_skips_library_objects_but_collects_new_garbage(bars):
    def inspect_gc(block_id: int, matrix: np.ndarray) -> list[bool]:
        def cycle() -> None: ...

        gc_scans_numpy = any(obj is vars(np) for obj in gc.get_objects())
        cycle.itself, cycle_ref = cycle, weakref.ref(cycle)
        prepare_worker()
        del cycle
        gc.collect()
        return [gc_scans_numpy, cycle_ref() is not None]

    prepare_worker = workers.prepare_worker
    with RowBlocks(bars, F.array("close"), bars.count()) as blocks:
        gc_scans_numpy, cycle_leaked = blocks.sum(inspect_gc)
    assert not gc_scans_numpy
    assert not cycle_leaked
