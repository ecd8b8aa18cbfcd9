"""Prepare a Python worker to run the hundreds of short tasks in an iterative fit."""

from __future__ import annotations

import gc

import numpy as np

# Wider than any layer of the neural networks.
WARM_UP_WIDTH = 320


def prepare_worker() -> None:
    """Warm up the worker. Cheap enough to call at the start of every task, and does not affect results."""
    _freeze_imported_objects()
    _warm_up_matmul_buffers()


def _freeze_imported_objects() -> None:
    """Freeze live objects so that Spark's garbage collection after each task does not rescan pandas and Arrow.

    ``gc.get_objects`` omits frozen objects, so this runs once per worker and later tasks' garbage is still collected.
    """
    if any(obj is np for obj in gc.get_objects()):
        gc.collect()
        gc.freeze()


def _warm_up_matmul_buffers() -> None:
    """Run a large matrix multiplication to map more of the BLAS work buffers, which speeds up smaller ones."""
    left, right = np.ones((2, WARM_UP_WIDTH, WARM_UP_WIDTH), np.float32)
    np.matmul(left, right)
