"""Reduce per-task Python worker overhead for training jobs that run thousands of short tasks."""

from __future__ import annotations

import gc
from functools import cache


@cache
def settle_worker() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    A reused worker runs garbage collection after every task, which blocks the next task.
    Traversing the imported libraries' objects can take longer than the task itself.
    """
    gc.collect()
    gc.freeze()
