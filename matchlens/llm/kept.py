"""Large objects that a Python process keeps from one task to the next.

Spark's Python processes serve task after task, also those of later steps.
Whatever one step keeps there for its own tasks would otherwise take memory
from all steps after it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def let_go() -> None:
    """Drop what earlier steps kept, and hand memory that finished tasks left unused back to the system."""
    _kept.clear()
    release_unused()


def release_unused() -> None:
    """Hand memory that finished tasks left unused back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def kept(make: Callable, *args: Any) -> Any:
    """What ``make(*args)`` returns, made once for all tasks in a row that ask for it; anything else kept is dropped."""
    if (make, *args) not in _kept:
        let_go()
        _kept[make, *args] = make(*args)
    return _kept[make, *args]
