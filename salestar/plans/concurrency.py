"""Submit independent Spark jobs concurrently.

Building the five entity dimensions, or the six marts, are independent jobs.
Submitted one after another, each small stage leaves most task slots idle;
submitted from a few driver threads, Spark's scheduler interleaves their tasks.
Each call returns only after every job has finished, and the first failure is
raised.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = 6) -> dict[str, T]:
    """Run each callable on its own driver thread; return their results by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
