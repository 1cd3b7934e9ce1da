"""Submitting independent Spark jobs together.

Loading six tables or running a dozen checks are independent jobs, each too
small to occupy a whole cluster on its own. Spark schedules jobs submitted
from several driver threads side by side, so independent steps are
submitted together and the cluster stays busy; the results come back in the
order the steps were given.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Independent jobs submitted at once; more would only queue in the scheduler.
MAX_CONCURRENT_JOBS = 6


def run_all(steps: Sequence[Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run ``steps`` side by side; return their results in order (the first error is raised)."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
