"""Prefetch results for parametrised tests concurrently, as a small Spark job leaves cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_CONCURRENT_JOBS = 6


def prefetch_results(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``compute(name)`` for the ``name`` of each selected test using the calling fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(compute, name) for name in names}
    pool.shutdown(cancel_futures=True)
