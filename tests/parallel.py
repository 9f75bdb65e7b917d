"""Run parametrized test cases concurrently, since each uses only about one core on small input."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest


def run_cases_in_parallel(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling fixture.

    Yields a function that takes a case's parameters and blocks until its result is available.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        frozenset(params.items()): pool.submit(run_case, **params) for params in cases
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)
