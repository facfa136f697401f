"""Run parametrized test cases concurrently, since a Spark job on small data leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_CASES = 6


def run_checks_concurrently(request, param_name, check):
    """Run ``check(value)`` for each selected test case that uses the calling fixture.

    Return completed futures keyed by value. Each test calls ``result()`` on its own future to
    re-raise any failure.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    values = [
        case[param_name]
        for case in cases
        if case.get(request.fixturename) == request.param
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {value: pool.submit(check, value) for value in values}
