"""Fault injection for crashing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from shelfgraph.sinks.change_log import ChangeLog


@contextmanager
def fails_after(method: str, calls: int) -> Iterator[None]:
    """Inject a failure after ``calls`` calls to a ChangeLog method and expect the block to raise it."""
    original_method = getattr(ChangeLog, method)
    call_counter = count(1)

    def call_then_fail(*args):
        result = original_method(*args)
        if next(call_counter) >= calls:
            raise OSError("power cut")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(ChangeLog, method, call_then_fail)
        yield
