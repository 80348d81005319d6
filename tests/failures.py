"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure before the given call of a method or function; expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_once)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
