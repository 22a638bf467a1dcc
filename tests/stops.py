"""Fault injection helpers for simulating a crash partway through a job.

Kept separate from the DuckDB helpers because a streaming query keeps its callback, and so this module, alive until exit.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_after(owner: object, name: str, calls: int = 1) -> Iterator[None]:
    """Patch ``owner.name`` to raise ``SimulatedCrash`` after ``calls`` completed calls, and assert the block raises it."""
    original, results = getattr(owner, name), []

    def call_then_crash(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) >= calls:
            raise SimulatedCrash
        return results[-1]

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        monkeypatch.setattr(owner, name, call_then_crash)
        yield
