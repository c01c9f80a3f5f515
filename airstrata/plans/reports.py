"""Stage reporting: a status and row count on success, or an error naming the stage on failure."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import wraps
from typing import ParamSpec

log = logging.getLogger(__name__)

P = ParamSpec("P")


@dataclass(frozen=True)
class LoadReport:
    stage: str
    rows: int

    @property
    def status(self) -> str:
        return "success" if self.rows else "no_data"


class StageFailed(RuntimeError):
    def __init__(self, name: str) -> None:
        super().__init__(f"stage '{name}' failed")
        self.stage = name


@contextmanager
def failing_as(name: str) -> Iterator[None]:
    """Log any exception in the block and re-raise it as a :class:`StageFailed` for the named stage."""
    try:
        yield
    except Exception as error:
        log.error("stage %s failed: %s", name, error)
        raise StageFailed(name) from error


def stage(name: str) -> Callable[[Callable[P, int]], Callable[P, LoadReport]]:
    """Wrap a load function that returns a row count as a stage that logs and returns a :class:`LoadReport`."""

    def decorator(load_fn: Callable[P, int]) -> Callable[P, LoadReport]:
        @wraps(load_fn)
        def wrapper(*args: P.args, **kwargs: P.kwargs) -> LoadReport:
            with failing_as(name):
                report = LoadReport(name, load_fn(*args, **kwargs))
            log.info("stage %s: %s, %d rows", name, report.status, report.rows)
            return report

        return wrapper

    return decorator
