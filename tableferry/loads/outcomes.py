"""Load outcomes and error reporting, with passwords redacted."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError

from tableferry.connections import Connection
from tableferry.errors import LoadError

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A load result: success with a row count, or error with a message. Formats as one line."""

    status: str
    rows: int | None = None
    message: str | None = None

    @classmethod
    def success(cls, row_count: int) -> Outcome:
        """Create the outcome for a successful load."""
        return cls("success", rows=row_count)

    @classmethod
    def error(cls, error: BaseException, *connections: Connection) -> Outcome:
        """Create the outcome for a failed load, redacting the given connections' passwords."""
        return cls("error", message=summarize_error(error, *connections))

    @property
    def ok(self) -> bool:
        """Whether the load succeeded."""
        return self.status == "success"

    def raise_for_error(self) -> None:
        """Raise :class:`LoadError` if the load failed."""
        if not self.ok:
            raise LoadError(self.message)

    def __str__(self) -> str:
        return f"{self.status} {self.rows if self.ok else self.message}"


def summarize_error(error: BaseException, *connections: Connection) -> str:
    """Return a one-line error summary with the connections' passwords redacted."""
    message = str(error)
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    for connection in connections:
        message = connection.redact(message)
    lines = [line.strip() for line in message.splitlines() if line.strip()]
    if not lines:
        return type(error).__name__
    return lines[-1] if "Traceback (most recent call last):" in lines else lines[0]


@contextmanager
def logging_errors(operation: str, *connections: Connection) -> Iterator[None]:
    """Log and re-raise any exception raised in the block."""
    try:
        yield
    except Exception as error:
        logger.error("%s failed: %s", operation, summarize_error(error, *connections))
        raise
