"""Custom exceptions raised by ordermill jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException


class InputError(Exception):
    """The input is missing or lacks a required column. Nothing has been written."""


class ColumnError(InputError):
    """The input exists, but its columns don't match the required schema."""


class CheckError(Exception):
    """A job's output failed a validation check."""


@contextmanager
def missing_input_reported(path: str) -> Iterator[str]:
    """Re-raise Spark's error for a missing or empty ``path`` as an :class:`InputError`."""
    try:
        yield path
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"no input found at {path}") from error
        raise
