"""Retry failed jobs. Every job in this package is safe to rerun after a failure."""

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from ordermill.errors import ColumnError

log = logging.getLogger(__name__)

# A scheduled run is retried twice, five minutes apart.
RETRIES = 2
RETRY_DELAY_SECONDS = 300

Result = TypeVar("Result")


def run_with_retries(
    job: Callable[[], Result],
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Run ``job`` and return its result, logging and retrying failed attempts.

    An error on the final attempt is propagated. A ``ColumnError`` is raised immediately, since
    retrying can't fix a schema mismatch. Missing input is retried because it may arrive late.
    """
    for attempt in range(1, retries + 1):
        try:
            return job()
        except ColumnError:
            raise
        except Exception as error:
            log.error("attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(delay_seconds)
    return job()
