"""Retry handling for failed job stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from flowweir.errors import InputRefused

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """The maximum number of retries for a failed stage and the delay between attempts, in seconds."""

    retries: int
    delay: float = 300.0

    def run(self, stage: Callable[..., Result], *args) -> Result:
        """Run an idempotent stage with retries. ``InputRefused`` is not retried because it would recur."""
        for attempt in range(1, self.retries + 1):
            try:
                return stage(*args)
            except InputRefused:
                raise
            except Exception:
                log.exception(
                    "%s failed on attempt %d; trying again in %gs",
                    stage.__name__,
                    attempt,
                    self.delay,
                )
                time.sleep(self.delay)
        return stage(*args)
