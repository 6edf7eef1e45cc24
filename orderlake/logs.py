"""Logging setup for the CLI. Library code only writes to the `orderlake` loggers and never configures them."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from orderlake.functions.dates import utc_now

_LINE_FORMAT = "%(asctime)s %(levelname)-7s %(name)s: %(message)s"


@contextmanager
def logging_to(level: str = "INFO", log_dir: str | None = None) -> Iterator[None]:
    """Temporarily log `level` and above to stderr and, if `log_dir` is set, all levels to a new file there."""
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    handlers[0].setLevel(level)
    if log_dir:
        Path(log_dir).mkdir(parents=True, exist_ok=True)
        log_file = Path(log_dir, f"orderlake-{utc_now():%Y%m%dT%H%M%S}.log")
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logger = logging.getLogger("orderlake")
    previous_level = logger.level
    logger.setLevel(logging.DEBUG)
    for handler in handlers:
        handler.setFormatter(logging.Formatter(_LINE_FORMAT))
        logger.addHandler(handler)
    try:
        yield
    finally:
        logger.setLevel(previous_level)
        for handler in handlers:
            logger.removeHandler(handler)
            handler.close()
