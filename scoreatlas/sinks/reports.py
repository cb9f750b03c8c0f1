"""Reports of inputs that a job rejected or flagged for review."""

import logging

from pyspark.sql import DataFrame

from scoreatlas.storage.scratch import write_table

logger = logging.getLogger(__name__)


def report(inputs: DataFrame, what: str, path: str) -> None:
    """Write all rejected or flagged inputs to a new path, and log a warning if there are any."""
    if count := write_table(inputs, path).count():
        logger.warning("%s: %d, listed in %s", what, count, path)
