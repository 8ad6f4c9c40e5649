"""Job reporting helpers. Reports are written to the ``shelfmark`` logger at INFO level."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("shelfmark")


def report_table(title: str, summary: DataFrame) -> None:
    """Collect and log a DataFrame of bounded size, such as a top five or counts per year."""
    lines = [
        summary.columns,
        *([str(value) for value in row] for row in summary.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    aligned = ("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)
    log.info("%s:\n  %s", title, "\n  ".join(aligned))
