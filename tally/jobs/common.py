"""What every file-to-file job returns: its outputs, read back, and its counters."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tally.sinks.text import write_records
from tally.sources.text import read_records

log = logging.getLogger("tally.jobs")


@dataclass
class JobResult:
    """Outputs of a job as lazy DataFrames over the written files, plus counters."""

    outputs: dict[str, DataFrame] = field(default_factory=dict)
    counters: dict[str, int | None] = field(default_factory=dict)

    def report(self, job: str) -> "JobResult":
        for name, value in self.counters.items():
            log.info("%s %s=%s", job, name, value)
        return self


def records_result(name: str, df: DataFrame, path: str) -> JobResult:
    """Writes ``df`` to ``path`` as tab-separated records and returns them as read back."""
    write_records(df, path)
    return JobResult(outputs={name: read_records(df.sparkSession, path, df.schema)})
