"""Persist and log a job's rejected records and warnings for review."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from lineweave.runtime.checkpoints import materialize_with_metrics
from lineweave.runtime.parallel import union_all
from lineweave.runtime.store import Commit, Store

log = logging.getLogger("lineweave")


def report_problems(
    commit: Commit, table: str, *problems: DataFrame, append: bool = False
) -> None:
    """Write problem rows to ``table`` and, if there are any, log a warning with the row count."""
    write_fn = partial(commit.append if append else commit.replace, table)
    _, metrics = materialize_with_metrics(
        union_all(problems), write_fn, entries="count(*)"
    )
    if metrics["entries"]:
        log.warning(
            "%d new entries in the %s table of %s",
            metrics["entries"],
            table,
            commit.store.root,
        )


def quarantine(output: str, *problems: DataFrame) -> Store:
    """Write problem rows to the ``quarantine`` table in a separate commit, for readers used outside a larger job."""
    store = Store(problems[0].sparkSession, output)
    with store.commit() as commit:
        report_problems(commit, "quarantine", *problems)
    return store
