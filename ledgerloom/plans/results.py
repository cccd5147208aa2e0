"""Job results and run metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("ledgerloom")


@dataclass(frozen=True)
class JobResult:
    """A job's main output, its run metrics and the output's default sort ``order``."""

    rows: DataFrame
    report: dict
    order: Sequence[str] = ()

    def head(self, n: int, order: Sequence[str] = ()) -> DataFrame:
        """Return the first ``n`` rows by ``order``, falling back to the default order, then all columns. Nulls sort first."""
        return self.rows.orderBy(*self._columns(order)).limit(n)

    def tail(self, n: int, order: Sequence[str] = ()) -> DataFrame:
        """Return the last ``n`` rows, ordered as in ``head``. Both avoid a full sort: each task keeps ``n`` rows."""
        return (
            self.rows.orderBy(*self._columns(order), ascending=False)
            .limit(n)
            .orderBy(*self._columns(order))
        )

    def _columns(self, order: Sequence[str]) -> Sequence[str]:
        return order or self.order or self.rows.columns


def finish_job(
    job: str, rows: DataFrame, order: Sequence[str] = (), **report
) -> JobResult:
    """Log a job's report and return it with the output rows."""
    log.info("%s: %s", job, report)
    return JobResult(rows, report, order)


def compute_metrics(rows: DataFrame, **aggregates: str) -> dict:
    """Evaluate named SQL aggregates over all ``rows`` and return the values as a dict."""
    return (
        rows.selectExpr(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        .first()
        .asDict()
    )
