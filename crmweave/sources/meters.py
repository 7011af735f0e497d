"""Collect metrics during a write, so recording row counts does not require a second scan."""

import time
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crmweave.functions.sql import quoted

# Spark delivers observations through the listener bus, which drops events when overloaded.
_METRICS_TIMEOUT_SECONDS = 30


class Meter:
    """Named aggregates over the rows of one write.

    They are collected in the write stage, where Spark counts each task once even if it is retried.
    """

    def __init__(self, /, **metric_exprs: str):
        self._measures = [
            f"{expr} AS {quoted(name)}" for name, expr in metric_exprs.items()
        ]
        self._observation: Observation | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that collects the metrics during the next write."""
        self._observation = Observation()
        return df.observe(self._observation, *map(F.expr, self._measures))

    def _has_observed(self) -> bool:
        if self._observation is None:
            return False
        java_observation = self._observation._jo
        deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
        while not java_observation.future().isCompleted():
            if time.monotonic() > deadline:
                return False
            time.sleep(0.005)
        return java_observation.getRow().size() > 0

    def read(self, written_df: DataFrame) -> dict[str, Any]:
        """Return the observed metrics, or recompute them from ``written_df`` if unavailable (e.g. after a restart)."""
        if self._has_observed():
            return self._observation.get
        return written_df.selectExpr(*self._measures).first().asDict()
