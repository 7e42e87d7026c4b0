"""Row metrics for job reports, observed during the write to avoid a second pass."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowMetrics:
    """Counts ``rows`` and sums each named boolean or integer expression during one action."""

    def __init__(self, **metrics: Column) -> None:
        self._terms = {"rows": F.lit(True), **metrics}
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation that collects the metrics on its first action."""
        sums = [
            F.sum(expr.cast("long")).alias(name) for name, expr in self._terms.items()
        ]
        return df.observe(self._observation, *sums)

    def __getitem__(self, name: str) -> int:
        """Return the named metric. Call only after the action has completed."""
        return self._counts[name] or 0

    @cached_property
    def _counts(self) -> dict[str, int]:
        return self._observation.get
