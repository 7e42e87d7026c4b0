"""Write accepted and quarantined rows in a single pass and commit them together."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.operators.tally import RowMetrics
from petalvault.sources import folders


@dataclass(frozen=True)
class SplitResult:
    """The stored accepted and quarantined outputs, with their row counts."""

    accepted: DataFrame
    quarantined: DataFrame
    n_accepted: int
    n_quarantined: int


def write_split(
    df: DataFrame,
    is_accepted: Column,
    path: str,
    accepted_columns: Sequence[str],
    quarantined_columns: Sequence[str],
) -> SplitResult:
    """Overwrite ``path`` with ``standing=accepted`` and ``standing=quarantined`` partitions.

    Each row goes to exactly one partition. Columns not listed for that partition are set to null.
    """
    folders.check_not_overwriting_input(df, path)
    status = F.when(is_accepted, "accepted").otherwise("quarantined")
    accepted_filter = F.col("standing") == "accepted"

    def mask_column(name: str) -> Column:
        is_included = F.when(accepted_filter, name in accepted_columns).otherwise(
            name in quarantined_columns
        )
        return F.when(is_included, named(name)).alias(name)

    columns = dict.fromkeys([*accepted_columns, *quarantined_columns])
    output_df = df.withColumn("standing", status).select(
        *map(mask_column, columns), "standing"
    )
    metrics = RowMetrics(accepted=accepted_filter)
    folders.get_overwrite_writer(metrics.watch(output_df), path).partitionBy(
        "standing"
    ).parquet(path)
    written_df = folders.read_parquet(df.sparkSession, path, output_df.schema)
    return SplitResult(
        written_df.filter(accepted_filter).select(*map(named, accepted_columns)),
        written_df.filter(~accepted_filter).select(*map(named, quarantined_columns)),
        metrics["accepted"],
        metrics["rows"] - metrics["accepted"],
    )
