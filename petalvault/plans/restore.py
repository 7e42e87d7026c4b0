"""Rebuild the encrypted table from the encrypted CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.keys import Keys
from petalvault.operators.encryption import decrypt, is_intact
from petalvault.operators.groups import without
from petalvault.operators.records import filter_data_lines
from petalvault.operators.sizing import spread
from petalvault.operators.tally import RowMetrics
from petalvault.operators.token_lines import split_token_lines
from petalvault.sources.folders import write_parquet
from petalvault.sources.split import SplitResult
from petalvault.sources.warehouse import Table

log = logging.getLogger(__name__)

_LINE_KEY = ["load_id", "line_no"]


def restore_table(
    csv_lines_df: DataFrame,
    columns: Sequence[str],
    keys: Keys,
    table: Table,
    quarantine_dir: str,
) -> SplitResult:
    """Validate every data line, then overwrite ``table`` with the tokens of the valid lines.

    Invalid lines are written to ``quarantine_dir`` with a ``status``: ``bad_shape`` for a wrong
    number of cells, ``bad_token`` for a cell that none of ``keys`` can decrypt. The table is not
    modified until all lines have been validated, and tokens are copied without re-encryption.
    """
    spark = csv_lines_df.sparkSession
    lines_df = filter_data_lines(csv_lines_df)
    status = F.when(~F.col("well_shaped"), "bad_shape").when(~is_intact(), "bad_token")
    metrics = RowMetrics(damaged=F.col("status").isNotNull())
    validated_df = decrypt(
        split_token_lines(spread(lines_df), columns), keys, columns
    ).select(*_LINE_KEY, status.alias("status"), "line_text")
    quarantined_df = write_parquet(
        metrics.watch(validated_df).dropna(subset=["status"]), quarantine_dir
    )

    table.replace(
        split_token_lines(without(lines_df, quarantined_df, _LINE_KEY), columns).select(
            *_LINE_KEY, *columns
        )
    )
    n_restored = metrics["rows"] - metrics["damaged"]
    log.info("%d rows restored, %d lines quarantined", n_restored, metrics["damaged"])
    return SplitResult(
        table.read(spark), quarantined_df, n_restored, metrics["damaged"]
    )
