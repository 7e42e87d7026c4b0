"""An append-only encrypted table that rolls over to the next key to stay within token budgets."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.functions.cipher import is_null_cell, count_required_tokens
from petalvault.functions.columns import named
from petalvault.functions.keys import KEY_ID, KeyRing
from petalvault.operators.encryption import encrypt
from petalvault.operators.key_shares import key_of_row, share_out
from petalvault.operators.sizing import spread
from petalvault.operators.tally import RowMetrics
from petalvault.sources.ledger import TokenLedger
from petalvault.sources.warehouse import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendReport:
    """Number of rows a load appended, and the tokens it generated per key fingerprint."""

    rows: int
    tokens: dict[str, int]


@dataclass(frozen=True)
class KeyRolloverTable:
    """A table that encrypts each row with one ``ring`` key, whose fingerprint is in ``key_id``.

    To read it, decrypt its ``columns`` with the ring; each cell needs at most one attempt. Append
    new keys to the end of the ring, and retain exhausted keys for as long as their rows are needed.
    """

    table: Table
    ring: KeyRing
    ledger: TokenLedger
    columns: Sequence[str]

    def tokens_left(self, spark: SparkSession) -> dict[str, int]:
        """Return the remaining token budget of each key in the ring, by fingerprint.

        If the ledger is empty but the table is not, the ledger is rebuilt from the stored tokens.
        """
        used_tokens = self.ledger.spent(spark)
        if not used_tokens and self.table.exists(spark):
            used_tokens = self.stored_tokens(spark)
            log.warning(
                "the ledger is empty; counting from the table's tokens: %s",
                dict(used_tokens),
            )
            self.ledger.book(spark, used_tokens, budget=None)
        return self.ring.tokens_left(used_tokens)

    def stored_tokens(self, spark: SparkSession) -> Counter[str]:
        """Count the table's tokens per key fingerprint. The ledger's counts are never lower."""
        tokens_per_row = sum(
            (~is_null_cell(named(name))).cast("long") for name in self.columns
        )
        return Counter(
            dict(
                self.table.read(spark)
                .groupBy(KEY_ID)
                .agg(F.sum(tokens_per_row))
                .collect()
            )
        )

    def append(self, rows: DataFrame, id_column: str) -> AppendReport:
        """Encrypt and append ``rows``. Existing rows are not re-encrypted.

        ``id_column`` stays in plaintext and determines the range of rows assigned to each key. A
        load that exceeds the remaining budget is rejected before anything is reserved or written.
        """
        spark, columns = rows.sparkSession, self.columns
        if id_column in columns or KEY_ID in rows.columns:
            raise ValueError(
                f"{id_column} must stay in the clear, and {KEY_ID} is the table's own"
            )
        allocations = share_out(rows, id_column, columns, self.tokens_left(spark))
        reserved_tokens = Counter(
            {allocation.key_id: allocation.tokens for allocation in allocations}
        )
        self.ledger.book(spark, reserved_tokens, self.ring.budget)

        tokens_per_row = count_required_tokens(columns)
        metrics = RowMetrics(
            **{
                key_id: F.when(F.col(KEY_ID) == key_id, tokens_per_row)
                for key_id in reserved_tokens
            }
        )
        keyed_df = spread(rows).withColumn(KEY_ID, key_of_row(allocations, id_column))
        self.table.append(encrypt(metrics.watch(keyed_df), self.ring, columns))

        used_tokens = Counter({key_id: metrics[key_id] for key_id in reserved_tokens})
        if unreserved_tokens := used_tokens - reserved_tokens:
            self.ledger.book(spark, unreserved_tokens, budget=None)
            log.warning(
                "the input grew during the load; booked afterwards: %s",
                dict(unreserved_tokens),
            )
        log.info("%d rows added; tokens by key: %s", metrics["rows"], dict(used_tokens))
        return AppendReport(metrics["rows"], dict(used_tokens))
