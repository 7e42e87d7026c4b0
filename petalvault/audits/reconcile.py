"""Reconciliation between stores. Ciphertexts differ by store, so rows are compared as plaintext."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.fields import is_blank
from petalvault.functions.keys import Keys
from petalvault.operators import messages, redelivery
from petalvault.operators.encryption import decrypt, is_intact
from petalvault.operators.multisets import count_by_side
from petalvault.operators.sizing import spread
from petalvault.operators.token_lines import split_token_lines


def reconcile_csv_with_table(
    csv_lines: DataFrame, tokens: DataFrame, columns: Sequence[str], keys: Keys
) -> DataFrame:
    """Per ``load_id``, count each store's total and unreadable rows, and the rows that match."""
    is_data = (F.col("line_no") > 1) & ~is_blank(F.col("line_text"))
    # Headers and blank lines get a null store: they are not counted, but keep empty loads listed.
    csv_rows = split_token_lines(csv_lines, columns).select(
        "load_id", F.when(is_data, "csv").alias("store"), "well_shaped", *columns
    )
    table_rows = tokens.select(
        "load_id",
        F.lit("table").alias("store"),
        F.lit(True).alias("well_shaped"),
        *columns
    )
    readable = F.col("readable")

    def sum_if(condition: Column, row_count: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    n_csv, n_table = F.col("n_csv"), F.col("n_table")
    return (
        decrypt(spread(csv_rows.unionByName(table_rows)), keys, columns)
        .groupBy(
            "load_id", (F.col("well_shaped") & is_intact()).alias("readable"), *columns
        )
        .agg(
            F.count_if(F.col("store") == "csv").alias("n_csv"),
            F.count_if(F.col("store") == "table").alias("n_table"),
        )
        .groupBy("load_id")
        .agg(
            F.sum(n_csv).alias("n_csv"),
            F.sum(n_table).alias("n_table"),
            sum_if(~readable, n_csv).alias("n_csv_unreadable"),
            sum_if(~readable, n_table).alias("n_table_unreadable"),
            sum_if(readable, F.least(n_csv, n_table)).alias("n_matched"),
        )
        .withColumn("agrees", F.col("n_matched") == F.greatest(n_csv, n_table))
    )


def reconcile_table_with_topic(
    tokens: DataFrame, deliveries: DataFrame, columns: Sequence[str], keys: Keys
) -> DataFrame:
    """Return records whose count in the topic differs from their count in the table.

    ``status`` is ``missing`` for too few messages, ``surplus`` for too many, and ``topic_only``
    for a record that is not in the table. Unreadable rows and invalid messages are excluded.
    """
    n_table = F.col("n_table")
    n_topic = F.col("n_topic")
    decoded = messages.decode(redelivery.each_once(deliveries), columns)
    counts = count_by_side(
        columns,
        n_table=decrypt(spread(tokens), keys, columns).filter(is_intact()),
        n_topic=decoded.filter(messages.is_valid()),
    )
    status = (
        F.when(n_topic < n_table, "missing")
        .when(n_table == 0, "topic_only")
        .otherwise("surplus")
    )
    return counts.filter(n_table != n_topic).withColumn("status", status)
