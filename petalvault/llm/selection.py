"""Filter rows by key without shuffling the text of non-matching rows.

The keys are stored in a blocked Bloom filter (Putze, Sanders and Singler, 2007): a broadcast table
of 64-bit words capped at ``spark.petalvault.broadcastBytes``. Only rows that pass the filter reach
the exact join, so shuffle size scales with the number of keys. With tens of millions of keys the
false positive rate rises, but the result is unaffected. Everything runs in the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.llm.corpus import row_key, materialize, materialize_side_table
from petalvault.operators import sizing

# Size of one filter word and its index in a broadcast hash table.
_BYTES_PER_WORD = 64
# The low bits of a key's hash select its word; the six bits at each offset select a bit within it.
_KEY_BIT_WIDTHS = (40, 46, 52, 58)


class KeySet:
    """A set of keys from a materialized single-column DataFrame. That column is the join key."""

    def __init__(self, keys_df: DataFrame) -> None:
        (self._column,) = keys_df.columns
        self._keys = materialize_side_table(
            sizing.coalesce_if_small(keys_df).distinct()
        )
        max_words = max(
            sizing.limit(keys_df, sizing.BROADCAST_BYTES) // _BYTES_PER_WORD, 1
        )
        hash_expr = f"xxhash64({self._column})"
        n_words = 1 << max_words.bit_length() - 1
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
            for offset in _KEY_BIT_WIDTHS
        )
        self._word = F.expr(f"{hash_expr} & {n_words - 1}")
        self._bits = F.expr(" | ".join(bit_exprs))

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._looked_up(df, "inner").drop("_listed")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join).

        Scans ``df`` twice: once for rows the Bloom filter rejects, and once for false positives.
        """
        false_positives_df = (
            self._looked_up(df, "left")
            .filter(F.col("_listed").isNull())
            .drop("_listed")
        )
        return self._filtered(df, passing=False).unionByName(false_positives_df)

    def _looked_up(self, df: DataFrame, how: str) -> DataFrame:
        # Force a sort-merge join: keys can compress so well that the planner would underestimate
        # their size and broadcast them.
        flagged_keys_df = self._keys.withColumn("_listed", F.lit(True)).hint("merge")
        return self._filtered(df, passing=True).join(flagged_keys_df, self._column, how)

    def _filtered(self, df: DataFrame, passing: bool) -> DataFrame:
        by_word = self._keys.groupBy(self._word.alias("_word"))
        bloom_filter_df = by_word.agg(F.bit_or(self._bits).alias("_set"))
        probed_df = df.withColumn("_word", self._word).join(
            F.broadcast(bloom_filter_df), "_word", "left"
        )
        might_contain = F.col("_set").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return probed_df.filter(might_contain if passing else ~might_contain).drop(
            "_word", "_set"
        )


def exclude_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the ``key`` column of ``keys_df``, with all columns."""
    return (
        KeySet(keys_df.select("key"))
        .unlisted(_to_keyed_rows(documents))
        .select("row.*")
    )


def deduplicate_by_key(documents: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each ``key`` flagged as ``kept``.

    ``keep_flags_df`` must have one row per row of ``documents``, so duplicate keys can be counted.
    """
    counts_df = keep_flags_df.groupBy("key", "kept").count()
    excluded_keys_df = materialize(
        counts_df.filter((F.col("count") > 1) | ~F.col("kept"))
    )
    unique_df = exclude_keys(documents, excluded_keys_df)
    duplicate_keys_df = excluded_keys_df.filter("kept").select("key")
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = KeySet(duplicate_keys_df).listed(_to_keyed_rows(documents))
    return unique_df.union(duplicates_df.dropDuplicates(["key"]).select("row.*"))


def _to_keyed_rows(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("key"), F.struct("*").alias("row"))
