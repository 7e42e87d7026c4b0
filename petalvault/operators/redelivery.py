"""Deduplicate redelivered messages, regardless of how late they arrive."""

from pyspark.sql import DataFrame

from petalvault.operators.messages import POSITION_COLUMNS


def each_once(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset, keeping identical payloads at different offsets.

    Streaming queries keep every key in the on-disk state store, because a watermark would let late
    duplicates through. All columns are shuffled, so select the required ones first.
    """
    if deliveries_df.isStreaming:
        return deliveries_df.dropDuplicates(list(POSITION_COLUMNS))
    # Redeliveries are exact duplicates, and hashing whole rows is faster than picking one per key.
    return deliveries_df.distinct()
