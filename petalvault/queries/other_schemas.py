"""Queries that apply the operators to schemas other than the flower measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.operators import messages
from petalvault.operators.boxplot import compute_box_stats
from petalvault.operators.encryption import (
    decrypt_typed,
    encrypt,
    materialize_encrypted,
)
from petalvault.operators.histogram import DEFAULT_BINS, column_histogram
from petalvault.operators.records import filter_by_label
from petalvault.operators.sizing import spread
from petalvault.operators.values import value_counts
from petalvault.plans.publish import publish_table
from petalvault.queries.workspace import CURRENT_KEY, create_scratch_table
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table
from petalvault.sources.token_csv import read_tokens, write_tokens
from petalvault.sources.topic import FolderTopic

LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def purchase_histogram_from_csv(
    spark: SparkSession,
    data_dir: str,
    column: str = "event_type",
    label: str = "purchase",
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Write purchases only as encrypted CSV, then compute a value histogram from those files."""
    filtered_df = filter_by_label(read_table(spark, data_dir, "events"), column, label)
    decrypted_df = decrypt_typed(
        _round_trip_csv(filtered_df), CURRENT_KEY, filtered_df.select("value").schema
    )
    return column_histogram(decrypted_df, "value", bins)


def any_schema_box_stats(
    spark: SparkSession,
    data_dir: str,
    label: str = "l_returnflag",
    measures: Sequence[str] = LINE_ITEM_MEASURES,
) -> DataFrame:
    """Write line items to an encrypted table and compute its exact box plot statistics per label."""
    line_items = read_table(spark, data_dir, "lineitem").select(label, *measures)
    table = create_scratch_table(spark, "line_items")
    table.replace(encrypt(spread(line_items), CURRENT_KEY))
    decrypted_df = decrypt_typed(
        table.read(spark), CURRENT_KEY, line_items.schema
    ).dropna(subset=[label])
    group_by = [label, "measure"]
    return materialize_encrypted(
        spark,
        lambda: compute_box_stats(
            value_counts(decrypted_df, measures, [label]), group_by
        ),
    )


def any_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip events through an encrypted table and a topic, restoring the original schema."""
    events = read_table(spark, data_dir, "events")
    table = create_scratch_table(spark, "events")
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    table.replace(encrypt(spread(events), CURRENT_KEY))
    publish_table(table.read(spark), CURRENT_KEY, topic)
    return messages.decode_typed(topic.read(spark), events.schema)


def long_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as encrypted CSV, one per line, and read them back."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_chars = F.zeroifnull(F.length("text")).cast("bigint")
    encrypted_df = _round_trip_csv(documents).withColumn("token_chars", token_chars)
    return decrypt_typed(encrypted_df, CURRENT_KEY, documents.schema)


def _round_trip_csv(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as encrypted CSV, and return the tokens as read from the files."""
    folder = create_scratch_folder(rows.sparkSession, "csv")
    write_tokens(encrypt(spread(rows), CURRENT_KEY), folder)
    return read_tokens(rows.sparkSession, folder, rows.columns)
