"""Write encrypted outputs for all frequent labels in a single load."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.keys import KEY_ID, Key, KeyRing
from petalvault.layout import Layout
from petalvault.operators.encryption import decrypt, decrypt_typed, encrypt
from petalvault.operators.key_shares import Book, charged, with_key_ids
from petalvault.operators.labels import get_frequent_labels
from petalvault.operators.sizing import spread
from petalvault.sources import folders
from petalvault.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_OTHER_LABELS_OUTPUT = 0


@dataclass(frozen=True)
class LabelOutputs:
    """One encrypted output per frequent label, plus one for all other rows.

    Outputs are numbered so that directory names do not leak labels. An encrypted index maps the
    numbers to labels. Rows and index entries pass through ``book`` before encryption, which is
    required when using a key ring. If ``book`` rejects the load, no output is modified.
    """

    path: str
    layout: Layout
    key: Key | KeyRing
    book: Book | None = None

    def write(self, df: DataFrame, min_percent: int = 1) -> list[str]:
        """Overwrite all outputs and return the labels that cover at least ``min_percent`` of rows.

        Each task writes its own part of every output, so even a skewed label needs no shuffle.
        """
        labels = get_frequent_labels(df, self.layout.label, min_percent)
        label_array = _label_array(labels)
        output_no = F.coalesce(
            F.array_position(label_array, named(self.layout.label)),
            F.lit(_OTHER_LABELS_OUTPUT),
        )
        output_df = spread(df).withColumn("output_no", output_no.cast("int"))
        index_df = df.sparkSession.tvf.posexplode(label_array).toDF(
            "output_no", self.layout.label
        )
        with scratch_scope():
            self._store(charged(output_df, self.book), charged(index_df, self.book))
        log.info("%d labels have an output of their own", len(labels))
        return labels

    def labels(self, spark: SparkSession) -> list[str]:
        """Return the labels that have their own output, ordered by 1-based output number."""
        reader = spark.read.schema(f"position int, label string, {KEY_ID} string")
        entries = decrypt(
            reader.parquet(self._index), self.key, ["label"], strict=True
        ).collect()
        return [entry.label for entry in sorted(entries)]

    def read(self, spark: SparkSession, label: str | None) -> DataFrame:
        """Read and decrypt only the output for ``label``, or the catch-all output if None."""
        output_no = (
            _OTHER_LABELS_OUTPUT
            if label is None
            else self.labels(spark).index(label) + 1
        )
        return self._decrypted(
            spark.read.parquet(f"{self._rows}/output_no={output_no}")
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read and decrypt all outputs, adding an ``output_label`` column."""
        label = F.get(_label_array(self.labels(spark)), F.col("output_no") - 1)
        encrypted_df = spark.read.parquet(self._rows).withColumn("output_label", label)
        return self._decrypted(encrypted_df.drop("output_no"))

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def _index(self) -> str:
        return f"{self.path}/index"

    def _store(self, output_df: DataFrame, index_df: DataFrame) -> None:
        encrypted_df = encrypt(output_df, self.key, self.layout.columns)
        folders.get_overwrite_writer(encrypted_df, self._rows).partitionBy(
            "output_no"
        ).parquet(self._rows)
        # Always create the catch-all partition, which also preserves the schema of an empty load.
        empty_df = encrypted_df.drop("output_no").limit(0)
        empty_df.write.mode("ignore").parquet(
            f"{self._rows}/output_no={_OTHER_LABELS_OUTPUT}"
        )
        entries_df = index_df.toDF("position", "label", *index_df.columns[2:])
        folders.write_parquet(encrypt(entries_df, self.key, ["label"]), self._index)

    def _decrypted(self, encrypted_df: DataFrame) -> DataFrame:
        keyed_df = with_key_ids(spread(encrypted_df))
        return decrypt_typed(keyed_df, self.key, self.layout.schema).drop(KEY_ID)


def _label_array(labels: list[str]) -> Column:
    return F.lit(labels).cast("array<string>")
