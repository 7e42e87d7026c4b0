"""Storage for the offsets committed by a topic's consumer groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.operators.positions import COMMIT_SCHEMA
from petalvault.sources import folders


@dataclass(frozen=True)
class CommitLog:
    """A Parquet table of offset commits. It is append-only, so consumer groups cannot conflict."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the commits of all groups, or return an empty DataFrame if there are none."""
        if not folders.exists(spark, self.path):
            return spark.createDataFrame([], COMMIT_SCHEMA).limit(0)
        return spark.read.schema(COMMIT_SCHEMA).parquet(self.path)

    def save(self, group: str, offsets_df: DataFrame) -> None:
        """Atomically commit the ``next_offset`` of each ``partition_no`` in a single file."""
        commits_df = offsets_df.select(
            F.lit(group).alias("group_name"),
            "partition_no",
            "next_offset",
            F.now().alias("committed_at"),
        )
        commits_df.repartition(1).write.mode("append").parquet(self.path)
