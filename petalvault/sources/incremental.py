"""Incremental Parquet tables with idempotent batch writes."""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalvault.functions.names import folder_key
from petalvault.operators import sizing
from petalvault.operators.groups import without
from petalvault.sources import folders
from petalvault.sources.scratch import materialize


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition per micro-batch."""

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        conformed_df = df.to(StructType.fromDDL(self.schema))
        return folders.write_parquet(conformed_df, f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches."""
        return self.read_numbered(spark).drop("batch_id")

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return folders.read_parquet(spark, self.path, f"{self.schema}, batch_id bigint")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a single batch without scanning other partitions."""
        return folders.read_parquet(
            spark, f"{self.path}/batch_id={batch_id}", self.schema
        )


class Manifest(NamedTuple):
    """Maps each shard of a :class:`KeyedTable` to its active directory (side 0 or 1).

    Writes alternate between two manifest files. A partially written file fails to parse, so the
    previous version remains current.
    """

    version: int
    sides: dict[str, int]

    @staticmethod
    def read(spark: SparkSession, path: str) -> "Manifest":
        """Read the latest valid manifest for the table at ``path``."""
        manifests = [Manifest(0, {})]
        for slot in (0, 1):
            text = folders.read_text(spark, f"{path}/_manifest-{slot}.json")
            with suppress(json.JSONDecodeError):
                manifests.append(Manifest(**json.loads(text)))
        return max(manifests, key=lambda manifest: manifest.version)

    def write(self, spark: SparkSession, path: str) -> None:
        """Commit this manifest as the current version."""
        text = json.dumps(self._asdict())
        folders.write_text(spark, f"{path}/_manifest-{self.version % 2}.json", text)


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A sharded table whose updates atomically rewrite only the affected shards.

    ``shard`` assigns each row to a shard and must depend only on ``key``, e.g. a time period or a
    :func:`hash_shard`. Updates are written to the inactive side of each shard and then committed
    with a new :class:`Manifest`, so a failure at any point leaves the existing rows intact.
    """

    path: str
    schema: str
    key: Sequence[str]
    shard: Column

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows."""
        return self._load(spark, Manifest.read(spark, self.path).sides.items())

    def read_shards_of(self, keys_df: DataFrame) -> DataFrame:
        """Read the shards that the keys in ``keys_df`` map to."""
        spark = keys_df.sparkSession
        return self._load(
            spark, self._touched(keys_df, Manifest.read(spark, self.path)).items()
        )

    def replace(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace all stored rows matching ``keys_df`` with ``df``.

        ``keys_df`` must include every key in ``df``. ``transform`` is an expensive step such as
        encryption. It runs after repartitioning so that a skewed key does not delay the write.
        """
        self._commit(
            keys_df,
            transform(sizing.repartition_for_write(self._placed(df), ["shard"])),
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key and is evaluated only once."""
        if Manifest.read(df.sparkSession, self.path).sides:
            df = materialize(df)
        self._commit(df, self._placed(df).hint("rebalance", "shard"))

    def _placed(self, df: DataFrame) -> DataFrame:
        sharded_df = df.withColumn(
            "shard", F.coalesce(self.shard.cast("string"), F.lit(""))
        )
        return sharded_df.withColumn("shard", folder_key("shard"))

    def _touched(self, df: DataFrame, manifest: Manifest) -> dict[str, int]:
        """Return the active side of each existing shard that the keys in ``df`` map to."""
        shards = (
            self._placed(df).select("shard").distinct().collect()
            if manifest.sides
            else []
        )
        return {
            shard: manifest.sides[shard]
            for (shard,) in shards
            if shard in manifest.sides
        }

    def _load(self, spark: SparkSession, sides: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [f"{self.path}/shard={shard}_{side}" for shard, side in sides]
        return folders.load(
            spark, spark.read.format("parquet").schema(self.schema), paths
        )

    def _commit(self, keys_df: DataFrame, sharded_df: DataFrame) -> None:
        spark = keys_df.sparkSession
        manifest = Manifest.read(spark, self.path)
        if affected := self._touched(keys_df, manifest):
            unmatched_df = self._placed(
                without(self._load(spark, affected.items()), keys_df, self.key)
            )
            sharded_df = sharded_df.unionByName(unmatched_df.hint("rebalance", "shard"))

        side_zero_shards = [shard for shard, side in affected.items() if side == 0]
        shard_dir = F.concat_ws(
            "_", "shard", F.col("shard").isin(side_zero_shards).cast("int")
        )
        observation = Observation()
        observed_df = sharded_df.observe(
            observation, F.collect_set("shard").alias("shards")
        )
        folders.get_partition_overwrite_writer(
            observed_df.withColumn("shard", shard_dir), "shard"
        ).parquet(self.path)

        unchanged = {
            shard: side
            for shard, side in manifest.sides.items()
            if shard not in affected
        }
        written = {
            shard: int(affected.get(shard) == 0) for shard in observation.get["shards"]
        }
        Manifest(manifest.version + 1, unchanged | written).write(spark, self.path)


def hash_shard(
    spark: SparkSession, path: str, key: Sequence[str], num_shards: int
) -> Column:
    """Hash ``key`` into ``num_shards`` shards. An existing table at ``path`` keeps its count."""
    existing_shard = next(iter(Manifest.read(spark, path).sides), None)
    if existing_shard is not None:
        num_shards = int(existing_shard.rpartition("-of-")[2])
    return F.concat_ws(
        "-of-", F.pmod(F.xxhash64(*key), F.lit(num_shards)), F.lit(num_shards)
    )
