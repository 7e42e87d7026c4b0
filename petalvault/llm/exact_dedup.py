"""Incremental exact deduplication of a Parquet folder, using a JVM-only stateful stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.llm.corpus import (
    doc_id_as_long,
    materialize,
    materialize_with_cleanup,
    to_utf8_bytes,
)
from petalvault.llm.selection import KeySet
from petalvault.session import configured
from petalvault.sources import folders
from petalvault.sources.scratch import create_scratch_folder
from petalvault.streaming import runner

# Match any ASCII whitespace run except a single space, the most common case and already normalised.
_WHITESPACE_TO_NORMALISE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

# Files are selected by path hash bucket, which caps the number of values collected to the driver.
_FILE_BUCKETS = 1 << 16

_ROW_LOCATION_SCHEMA = "struct<file: string, row: long>"
_DIGEST_SCHEMA = f"doc_id long, sha256 binary, place {_ROW_LOCATION_SCHEMA}"
_SURVIVOR_SCHEMA = (
    f"struct<nameless: boolean, doc_id: long, place: {_ROW_LOCATION_SCHEMA}>"
)
_GROUP_SCHEMA = f"digest binary, keeper {_SURVIVOR_SCHEMA}, size long"
_COLLISION_SCHEMA = f"digest binary, place {_ROW_LOCATION_SCHEMA}, variant binary"

# The stream stops once it has caught up, so unload its state from executor memory.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


class ExactDeduplicator:
    """Find documents in ``source`` that are identical after collapsing whitespace to one space.

    For each digest, a RocksDB state store with no TTL holds the surviving document's id, the group
    size, and the file and row where the text was first seen (``witness``). When a digest recurs,
    both texts are fetched and compared in full, so a hash collision never merges distinct texts.
    This also makes it safe to shrink the state by lowering ``digest_bytes``.

    State and logs are stored under ``folder``. Later runs read only new files and the few that
    contain the first occurrence of a recurring digest, and shuffle only the texts being compared.
    Files in ``source`` must not be modified or deleted once they have been read.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, digest_bytes: int = 32
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._schema = spark.read.parquet(source).schema
        self._digest = F.substring("sha256", 1, digest_bytes)

    def catch_up(self) -> "ExactDeduplicator":
        """Process all new source files. Safe to retry after a failure."""
        source_stream = folders.stream_parquet(self._spark, self._source, self._schema)
        sha256 = F.unhex(F.sha2(_normalise_whitespace(to_utf8_bytes()), 256)).alias(
            "sha256"
        )
        digests = source_stream.select(
            doc_id_as_long(), sha256, _row_location(source_stream)
        )
        # Log the digests first so that later steps do not have to reread the texts.
        digests.writeStream.trigger(availableNow=True).start(
            f"{self._folder}/digests",
            "parquet",
            checkpointLocation=f"{self._folder}/read",
        ).awaitTermination()

        log_dir = folders.ensure_dir(self._spark, f"{self._folder}/digests")
        digest_stream = folders.stream_parquet(self._spark, log_dir, _DIGEST_SCHEMA)
        digest_stream = digest_stream.select(
            self._digest.alias("digest"), "doc_id", "place"
        )
        # current_timestamp() is fixed per micro-batch, so later batches never replace the witness.
        by_digest = digest_stream.withColumn("seen", F.current_timestamp()).groupBy(
            "digest"
        )
        first_location = F.min(F.struct("seen", "place"))["place"].alias("witness")
        groups = by_digest.agg(*_group_aggregates(), first_location)
        groups_and_rows = groups.unionByName(digest_stream, allowMissingColumns=True)
        with configured(self._spark, _UNLOAD_STATE_CONF):
            query = runner.start(
                groups_and_rows,
                self._record,
                f"{self._folder}/state",
                output_mode="update",
            )
        query.awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256, place`` for each processed row.

        Exactly one row per duplicate group is kept: the one with the smallest id, with nulls last
        and ties broken by file and row. Null text is treated as empty, and duplicate rows are
        counted individually. Other columns are ignored. Empty input produces empty output.
        """
        digests = self._log("digests", _DIGEST_SCHEMA).withColumn(
            "digest", self._digest
        )
        updates = self._log("groups", _GROUP_SCHEMA).groupBy("digest")
        groups = materialize(
            updates.agg(F.min("keeper").alias("keeper"), F.max("size").alias("size"))
        )
        decisions_df = digests.join(groups, "digest")

        collisions = self._log("collisions", _COLLISION_SCHEMA)
        if not collisions.isEmpty():
            colliding_digests = materialize(collisions.select("digest").distinct())
            resolved = _resolve_hash_collisions(
                digests.join(colliding_digests, "digest"), collisions.distinct()
            )
            decisions_df = decisions_df.join(
                colliding_digests, "digest", "left_anti"
            ).unionByName(resolved)
        return decisions_df.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("place") == F.col("keeper.place")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "place",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        source_df = self._read_source()
        dropped_locations = self.decisions().filter("NOT kept").select("place")
        with_location = source_df.select(
            _row_location(source_df), F.struct("*").alias("row")
        )
        return (
            KeySet(materialize(dropped_locations))
            .unlisted(with_location)
            .select("row.*")
        )

    def _record(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Log updated groups and hash collisions. Duplicate log entries are harmless."""
        batch_df = materialize(batch_df)
        groups = batch_df.filter(F.col("size").isNotNull())
        new_rows = batch_df.filter(F.col("size").isNull()).select("digest", "place")
        matches = new_rows.join(
            groups.filter(F.col("size") > 1).select("digest", "witness"), "digest"
        )
        matches = materialize(matches.filter(F.col("place") != F.col("witness")))

        texts = self._fetch(
            matches.select(F.explode(F.array("place", "witness")).alias("place"))
        )
        text_pairs = matches.join(texts.toDF("place", "variant"), "place", "left")
        text_pairs = text_pairs.join(
            texts.toDF("witness", "original"), "witness", "left"
        )
        missing_source_error = F.raise_error(
            F.lit("a source file has changed or vanished since it was read")
        )
        collisions = text_pairs.filter(
            F.coalesce(F.col("variant") != F.col("original"), missing_source_error)
        )

        self._append("collisions", collisions.select("digest", "place", "variant"))
        self._append("groups", groups.select("digest", "keeper", "size"))

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Read the normalised text at each location, opening only files in matching buckets."""
        (buckets,) = locations.agg(
            F.collect_set(_file_bucket(F.col("place.file")))
        ).first()
        source_df = self._read_source()
        in_buckets = _file_bucket(
            source_df.metadataColumn("_metadata")["file_path"]
        ).isin(buckets)
        texts = source_df.filter(in_buckets).select(
            _row_location(source_df), to_utf8_bytes().alias("text")
        )
        matched_texts = KeySet(locations).listed(texts)
        return materialize(
            matched_texts.withColumn("text", _normalise_whitespace(F.col("text")))
        )

    def _read_source(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _log(self, name: str, schema: str) -> DataFrame:
        return folders.read_parquet(self._spark, f"{self._folder}/{name}", schema)

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self._folder}/{name}")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame using the rules of :meth:`ExactDeduplicator.decisions`."""
    spark = documents.sparkSession

    def deduplicate() -> DataFrame:
        folder = create_scratch_folder(spark, "dedup")
        materialize(documents, f"{folder}/source")
        return (
            ExactDeduplicator(spark, f"{folder}/source", folder).catch_up().kept_rows()
        )

    return materialize_with_cleanup(spark, deduplicate)


def _normalise_whitespace(text: Column) -> Column:
    return F.regexp_replace(text.cast("string"), _WHITESPACE_TO_NORMALISE, " ").cast(
        "binary"
    )


def _row_location(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    file_path = metadata["file_path"].alias("file")
    row_index = metadata["row_index"].alias("row")
    return F.struct(file_path, row_index).alias("place")


def _file_bucket(file_path: Column) -> Column:
    return F.pmod(F.xxhash64(file_path), F.lit(_FILE_BUCKETS))


def _group_aggregates() -> list[Column]:
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "place")
    return [F.min(sort_key).alias("keeper"), F.count("*").alias("size")]


def _resolve_hash_collisions(digests: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup colliding digests by text. Rows matching the first-seen text have a null variant."""
    with_variant = digests.join(collisions, ["digest", "place"], "left")
    with_variant = with_variant.withColumn("text", F.struct("digest", "variant"))
    groups = materialize(with_variant.groupBy("text").agg(*_group_aggregates()))
    return with_variant.join(groups, "text").drop("text", "variant")
