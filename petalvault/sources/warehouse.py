"""Read and write the encrypted table in the session catalog."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from petalvault.functions.columns import named
from petalvault.sources import folders


@dataclass(frozen=True)
class Table:
    """A catalog table whose identifiers are validated and quoted to prevent SQL injection.

    ``location`` is the database directory; if omitted, the catalog's warehouse is used. ``format``
    may be any of Spark's file formats, or ``hive`` in a session with Hive support.
    """

    database: str
    name: str
    location: str | None = None
    format: str = "parquet"

    def __post_init__(self) -> None:
        for identifier in (self.database, self.name):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(
                    f"{identifier!r} may hold only letters, digits and underscores"
                )

    @property
    def qualified_name(self) -> str:
        """The quoted, database-qualified name for use in SQL."""
        return f"`{self.database}`.`{self.name}`"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating the database if needed."""
        self._create_database(df.sparkSession)
        writer = df.write.mode("overwrite")
        if self.location:
            writer = folders.get_overwrite_writer(df, self._path).option(
                "path", self._path
            )
        writer.saveAsTable(self.qualified_name, self.format)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed."""
        spark = df.sparkSession
        if not self.exists(spark):
            self.replace(spark.createDataFrame([], df.schema.toNullable()).limit(0))
        columns = self.read(spark).columns
        if set(columns) != set(df.columns):
            raise ValueError(
                f"{self.qualified_name} has the columns {columns}, not {df.columns}"
            )
        df.select(*map(named, columns)).write.insertInto(self.qualified_name)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table has been written, in this session or an earlier one."""
        return spark.catalog.tableExists(self.qualified_name) or self._has_files(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, picking up overwrites from other sessions."""
        if not spark.catalog.tableExists(self.qualified_name) and self._has_files(
            spark
        ):
            # Without a metastore, table definitions are lost when the application ends.
            self._create_database(spark)
            spark.catalog.createTable(self.qualified_name, self._path, self.format)
        spark.catalog.refreshTable(self.qualified_name)
        return spark.table(self.qualified_name)

    @property
    def _path(self) -> str:
        return f"{self.location}/{self.name}"

    def _has_files(self, spark: SparkSession) -> bool:
        return bool(self.location) and folders.exists(spark, self._path)

    def _create_database(self, spark: SparkSession) -> None:
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        arguments = {"name": f"`{self.database}`"}
        if self.location:
            statement += " LOCATION :location"
            arguments["location"] = self.location
        spark.sql(statement, arguments)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows as stored, sorted by all columns. Tasks emit at most ``n``."""
    return df.orderBy(*range(1, len(df.columns) + 1)).limit(n)
