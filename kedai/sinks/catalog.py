"""Staging tables and marts in a database of Spark's catalog, which any session reads by name."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kedai.session import new_job_dir


def create_database(spark: SparkSession, database: str) -> None:
    """Creates ``database`` with its files below the shared folder; an existing one is left as it is."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{new_job_dir(spark, database)}'")


class CatalogTable:
    """A typed table whose content is replaced as a whole.

    A new version is written beside the current one, then the catalog is pointed to it in one step:
    readers see either version, never parts of both, and a write that stops changes nothing.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, schema: T.StructType):
        self.spark, self.schema = spark, schema
        self.database, self.name = database, f"`{database}`.`{name}`"

    def create_if_absent(self) -> bool:
        """Creates the table, empty, unless it exists; True if it was created."""
        if self.spark.catalog.tableExists(self.name):
            return False
        path = self._write(self.spark.createDataFrame([], self.schema))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet LOCATION '{path}'")
        return True

    def current(self) -> DataFrame:
        return self.spark.table(self.name)

    def upsert(self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame, None], DataFrame]) -> None:
        """Replaces the content by ``merge(current content, batch, None)``."""
        path = self._write(merge(self.current(), batch, None).select(*self.schema.fieldNames()))
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name)

    def _write(self, rows: DataFrame) -> str:
        folder = self.spark.catalog.getDatabase(self.database).locationUri
        path = f"{folder}/{self.name.split('.')[1].strip('`')}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        return path
