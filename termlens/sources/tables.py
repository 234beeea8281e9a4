"""Read the input tables with their declared schemas.

Each table is one Parquet data set ``<root>/<name>.parquet``. Reading with a
declared schema pins column types, prunes unused columns at the scan (the
``activity`` array of pings is never read) and lets filters reach the files.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession

from termlens.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))


class Inputs:
    """The input tables below one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replacing(self, **tables: DataFrame) -> Inputs:
        """The same inputs with other rows for some tables."""
        other = copy(self)
        other._cache = self._cache | tables
        return other


class PersonInputs(Inputs):
    """The input tables limited to some people; shared tables stay whole."""

    def __init__(self, spark: SparkSession, root: str, people: DataFrame):
        super().__init__(spark, root)
        self.people = people.select("person_id")

    def __getitem__(self, name: str) -> DataFrame:
        from termlens.schemas import PERSON_TABLES

        df = super().__getitem__(name)
        if name in PERSON_TABLES:
            return df.join(self.people, "person_id", "left_semi")
        return df
