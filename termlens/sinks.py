"""Where the load jobs store their tables.

A ``TableStore`` is a folder of Parquet tables, one sub-folder per table,
each replaced as a whole when a job writes it again.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.session import job_dir, path_key


# Stored person tables are partitioned into this many buckets of people, so an
# update can replace the buckets of the people it touches and leave the rest.
PERSON_BUCKETS = 64
BUCKET = "_bucket"


def person_bucket(person_id):
    """Bucket of a person; rows without a person get a NULL bucket of their own."""
    return F.when(person_id.isNotNull(), F.pmod(F.xxhash64(person_id), F.lit(PERSON_BUCKETS)))


class TableStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, root: str) -> "TableStore":
        """The default store of the inputs below ``root``, in the shared folder."""
        return cls(spark, job_dir(spark, "store", path_key(root)))

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              dynamic: bool = False) -> None:
        """Replace a stored table. Tables with ``person_id`` are partitioned by
        person bucket; the rebalance hint lets adaptive execution size the
        write tasks, splitting a bucket that holds a very busy person. A caller
        that names ``partition_by`` has laid out the rows itself.
        ``dynamic`` replaces only the buckets present in ``df``."""
        if partition_by is None and "person_id" in df.columns:
            df = df.withColumn(BUCKET, person_bucket(F.col("person_id")))
            partition_by = [BUCKET]
            df = df.hint("rebalance", BUCKET)
        w = df.write.mode("overwrite")
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.table_path(name))

    def replace_partitions(self, name: str, rows: DataFrame, touched: DataFrame, column: str, old: DataFrame) -> None:
        """Put ``rows``, already computed, in place of the ``old`` stored rows of the touched partitions.

        If one of them would be left empty, the whole table is written again, since
        a partition without new rows keeps its old files.
        """
        present = rows.select(column).distinct()
        if touched.join(present, touched[column].eqNullSafe(present[column]), "left_anti").isEmpty():
            self.write(name, rows, partition_by=[column], dynamic=True)
            return
        others = old.join(touched, old[column].eqNullSafe(touched[column]), "left_anti")
        self.write(name, others.select(*rows.columns).unionByName(rows).checkpoint(), partition_by=[column])

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.table_path(name)).schema
            return True
        except Exception:
            return False

    def exists_any(self, name: str) -> bool:
        """Whether anything was written to the table's folder."""
        try:
            self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
                self.table_path(name)).select("path").limit(1).collect()
            return True
        except Exception:
            return False

    def complete(self, name: str) -> bool:
        """Whether a write of the table finished (its commit marker exists)."""
        try:
            self.spark.read.text(f"{self.table_path(name)}/_SUCCESS").schema
            return True
        except Exception:
            return False

    def read(self, name: str, schema=None, with_bucket: bool = False) -> DataFrame:
        r = self.spark.read
        if schema is not None and not with_bucket:
            r = r.schema(schema)
        df = r.parquet(self.table_path(name))
        if BUCKET in df.columns and not with_bucket:
            df = df.drop(BUCKET)
        if schema is not None and not with_bucket:
            df = df.select(*[f.name for f in schema.fields])
        return df

    def row_count(self, name: str) -> DataFrame:
        """A one-row DataFrame with the stored table's row count."""
        return self.read(name).agg(F.count(F.lit(1)).alias("row_count"))


#: Names keep their blanks, quotes and line breaks.
CATALOG_CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_csv_catalog(df: DataFrame, path: str) -> None:
    """Save a runtime catalogue as header CSV to a path that does not exist yet."""
    df.write.mode("errorifexists").options(**CATALOG_CSV).csv(path)


def completed_or_new(store: "TableStore", name: str) -> tuple[str, bool]:
    """The folder of a finished write of ``name`` in the store, or the first
    unused attempt folder for a new write. An unfinished folder left by a
    stopped run is skipped and kept as it is."""
    for i in itertools.count():
        candidate = name if i == 0 else f"{name}.{i}"
        if store.complete(candidate):
            return store.table_path(candidate), True
        if not store.exists_any(candidate):
            return store.table_path(candidate), False
