"""Parsed exports, stored once for each distinct content.

People upload the same export again and again, and every measure needs the rows
of several kinds of export. So each content is parsed when it is first seen, and
later jobs read its rows from Parquet:

- ``parsed_<kind>`` holds the parsed rows, under the digest of their content;
- ``parsed_contents`` has one row for each content whose rows are all stored;
- ``parsed_files`` says which content each export file has now.

One run adds one batch, a partition of the first two tables. A batch counts only
once its contents are listed, so what a stopped run left behind is never read.
One run at a time may write to a store.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from termlens.schemas import INPUTS
from termlens.session import dealt_out, fresh_dir, path_key, remove_created, shared_dir
from termlens.sinks import TableStore
from termlens.sources.calendar import calendar_events
from termlens.sources.card import card_statements
from termlens.sources.exports import validate_exports
from termlens.sources.ledger import ledger_lines
from termlens.sources.mailbox import mail_headers
from termlens.sources.viewing import history_visits, viewing_pages

#: The parser of each kind of export, from whole files to rows.
PARSERS = {"calendar": calendar_events, "mailbox": mail_headers, "ledger": ledger_lines,
           "card_statement": card_statements, "viewing_page": viewing_pages, "watch_history": history_visits}
CONTENT = ["kind", "content_key"]


def content_fingerprint(df: DataFrame) -> str:
    """The same text for the same rows in any order."""
    return "{} {}".format(*df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def _keyed(files: DataFrame, *columns: str) -> DataFrame:
    """The files with the digest of their content; missing contents are all the same."""
    return files.select(*columns, "kind", F.coalesce(F.sha2("content", 256), F.lit("")).alias("content_key"))


class ParsedExports:
    """The rows of ``files``, parsed into ``store`` as far as they aren't there yet.

    Nothing is read or written before the first rows are asked for. ``people``
    limits what is returned, not what is stored.
    """

    def __init__(self, store: TableStore, files: DataFrame, people: DataFrame | None = None):
        self.store = store
        self.all_files = files
        self.people = people

    def of(self, people: DataFrame) -> ParsedExports:
        """The same exports, limited to those of some people."""
        return ParsedExports(self.store, self.all_files, people.select("person_id"))

    @cached_property
    def files(self) -> DataFrame:
        """One row per export file: its verdict, number of records, and the first file with the same content."""
        self._update()
        files = self.store.read("parsed_files")
        return files if self.people is None else files.join(self.people, "person_id", "left_semi")

    @property
    def verdicts(self) -> DataFrame:
        """What ``validate_exports`` says about the files."""
        return self.files.select("file_id", "person_id", "kind", F.col("reject_reason").isNull().alias("accepted"),
                                 "reject_reason")

    def rows(self, kind: str) -> DataFrame:
        """What the parser of this kind gives for the files."""
        owners = self.files.where((F.col("kind") == kind) & (F.col("records") > 0)).select(
            "person_id", "file_id", "content_key", "batch")
        rows = self._stored(kind)
        return rows.join(owners, ["content_key", "batch"]).select(
            "person_id", "file_id", *[c for c in rows.columns if c not in ("content_key", "batch")])

    def forget_unused(self) -> None:
        """Remove every stored row whose content no listed file has any more."""
        used = self.store.read("parsed_files").select("content_key", "batch").distinct().checkpoint()
        for name in ["parsed_contents", *[f"parsed_{kind}" for kind in PARSERS]]:
            rows = self._contents() if name == "parsed_contents" else self._stored(name.removeprefix("parsed_"))
            unused = rows.select("content_key", "batch").distinct().join(used, ["content_key", "batch"], "left_anti")
            touched = unused.select("batch").distinct().checkpoint()
            if not touched.isEmpty():
                left = rows.join(touched, "batch", "left_semi").join(used, ["content_key", "batch"], "left_semi")
                self.store.replace_partitions(name, left.select(*rows.columns).checkpoint(), touched, "batch", rows)

    def _contents(self) -> DataFrame:
        return self.store.spark.read.schema(
            "kind string, content_key string, reject_reason string, records bigint, batch string").parquet(
            self.store.table_path("parsed_contents"))

    def _stored(self, kind: str) -> DataFrame:
        no_files = self.store.spark.createDataFrame([], INPUTS["export_files"])
        fields = [f for f in PARSERS[kind](no_files).schema.fields if f.name not in ("person_id", "file_id")]
        schema = StructType(fields).add("content_key", StringType()).add("batch", StringType())
        return self.store.spark.read.schema(schema).parquet(self.store.table_path(f"parsed_{kind}"))

    def _update(self) -> None:
        """Parse the contents that aren't stored yet, and list the files."""
        store = self.store
        shared_dir(store.spark)
        now = _keyed(self.all_files, "file_id", "person_id").checkpoint()
        if store.complete("parsed_files") and content_fingerprint(now) == content_fingerprint(
                store.read("parsed_files").select(*now.columns)):
            return
        contents = now.groupBy(*CONTENT).agg(F.min("file_id").alias("parsed_file_id"))
        new = contents.where(F.col("kind").isin(*PARSERS)).select(*CONTENT)
        known = store.exists("parsed_contents")
        if known:
            new = new.join(self._contents(), CONTENT, "left_anti")
        new = new.checkpoint()
        if not (known and new.isEmpty()):
            self._parse(new, "b" + path_key(content_fingerprint(new)))
        listed = contents.join(self._contents(), CONTENT, "left").select(
            F.col("kind").alias("_kind"), F.col("content_key").alias("_key"), "parsed_file_id", "reject_reason",
            F.coalesce("records", F.lit(0).cast("bigint")).alias("records"), "batch")
        same = F.col("kind").eqNullSafe(F.col("_kind")) & (F.col("content_key") == F.col("_key"))
        store.write("parsed_files", now.join(listed, same).drop("_kind", "_key"))

    def _parse(self, new: DataFrame, batch: str) -> None:
        """Store the rows of new contents as one batch, and list the contents last."""
        store = self.store
        # One copy of each new text, apart by kind, so that each parser reads only its own.
        staged = fresh_dir(store.spark, "staged")
        (_keyed(self.all_files, "content").join(new, CONTENT, "left_semi").dropDuplicates(CONTENT)
         .write.partitionBy("kind").parquet(staged))
        # Parsers keep the files apart by id, and the digest serves as one.
        texts = dealt_out(store.spark.read.schema("content string, content_key string, kind string").parquet(staged).select(
            F.lit(None).cast("bigint").alias("person_id"), F.col("content_key").alias("file_id"), "kind", "content"), "file_id")

        def stored(kind: str) -> DataFrame:
            rows = PARSERS[kind](texts).drop("person_id").withColumnRenamed("file_id", "content_key")
            store.write(f"parsed_{kind}/batch={batch}", rows)
            return (self._stored(kind).where(F.col("batch") == batch).groupBy("content_key")
                    .agg(F.count(F.lit(1)).alias("records")).withColumn("kind", F.lit(kind)))

        with ThreadPoolExecutor(len(PARSERS)) as pool:  # short jobs fill the gaps that long ones leave
            counts = list(pool.map(stored, PARSERS))
        verdicts = validate_exports(texts).select("kind", F.col("file_id").alias("content_key"), "reject_reason")
        listed = verdicts.join(reduce(DataFrame.unionByName, counts), CONTENT, "left").select(
            *CONTENT, "reject_reason", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
        store.write(f"parsed_contents/batch={batch}", listed)
        remove_created(store.spark, staged)
