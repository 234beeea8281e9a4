"""Exports parsed once into stored tables."""

import pytest
from pyspark.sql import functions as F

from termlens.plans import loads
from termlens.plans.model import ActivityModel
from termlens.sinks import TableStore
from termlens.sources import parsed
from termlens.sources.parsed import ParsedExports
from termlens.sources.tables import Inputs

ROWS = ["calendar_events", "mail_headers", "ledger_lines", "card_rows", "viewing_pages", "watch_history", "verdicts"]


def rows(df):
    return sorted(df.collect(), key=str)


def model(spark, files, store=None):
    return ActivityModel(spark, "", inputs=Inputs(spark, "").replacing(export_files=files),
                         parsed=store and ParsedExports(store, files))


def same_rows(spark, files, store):
    direct, stored = model(spark, files), model(spark, files, store)
    for name in ROWS:
        columns = getattr(direct, name).columns
        assert rows(getattr(stored, name).select(columns)) == rows(getattr(direct, name)), name


@pytest.fixture
def exports(spark, data_dir):
    """The sample's exports, an upload of all of them by someone else, and files of no known kind."""
    files = Inputs(spark, f"{data_dir}/sf0.001")["export_files"]
    again = files.withColumn("file_id", F.col("file_id") + 100_000).withColumn("person_id", F.lit(-5).cast("bigint"))
    odd = files.limit(3).withColumn("file_id", -F.col("file_id") - 1).withColumn("kind", F.lit("notes"))
    return files, again, odd.unionByName(odd.withColumn("file_id", F.col("file_id") - 100_000)
                                         .withColumn("kind", F.lit(None).cast("string")).withColumn("content", F.lit(None).cast("string")))


def test_stored_rows_equal_parsed_files(spark, exports, tmp_path, monkeypatch):
    files, again, odd = exports
    store = TableStore(spark, f"{tmp_path}/store")
    some = files.where("file_id % 2 = 0")
    same_rows(spark, some, store)
    same_rows(spark, files.unionByName(odd), store)  # only the other half is new
    assert store.read("parsed_contents").select("batch").distinct().count() == 2

    def unexpected(*args):
        raise AssertionError("parsed again")

    monkeypatch.setattr(ParsedExports, "_parse", unexpected)
    everything = files.unionByName(again).unionByName(odd)
    same_rows(spark, everything, store)
    listed = {r.file_id: r for r in ParsedExports(store, everything).files.collect()}
    assert len(listed) == everything.count()
    for r in again.collect():
        assert listed[r.file_id].parsed_file_id <= r.file_id - 100_000
        assert listed[r.file_id].records == listed[r.file_id - 100_000].records
    assert all(r.records == 0 for r in listed.values() if r.kind not in parsed.PARSERS or r.reject_reason)
    same_rows(spark, some, store)  # files that are gone give no rows


def test_a_stopped_run_leaves_nothing_to_read(spark, exports, tmp_path, monkeypatch):
    files, store = exports[0], TableStore(spark, f"{tmp_path}/store")
    half = files.where("file_id % 2 = 0")
    write = TableStore.write

    def stopping(self, name, *args, **options):
        if name.startswith("parsed_contents"):
            raise KeyboardInterrupt
        write(self, name, *args, **options)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        ParsedExports(store, half).files
    monkeypatch.setattr(TableStore, "write", write)
    same_rows(spark, files, store)


def test_unused_contents_are_removed(spark, exports, tmp_path):
    files, again, _ = exports
    store = TableStore(spark, f"{tmp_path}/store")
    gone = files.agg(F.min("file_id")).first()[0]
    rest = files.where(F.col("file_id") != gone)
    for some in (files, rest):
        held = ParsedExports(store, some)
        key = key if some is rest else held.files.where(F.col("file_id") == gone).first().content_key
        held.files.count()
    held.forget_unused()
    for name in ["parsed_contents", *(f"parsed_{kind}" for kind in parsed.PARSERS)]:
        raw = spark.read.option("recursiveFileLookup", True).parquet(store.table_path(name))
        assert raw.where(F.col("content_key") == key).isEmpty(), name
    same_rows(spark, rest, store)


def test_loads_and_listing_share_the_store(spark, data_dir, tmp_path, monkeypatch):
    root, store = f"{data_dir}/sf0.001", TableStore(spark, f"{tmp_path}/store")
    first = rows(loads.store_parsed_exports(spark, root, store=store))
    monkeypatch.setattr(ParsedExports, "_parse", None)
    loads.load_finances(spark, root, store=store)
    assert rows(store.read("finances")) == rows(ActivityModel(spark, root).finances)
    assert rows(loads.store_parsed_exports(spark, root, store=store)) == first
    assert store.complete("rejected_files")
