"""Changing stored tables: removing people, and reloading the media table with new runtimes."""

from fixtures_io import copy_without
from pyspark.sql import functions as F

from termlens.plans import loads, media
from termlens.sinks import TableStore
from termlens.sources.tables import Inputs


def rows(df):
    return sorted(df.collect(), key=str)


def test_erased_people_leave_what_a_load_without_them_gives(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store, rebuilt = (TableStore(spark, f"{tmp_path}/{name}") for name in ("store", "rebuilt"))
    loads.run_loads(spark, root, store=store)
    files = Inputs(spark, root)["export_files"]
    person = files.agg(F.min("person_id")).first()[0]
    before = {n: store.read(n).where(F.col("person_id") == person).count() for names in loads.UPSERT_TABLES.values() for n in names}
    report = {r.table_name: (r.removed, r.kept) for r in loads.erase_people(spark, root, store=store, person_ids=[person, -1]).collect()}
    copy_without(spark, root, f"{tmp_path}/others", [person])
    loads.run_loads(spark, f"{tmp_path}/others", store=rebuilt)
    for name, removed in before.items():
        assert rows(store.read(name)) == rows(rebuilt.read(name)), name
        assert report[name] == (removed, rebuilt.read(name).count())
    for name in (*before, "rejected_files", "rejected_events", "parsed_files"):
        raw = spark.read.option("recursiveFileLookup", True).parquet(store.table_path(name))
        assert raw.where(F.col("person_id") == person).isEmpty(), name
    again = loads.erase_people(spark, root, store=store, person_ids=[person]).collect()
    assert {r.table_name: (r.removed, r.kept) for r in again} == {n: (0, kept) for n, (_, kept) in report.items()}
    assert spark.table("media_consumption").where(F.col("person_id") == person).isEmpty()
    assert not spark.table("daily_places").isEmpty()


def test_views_answer_with_refreshed_runtimes(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", TableStore(spark, f"{tmp_path}/store")
    result = loads.apply_refreshed_runtimes(spark, root, store=store)
    stored = store.read("media")
    known = loads.maintain_runtime_catalogs(spark, root)
    assert stored.where("person_id is null").isEmpty() and not known.where("catalog = 'movie' and runtime > 0").isEmpty()
    assert rows(result) == rows(media.media_consumption(stored, store.read("important_dates")))
    assert all(not spark.table(view).isEmpty() for views in loads.VIEWS.values() for view in views)
