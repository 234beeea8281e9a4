"""Incremental update of stored tables ends equal to a full rebuild."""

import tempfile

from fixtures_io import copy_without
from pyspark.sql import functions as F

from termlens.plans import loads
from termlens.sinks import TableStore


def _rows(store, name):
    return sorted(store.read(name).collect(), key=str)


def test_upsert_equals_full_rebuild(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    people = [r.person_id for r in spark.read.parquet(f"{src}/transcript_rows.parquet")
              .select("person_id").distinct().orderBy("person_id").collect()]
    late = people[:1]
    partial = tempfile.mkdtemp(prefix="upsert-in-", dir="/tmp")
    copy_without(spark, src, partial, late)
    inc = TableStore(spark, tempfile.mkdtemp(prefix="upsert-inc-", dir="/tmp"))
    full = TableStore(spark, tempfile.mkdtemp(prefix="upsert-full-", dir="/tmp"))
    loads.run_loads(spark, partial, store=inc)
    report = loads.upsert_person_exports(spark, src, since="2100-01-01 00:00:00", store=inc)
    loads.run_loads(spark, src, store=full)
    got = {(r.table_name, r.person_id): r.row_count for r in report.collect()}
    assert {p for _, p in got} == set(late)
    for job_tables in loads.UPSERT_TABLES.values():
        for name in job_tables:
            assert _rows(inc, name) == _rows(full, name), name
            for p in late:
                assert got[(name, p)] == full.read(name).where(F.col("person_id") == p).count()
    again = loads.upsert_person_exports(spark, src, since="2100-01-01 00:00:00", store=inc)
    assert again.count() == 0
