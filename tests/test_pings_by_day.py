"""The layout by day follows the location table, and untouched days keep their files."""

import datetime as dt
import glob
import os
import tempfile

from termlens.plans import loads
from termlens.schemas import LOCATION, LOCATION_BY_DAY
from termlens.sinks import TableStore


def _pings(spark, rows):
    """Pings of (person, day of the month or None) at noon; all else is missing."""
    names = [f.name for f in LOCATION.fields]
    full = [{"person_id": p, "datetime": d and dt.datetime(2024, 3, d, 12)} for p, d in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], LOCATION)


def _files(store):
    found = {}
    for path in glob.glob(f"{store.table_path('location_by_day')}/day=*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(path)), set()).add(os.path.basename(path))
    return found


def test_only_changed_days_are_written_again(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="days-", dir="/tmp"))

    def load(rows):
        store.write("location", _pings(spark, rows))
        loads._refresh_days(store)
        if store.complete("location_by_day"):
            stored = store.read("location_by_day", LOCATION_BY_DAY).collect()
            assert sorted(((r.person_id, r.day and r.day.day) for r in stored), key=str) == sorted(rows, key=str)

    rows = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 3), (2, None)]
    load(rows)
    assert not store.complete("location_by_day")  # nobody asked for the layout yet
    loads.write_pings_by_day_to(store, store.read("location", LOCATION))
    first = _files(store)
    load(rows)
    assert _files(store) == first
    load([*rows, (3, 3), (3, 4)])
    second = _files(store)
    assert {d for d in second if second[d] != first.get(d)} == {"day=2024-03-03", "day=2024-03-04"}
    load([r for r in rows if r != (1, 1)])
    assert "day=2024-03-01" not in _files(store)
