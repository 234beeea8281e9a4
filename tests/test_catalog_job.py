"""The catalogue job resumes after a stop without touching an unfinished write."""

import os
import tempfile

import pytest

from termlens.plans import loads
from termlens.plans.catalogs import latest_responses
from termlens.sinks import TableStore


def test_resume_skips_unfinished_folder(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="catalogs-", dir="/tmp")
    # A stopped run left a partial series catalogue: a data file but no commit marker.
    os.makedirs(f"{out}/series_runtimes")
    with open(f"{out}/series_runtimes/part-00000.csv", "w") as f:
        f.write("series,runtime\npartial,1\n")
    first = sorted(loads.maintain_runtime_catalogs(spark, root, out=out).collect())
    assert os.path.exists(f"{out}/series_runtimes/part-00000.csv")
    assert os.path.exists(f"{out}/series_runtimes.1/_SUCCESS")
    assert ("series", "partial", 1) not in [tuple(r) for r in first]
    again = sorted(loads.maintain_runtime_catalogs(spark, root, out=out).collect())
    assert first == again
    assert {r.catalog for r in first} == {"series", "movie"}


def test_restart_looks_up_only_unfinished_titles(spark, monkeypatch):
    movies = spark.createDataFrame([(f"film {k}", k % 2 * 90) for k in range(40)] + [(None, 0)], "title string, runtime int")
    lookups = spark.createDataFrame([(f"film {k}", f'{{"Runtime": "{k} min"}}', None) for k in range(40)],
                                    "title string, body string, fetched_at timestamp")
    store = TableStore(spark, tempfile.mkdtemp(prefix="found-", dir="/tmp"))
    looked_up = []

    def stops_after_two(found):
        if len(looked_up) == 2:
            raise KeyboardInterrupt
        looked_up.append({r.title for r in found.select("title").collect()})
        return latest_responses(found)

    monkeypatch.setattr(loads, "latest_responses", stops_after_two)
    with pytest.raises(KeyboardInterrupt):
        loads.look_up_in_steps(store, movies, lookups, 4)
    done = set().union(*looked_up)
    looked_up.clear()
    monkeypatch.setattr(loads, "latest_responses", lambda found: looked_up.append(
        {r.title for r in found.select("title").collect()}) or latest_responses(found))
    found = {r.title: r.found for r in loads.look_up_in_steps(store, movies, lookups, 4).collect()}
    assert found == {f"film {k}": k for k in range(0, 40, 2)}
    assert done and len(looked_up) == 2 and set().union(*looked_up) == set(found) - done


def test_default_call_continues_from_finished_catalogues(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, again = loads.maintain_runtime_catalogs(spark, root), loads.maintain_runtime_catalogs(spark, root)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
