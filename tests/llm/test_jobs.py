"""The corpus jobs over a folder of small made-up tables."""

import random
import tempfile
import zlib

import pytest

from termlens.llm import jobs


@pytest.mark.parametrize("job, label, divisor, rest", [("toxicity_scores", "toxic", 5, 0), ("quality_scores", "quality", 3, 1)])
def test_held_out_labels_never_reach_a_score(spark, job, label, divisor, rest):
    rng = random.Random(2)
    kinds = [[f"{kind}{k}" for k in range(30)] for kind in "ab"]
    docs = [(k, " ".join(rng.choices(kinds[k % 2], k=20))) for k in range(400)]

    def held_out(k):
        return zlib.crc32(str(k).encode()) % divisor == rest

    results = []
    for wrong in (False, True):  # the labels of held-out documents are right in one folder and wrong in the other
        root = tempfile.mkdtemp(prefix="labels-", dir="/tmp")
        spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
        labels = [(k, k % 2 ^ (wrong and held_out(k))) for k, _ in docs]
        spark.createDataFrame(labels, f"doc_id long, {label} int").coalesce(1).write.parquet(f"{root}/labels.parquet")
        results.append(sorted(map(tuple, getattr(jobs, job)(spark, root).select("doc_id", "held_out", "score", "predicted").collect())))
    assert results[0] == results[1]
    assert all(out == held_out(k) for k, out, _, _ in results[0])
    tested = [(k, predicted) for k, out, _, predicted in results[0] if out]
    assert sum(predicted == k % 2 for k, predicted in tested) > 0.95 * len(tested)
