"""Vector search and joins against brute force, and URL rules against a plain reading of them."""

import math

import numpy as np

from termlens.llm import near_vectors, pivot_search, url_rules

ODD = [(900, None), (901, []), (902, [None] * 16), (903, [math.nan] * 16), (904, [math.inf] + [0.0] * 15), (905, [0.0] * 16),
       (None, [1.0] * 16), (906, [1.0, 2.0])]


def vectors(seed=0):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(300, 16))
    near = base[:60].repeat(4, 0) + rng.normal(size=(240, 16)) * rng.uniform(0, 0.5, (240, 1))
    same = np.repeat(base[:1], 30, 0)
    return np.concatenate([base, near, same]).astype(np.float32).astype(float)


def test_near_vectors_equal_brute_force(spark):
    x = vectors()
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + [(0, x[0].tolist())] + ODD, "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    root = np.arange(len(x))
    while True:
        new = np.array([min(root[k], *root[close[k]], root[k]) for k in range(len(x))])
        if (new == root).all():
            break
        root = new
    want = {k: (int(close[k].sum()), int(root[k]), bool(root[k] == k)) for k in range(len(x))}
    want |= {k: (0, k, True) for k, _ in ODD if k}
    for options in ({"block": 2048}, {"block": 20}, {"list_rows": 16, "coarse": 8}):
        got = {r[0]: tuple(r)[1:] for r in near_vectors.near_vectors(table, **{"list_rows": 64, **options}).collect()}
        assert got.keys() == want.keys()
        assert sum(got[k] != want[k] for k in want) <= len(want) // 100
        assert sum(n for n, _, _ in got.values()) >= 0.99 * close.sum()
    assert near_vectors.near_vectors(table.where("false")).count() == 0
    assert near_vectors.near_vectors(table.where("vec_id = 900")).collect()[0].component_id == 900


def test_near_vectors_of_every_length_are_compared(spark):
    rows = [(k, [float(k), 1.0, 2.0]) for k in range(0, 900, 100)] + [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [0.0, 1.0]), (4, [5.0]), (5, [7.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[k] for k in range(6)] == [(0, 0), (1, 1), (1, 1), (0, 3), (1, 4), (1, 4)]
    assert got[800] == (7, 100)


def test_top_scores_equal_brute_force(spark):
    x = vectors(1)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + ODD, "vec_id long, embedding array<float>")
    whole = np.floor(64 * x).astype(np.int64)
    whole = np.vstack([whole, np.zeros((1, 16), np.int64)])  # the zero vector, 905, takes part
    ids = np.array([*range(len(x)), 905])
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((ids, -scores)) if k != q][:20]
        want += [(int(ids[q]), rank + 1, int(ids[k]), int(scores[k])) for rank, k in enumerate(order)]
    for blocks in ({}, {"query_block": 10, "row_block": 50}):
        got = pivot_search.top_scores(table, "id % 20 = 0", **blocks).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert pivot_search.top_scores(table.where("false"), "id % 20 = 0").count() == 0


def test_top_scores_of_large_components_and_few_rows(spark):
    rows = [(0, [1e12, 3.0]), (1, [1e12, 1.0]), (2, [-1e12, 0.0])]
    got = pivot_search.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id = 0")
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, (1 << 63) - 1), (0, 2, 2, -(1 << 63))]


RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_url_rules(spark):
    cases = {
        "http://a.example.org/es/9": ("a.example.org", "/es/9", "example.org/es/", "block"),
        "http://example.org/en/17?x": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "HTTPS://WWW.Shop.COM/de/": ("www.shop.com", "/de/", "com/de/", "block"),
        "http://shop.com/DE/": ("shop.com", "/DE/", None, "allow"),
        "http://notorg/": ("notorg", "/", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.org?next=http://b.com/de/": ("x.org", "", None, "allow"),
        "x.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://É.org/é": ("É.org", "/é", "org/", "allow"),
        "http://" + "a." * 5000 + "org/" + "b" * 9000: ("a." * 5000 + "org", "/" + "b" * 9000, "org/", "allow"),
    }
    rows = [(k, url, "x") for k, url in enumerate(cases)]
    table = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string")
    got = url_rules.judge_urls(table, RULES).collect()
    assert sorted(map(tuple, got)) == sorted((k, *cases[url]) for k, url, _ in [*rows, rows[0]])
    assert {r.verdict for r in url_rules.judge_urls(table, []).collect()} == {"allow"}
    assert url_rules.judge_urls(table.where("false"), RULES).count() == 0


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda x: len(x))
    url_rules.DigestArray.write([("block", "ab/"), ("allow", "cd/"), ("block", "cd/")], str(tmp_path / "rules"))
    index = url_rules.DigestArray(str(tmp_path / "rules"))
    found = index.find([b"ab/", b"cd/", b"ef/", b"long/"])
    assert (found >= 0).tolist() == [True, True, False, False]
    assert [index.rule(k) for k in found[:2]] == [b"ab/", b"cd/"] and index.blocks.tolist() == [1, 1]
