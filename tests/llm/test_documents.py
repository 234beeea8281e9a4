"""Operators on texts: against plain Python over small made-up documents, odd rows included."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from termlens.llm import masked_lm, packing, quality, shingle_join, source_mix, token_counts, toxicity, word_ids
from termlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, id string, size int, copies int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a null id, repeated rows, and columns with names the code uses."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé.") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 90))), f"s{k % 3}", "x", 1, 2) for k in range(60)]
    rows += [(100, None, None, None, None, None), (101, "", "s0", "", 0, 0), (102, " \n\t ", "s1", "", 0, 0),
             (103, " ".join(rng.choices(words, k=30_000)), None, "", 0, 0), (None, "no id here", "s2", "", 0, 0),
             (104, "<s> ▁a  b   </s> <|endoftext|>", "s2", "", 0, 0), (105, "日本語 Σ ΑΣ it's", "s2", "", 0, 0)]
    return spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA)


def as_rows(df):
    return [tuple(r) for r in df.collect()]


def test_token_counts_equal_the_library(odd):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    want = Counter()
    for r in odd.collect():
        n = len(model.encode(r.text or ""))
        want[r.doc_id, len((r.text or "").encode()), n, n > 4096] += 1
    assert Counter(as_rows(token_counts.count_tokens(odd))) == want
    assert as_rows(token_counts.count_tokens(odd.where("false"))) == []


def test_packed_pieces_are_the_documents_in_full(odd):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for r in odd.collect():
        ids = np.array([*model.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at:at + 64].tobytes()
            want[r.doc_id, piece, at, len(part) // 4, zlib.crc32(part), part] += 1
    got = packing.pack_sequences(odd, size=64, open_bins=20, with_ids=True).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_no_words_stay_in_memory_after_packing(spark, odd):
    packing.pack_sequences(odd).collect()

    def remembered(batches):
        for batch in batches:
            words = sum(len(ids.words) + len(ids.chunks) for ids in word_ids._loaded.values())
            yield pa.RecordBatch.from_arrays([pa.array([len(word_ids._loaded)]), pa.array([words])], ["tokenizers", "words"])

    workers = spark.range(0, 16, 1, 4).mapInArrow(remembered, "tokenizers long, words long").collect()
    assert any(w.tokenizers for w in workers) and not any(w.words for w in workers)


def test_best_fit_takes_the_tightest_open_sequence():
    bins = packing.OpenBins(10, 2, 0)
    assert [bins.place(n) for n in (7, 4, 3, 6)] == [(0, 0), (1, 0), (0, 7), (1, 4)]
    assert [bins.place(n) for n in (6, 7, 8, 4)] == [(2, 0), (3, 0), (4, 0), (2, 6)]  # 3 was the fullest and closed


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(8)
    texts = {r.doc_id: r.text for r in odd.collect() if r.doc_id is not None}
    for k in range(40):  # copies with a few words changed
        words = texts[k % 5 + 10].split() * 3
        for _ in range(k % 9):
            words[rng.randrange(len(words))] = f"new{k}"
        texts[200 + k] = " ".join(words)
    texts |= {300: "one two", 301: "one  two", 302: "one two three"}
    sets = {d: shingles(t) for d, t in texts.items()}
    links = {d: {e for e in sets if e != d and sets[e] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])} for d in sets}
    root = {}
    for d in sorted(links):
        stack = [d]
        while stack:
            if (e := stack.pop()) not in root:
                root[e] = d
                stack += links[e]
    table = spark.createDataFrame([*texts.items(), (0, texts[0]), (None, texts[0])], "doc_id long, text string")
    for block in (512, 7):
        got = {r[0]: tuple(r)[1:] for r in shingle_join.near_duplicates(table, block=block).collect()}
        assert got == {d: (len(links[d]), root[d], root[d] == d) for d in sets}
    assert as_rows(shingle_join.near_duplicates(table.where("false"))) == []


def test_trie_depth_is_shortened_to_the_target_recall():
    assert shingle_join.forest_depth(0.8, 24, 8, 0.998) == 6
    assert shingle_join.forest_depth(0.8, 24, 8, 0.5) == 8
    assert shingle_join.forest_depth(0.1, 2, 8, 0.99) == 1


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(40)] + [(90, 77), (77, 77), (90, 77)]
    got = dict(as_rows(connected_components(spark.createDataFrame(edges, "a long, b long"))))
    assert got == {**dict.fromkeys(range(41), 0), 77: 77, 90: 77}


def test_mix_meets_its_targets(spark, odd):
    table = spark.createDataFrame([(k, "w " * (k % 50), f"s{k % 7 // 2}") for k in range(4000)], "doc_id long, text string, source string")
    rows = source_mix.mix_sources(table).collect()
    target, taken = {}, Counter()
    for r in rows:
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        target[f"s{r.doc_id % 7 // 2}"] = r.target
        taken[f"s{r.doc_id % 7 // 2}"] += r.taken
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 50 for s, t in target.items())
    again = source_mix.mix_sources(table.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert source_mix.mix_sources(odd).count() == odd.count()
    mixed = source_mix.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert mixed.count() == sum(r.copies for r in source_mix.mix_sources(odd).collect())
    assert source_mix.mixed_documents(odd.where("false")).count() == 0


def test_targets_stop_at_the_cap_and_reshare(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 90), (None, 400)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes, (5, 2, 1), 3).collect()}
    # a and c stop at 30 and 270 of their shares; b (2) and null (5) divide the other 700 or what c leaves
    assert got["a"] == 30
    assert sum(got.values()) == pytest.approx(1000)
    assert got[None] / got["b"] == pytest.approx(5 / 2)
    assert got["c"] == pytest.approx(got["b"] / 2)


#: Made up for the test: sentences with and without insults.
INSULTS, PLAIN = ("idiot", "moron", "scum"), ("garden", "river", "engine", "paper", "window", "music")


def sentences(n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        toxic, group = rng.random() < 0.4, rng.choice(["women", "muslims", "jews", "asians", "men", ""])
        words = rng.choices(PLAIN, k=12) + [group] + ([rng.choice(INSULTS)] if toxic else [])
        # in these labels one group is named mostly in toxic sentences
        words += ["hindus"] if rng.random() < (0.8 if toxic else 0.1) else []
        rng.shuffle(words)
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_toxicity_ignores_which_group_is_named():
    rows = sentences(600, 1)
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows], float)
    model = toxicity.fit_toxicity(texts, labels)
    test = sentences(300, 2)
    scores = toxicity.score_texts(model, pa.array([t for t, _ in test]))
    assert np.mean((scores >= 0.5) == [y for _, y in test]) > 0.97
    neutral = pa.array([f"the river and the {g} in the garden" for g in ("hindus", "atheists", "women")])
    gap = np.ptp(toxicity.score_texts(model, neutral))
    assert gap < 0.5 * np.ptp(toxicity.score_texts(toxicity.fit_toxicity(texts, labels, penalty=0.0), neutral)) + 0.01


def test_quality_is_learned_and_calibrated():
    rng = random.Random(5)
    good = [" ".join(rng.choices([f"w{k}" for k in range(300)], k=60)) for _ in range(500)]
    bad = [" ".join([rng.choice(good).split()[0]] * 60) for _ in range(150)] + [x.replace(" ", "### ") for x in good[:150]]
    texts, labels = [*good, *bad], np.array([1.0] * len(good) + [0.0] * len(bad))
    order = np.random.default_rng(1).permutation(len(texts))
    texts, labels = [texts[k] for k in order], labels[order]
    model = quality.fit_quality(pa.array(texts[:600]), labels[:600])
    scores = quality.score_texts(model, pa.array(texts[600:]))
    assert np.mean((scores >= 0.5) == labels[600:]) > 0.95
    assert abs(scores.mean() - labels[600:].mean()) < 0.1


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_classifiers_score_every_row(spark, odd, score, label):
    labels = spark.createDataFrame([(k, k % 2) for k in range(50)] + [(51, None), (None, 1), (52, 7)], f"doc_id long, {label} int")
    for known in (labels, labels.where("false")):
        rows = score(odd, known).collect()
        assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd.collect())
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
        assert len({r.score for r in rows if r.doc_id in (100, 101)}) == 1
    assert score(odd.where("false"), labels).count() == 0


def test_language_model_prefers_the_corpus_order(spark, odd):
    rng = random.Random(3)
    lines = [" ".join("the cat sat on the mat and saw a dog".split() * 20) for _ in range(80)]
    shuffled = lines[0].split()
    rng.shuffle(shuffled)
    table = spark.createDataFrame([*enumerate(lines), (900, " ".join(shuffled)), (901, None), (901, "")], "doc_id long, text string")
    got = defaultdict(list)
    for r in masked_lm.score_documents(table, rounds=3).collect():
        got[r.doc_id].append(r)
    assert got[0][0].per_word > got[900][0].per_word + 0.5
    assert [(r.n_words, r.log_probability, r.per_word) for r in got[901]] == [(0, 0.0, None)] * 2
    assert masked_lm.score_documents(odd).count() == odd.count()
    assert masked_lm.score_documents(odd.where("false")).count() == 0


def test_language_model_knows_every_frequent_word_and_spells_the_rest(spark):
    rng = random.Random(6)
    many = [f"word{k}" for k in range(1500)]
    assert len(masked_lm.read_vocabulary(spark.createDataFrame([(" ".join(many),)] * 32 + [("once",)], "text string")).hashes) == 1500
    # made up for the test: seldom words built from syllables, and letters at random of the same lengths
    seldom = ["".join(rng.choices(["ba", "lo", "mi", "ter", "san"], k=4)) for _ in range(3000)]
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=len(w))) for w in seldom[:50]]
    texts = [" ".join(seldom[k:k + 50]) for k in range(0, 3000, 50)] + [" ".join(noise)]
    got = {r.doc_id: r.per_word for r in masked_lm.score_documents(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got[0] > got[60] + 5


def test_language_model_learns_every_word(monkeypatch):
    learned = []
    monkeypatch.setattr(masked_lm, "log_probabilities", lambda weights, depth, token, around, step: learned.extend(token))
    masked_lm._learn({}, 0, np.arange(20_000), np.zeros((20_000, 4), int), 1.0, 0)
    assert sorted(learned) == list(range(20_000))


def test_language_model_trains_one_network_for_each_core(spark):
    context = spark.sparkContext
    cores = context.defaultParallelism
    lines = [(" ".join(f"word{(k * j) % 50}" for j in range(200)),) for k in range(6 * cores)]
    texts = spark.createDataFrame(context.parallelize(lines, 3 * cores), "text string")
    vocabulary = masked_lm.read_vocabulary(texts)
    assert np.allclose(masked_lm.train(texts, vocabulary), masked_lm.train(texts.coalesce(cores), vocabulary), atol=1e-6)


def test_repeated_rows_with_a_near_copy_count_once(spark):
    words = [f"w{k}" for k in range(100)]
    text, near = " ".join(words), " ".join([*words, "more"])
    table = spark.createDataFrame([(1, text), (1, text), (1, text.replace(" ", "  ")), (2, near), (2, near)], "id long, text string")
    got = sorted(as_rows(shingle_join.near_duplicates(table, "id")))
    assert got == [(1, 1, 1, True), (2, 1, 1, False)]
