"""Chat examples and turn repair: exact round trips, and plain Python over small made-up conversations."""

import hashlib
import random
from functools import lru_cache

import pytest

from termlens.llm import chat_examples, turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, said int, turns int"
#: Made-up texts with the marks of the template, backslashes, line breaks and other alphabets in them.
TEXTS = ["", " ", "Hello.", r"\### Assistant: </turn> ok", r"\\<turn>\<text></turn\>", "<", "turn>", "日本 é\n\n", "<</turn>>\\", "$1 \\$"]


@pytest.fixture(scope="module")
def conversations():
    """Null ids, numbers, roles and texts, repeated rows, other roles, and a conversation of 300 turns."""
    rng = random.Random(3)
    rows = [(c, k, rng.choice(["user", "assistant", "assistant", "system", "a<text>b"]), rng.choice(TEXTS), "x", 1, None)
            for c in range(40) for k in range(rng.randrange(1, 9))]
    rows += [(50, k, ["user", "assistant"][k % 2], f"Turn {k}.", "", 0, 0) for k in range(300)]
    rows += [(None, 1, "user", "Hi.", "", 0, 0), (None, None, "assistant", None, "", 0, 0), (51, 0, None, None, "", 0, 0),
             (52, 3, "user", "Once.", "", 0, 0), (52, 3, "user", "Once.", "", 0, 0), (52, None, "assistant", "Late", "", 0, 0)]
    return rows


def grouped(rows):
    out = {}
    for c, turn, role, text, *_ in rows:
        out.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(role, text) for *_, role, text in sorted(turns)] for c, turns in out.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_hold_each_reply_once_and_all_before_it(spark, conversations):
    examples = chat_examples.chat_examples(spark.createDataFrame(conversations, SCHEMA))
    digests = {r.conv_id: tuple(r)[1:] for r in chat_examples.example_digests(examples).collect()}
    want = {}
    for c, turns in grouped(conversations).items():
        replies = "".join(text for role, text in turns if role == "assistant")
        want[c] = (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(replies), sha(replies))
    assert {c: x[:4] for c, x in digests.items()} == want
    rows = examples.where("conv_id = 50").orderBy("example").collect()
    assert len(rows) == 150 and not any(r.is_whole for r in rows[:-1]) and rows[-1].is_whole
    for k, r in enumerate(rows):
        assert r.text.startswith(rows[k - 1].text if k else "<turn>user<text>Turn 0.</turn>")
        assert r.text[r.reply_start - 1:r.reply_start - 1 + r.reply_length] == f"Turn {2 * k + 1}."
    assert sum(len(r.text) for r in rows) == digests[50][4]
    assert chat_examples.chat_examples(spark.createDataFrame([], SCHEMA)).collect() == []


def test_examples_stay_native_and_shuffle_once(spark, conversations):
    plan = chat_examples.example_digests(chat_examples.chat_examples(spark.createDataFrame(conversations, SCHEMA)))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text.replace("ArrowEvalPython", "Python")
    assert text.count("Exchange hashpartitioning") == 1


def slow_edits(initials, bad):
    """Every repair to strings of up to two turns more, by plain recursion."""
    best = None
    for length in range(len(initials) + 3):
        if length == 1:
            continue
        target = "s" * (length % 2) + "ua" * (length // 2)

        @lru_cache(None)
        def rest(i, j, target=target):
            if i == len(initials) and j == len(target):
                return 0, ""
            found = []
            if i < len(initials):
                cost, edits = rest(i + 1, j)
                found.append((cost + 4, "D" + edits))
            if j < len(target) and target[j] != "s":
                cost, edits = rest(i, j + 1)
                found.append((cost + 3, "I" + edits))
            if i < len(initials) and j < len(target) and bad[i] != "x" and (target[j] != "s" or initials[i] == "s"):
                cost, edits = rest(i + 1, j + 1)
                same = initials[i] == target[j]
                found.append((cost + 3 * (bad[i] == "t") + (0 if same else 3), ("K" if same else "R") + edits))
            return min(found, default=(10 ** 6, ""))

        best = min(best or rest(0, 0), rest(0, 0))
    return best


def test_edits_equal_a_search_of_all_repairs():
    rng = random.Random(1)
    for _ in range(1500):
        n = rng.randrange(9)
        initials, bad = ("".join(rng.choices(x, k=n)) for x in ("uuaas ", "    xt"))
        assert turn_repair.cheapest_edits(initials, bad) == slow_edits(initials, bad), (initials, bad)


def test_turns_are_repaired(spark, conversations):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Hello"),
            (2, None, None, None), (3, 1, "assistant", " \t"), (3, None, "user", None)]
    got = {r.conv_id: r for r in turn_repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 7, "KKDK")
    assert [tuple(x) for x in got[1].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")]
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert tuple(got[3])[1:8] == (0, 2, 0, 0, 0, 8, "DD")
    frame = spark.createDataFrame(conversations, SCHEMA)
    result = turn_repair.repair_digests(turn_repair.repair_turns(frame)).collect()
    assert {r.conv_id for r in result} == set(grouped(conversations)) and len(result) == len(set(grouped(conversations)))
    whole = next(r for r in result if r.conv_id == 50)
    assert whole.audit == "K" * 300 and whole.repaired_sha256 == sha("\n".join(f"{r}:{t}" for r, t in grouped(conversations)[50]))
    assert turn_repair.repair_turns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversations_stay_cheap():
    rng = random.Random(2)
    initials = "".join(rng.choice("ua") if rng.random() < 0.2 else "ua"[k % 2] for k in range(3000))
    cost, audit = turn_repair.cheapest_edits(initials, "".join(rng.choices(" xt", [18, 1, 1], k=3000)))
    assert len(audit.replace("I", "")) == 3000 and 0 < cost < 3000
