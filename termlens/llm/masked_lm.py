"""Language-model scores by masked pseudo-likelihood.

A small network predicts each word of a text from the two words before it and
the two after it. The sum of the log-probabilities of all words, each given its
neighbours on both sides, scores the document. The network is trained on the
whole corpus: every task runs through its own documents, and the averages of
the tasks' weights start the next round.

Every word that the corpus has at least ``FREQUENT`` times has weights of its
own, so the network grows with the corpus. Seldom words are one outcome of the
network, and a model of the corpus's spelling tells them apart letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.words import Slice, Words, text_slices, words_of

#: Words with fewer occurrences are spelled.
FREQUENT = 32
#: Words are predicted in steps: their group, their place in it, and at most places a path down a binary tree of words.
GROUPS, PER_GROUP = 32, 32
SPELLED = GROUPS * PER_GROUP - 1  # the place of all seldom words
SINGLE = 512  # the most frequent words have a place each
REACH, SIZE, HIDDEN = 2, 12, 24
PLACES = [k for k in range(-REACH, REACH + 1) if k]
BATCH = 8192
#: Weights that are averaged together, and counts that a task gathers before it passes them on.
CHUNK, PENDING = 8192, 1 << 20

Weights = dict[str, np.ndarray]


class Vocabulary(NamedTuple):
    """Hashes of the frequent words in order, the rank of each, and log-probabilities of letters after two others."""

    hashes: np.ndarray
    ranks: np.ndarray
    letters: np.ndarray
    chances: np.ndarray

    @property
    def depth(self) -> int:
        """Steps down the trees, which share the words after the first ``SINGLE``."""
        each = -(-max(0, len(self.hashes) - SINGLE) // (SPELLED - SINGLE))
        return max(0, each - 1).bit_length()


def shapes(vocabulary: Vocabulary) -> dict[str, tuple[int, ...]]:
    words = len(vocabulary.hashes)
    return {"embed": (words + 2, SIZE), "inner": (len(PLACES) * SIZE, HIDDEN), "inner_bias": (HIDDEN,),
            "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,), "word": (GROUPS, HIDDEN, PER_GROUP),
            "word_bias": (GROUPS, PER_GROUP), "tree_bias": (max(0, words - SINGLE) + (1 << vocabulary.depth), HIDDEN + 1)}


def unpacked(values: np.ndarray, vocabulary: Vocabulary) -> Weights:
    """The network's arrays as parts of one vector."""
    out, at = {}, 0
    for name, shape in shapes(vocabulary).items():
        size = int(np.prod(shape))
        out[name] = values[at:at + size].reshape(shape)
        at += size
    return out


def first_weights(vocabulary: Vocabulary) -> np.ndarray:
    rng = np.random.default_rng(17)
    return np.concatenate([np.zeros(int(np.prod(s)), np.float32) if "bias" in n else
                           0.15 * rng.standard_normal(int(np.prod(s)), np.float32) for n, s in shapes(vocabulary).items()])


def _spelled(part: Slice, words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of the chosen words and the space after them: which word, and the letter with the two before it."""
    starts, count = words.starts[which], words.ends[which] - words.starts[which] + 1
    word = np.repeat(np.arange(len(which)), count)
    place = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    data, at = np.concatenate([[32, 32], part.data, [32]]), starts[word] + place
    letter = np.where(place == count[word] - 1, 32, data[at + 2])
    return word, np.where(place > 1, data[at], 32) << 16 | np.where(place > 0, data[at + 1], 32) << 8 | letter


def _tokens(part: Slice, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, Words]:
    """Each word's rank, which is the number of frequent words for all others, and the ranks around it."""
    words, known = words_of(part), len(vocabulary.hashes)
    token = np.full(len(words.hashes), known)
    if known:
        at = np.minimum(np.searchsorted(vocabulary.hashes, words.hashes), known - 1)
        token = np.where(vocabulary.hashes[at] == words.hashes, vocabulary.ranks[at], known)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    around = np.full((len(token), len(PLACES)), known + 1)
    for column, k in enumerate(PLACES):
        at = np.arange(max(0, -k), len(token) - max(0, k))
        same = text[at + k] == text[at]
        around[at[same], column] = token[at[same] + k]
    return token, around, words


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Over the rows, in place; whole rows at a time are fast to add and compare."""
    x -= x.max(0)
    x -= np.log(np.exp(x).sum(0))
    return x


def _compact(numbers: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers, and the place of each number among them, in time that doesn't follow ``most``."""
    place, at = np.empty(most, np.int64), np.arange(len(numbers))
    place[numbers] = at
    different = numbers[place[numbers] == at]
    place[different] = at[:len(different)]
    return different, place[numbers]


def _down_the_trees(nodes: np.ndarray, leaf: np.ndarray, depth: int, hidden: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each path to a leaf, leaves in order, and the slope of ``hidden``; a positive step also trains."""
    result, back = np.zeros(len(leaf), np.float32), np.zeros_like(hidden)
    first = leaf >> depth << depth
    for level in range(depth):
        node = first + (1 << level) + ((leaf - first) >> (depth - level))
        right = (leaf >> (depth - level - 1) & 1).astype(np.float32)
        own = nodes.take(node, 0)
        logit = np.einsum("ij,ij->i", own, hidden)
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        result += np.log(np.where(right > 0, chance, 1 - chance) + np.float32(1e-12))
        if step:
            error = (chance - right)[:, None]
            back += error * own
            runs = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            rate = (step / np.maximum(np.diff(runs, append=len(node)), 16)).astype(np.float32)
            nodes[node[runs]] = own.take(runs, 0) - rate[:, None] * np.add.reduceat(error * hidden, runs)
    return result, back


def log_probabilities(weights: Weights, depth: int, token: np.ndarray, around: np.ndarray, step: float = 0.0) -> np.ndarray:
    """Log-probability of each word given the words around it; a positive ``step`` also trains."""
    order = np.argsort(token)  # words of a group, and of a tree, lie together
    token, around = token[order], around.take(order, 0)
    known = len(weights["embed"]) - 2
    place = np.where(token < SINGLE, token, SINGLE + ((token - SINGLE) >> depth))
    place[token == known] = SPELLED
    group, word = place // PER_GROUP, place % PER_GROUP
    columns = np.arange(len(token))
    inputs = weights["embed"].take(around.ravel(), 0).reshape(len(token), -1)
    hidden = np.tanh(weights["inner"].T @ inputs.T + weights["inner_bias"][:, None])
    by_group = _log_softmax(weights["group"].T @ hidden + weights["group_bias"][:, None])
    result = by_group[group, columns]
    cuts = np.searchsorted(group, np.arange(GROUPS + 1))
    back = np.zeros_like(hidden)
    rate = np.float32(step / max(1, len(token)))
    for g in range(GROUPS):
        own = slice(cuts[g], cuts[g + 1])
        if own.start < own.stop:
            h, at = hidden[:, own], (word[own], np.arange(own.stop - own.start))
            by_word = _log_softmax(weights["word"][g].T @ h + weights["word_bias"][g][:, None])
            result[own] += by_word[at]
            if step:
                slope = np.exp(by_word)
                slope[at] -= 1
                back[:, own] = weights["word"][g] @ slope
                weights["word"][g] -= 8 * rate * (h @ slope.T)
                weights["word_bias"][g] -= 8 * rate * slope.sum(1)
    treed = slice(*np.searchsorted(token, [SINGLE, known])) if known > SINGLE else slice(0, 0)
    if depth and treed.start < treed.stop:
        rows = np.ones((treed.stop - treed.start, HIDDEN + 1), np.float32)
        rows[:, :HIDDEN] = hidden[:, treed].T
        path, slope = _down_the_trees(weights["tree_bias"], token[treed] - SINGLE, depth, rows, step)
        result[treed] += path
        back[:, treed] += slope[:, :HIDDEN].T
    if step:
        slope = np.exp(by_group)
        slope[group, columns] -= 1
        back += weights["group"] @ slope
        weights["group"] -= rate * (hidden @ slope.T)
        weights["group_bias"] -= rate * slope.sum(1)
        back *= 1 - hidden ** 2
        down = (weights["inner"] @ back).reshape(len(PLACES), SIZE, -1)
        weights["inner"] -= rate * (inputs.T @ back.T)
        weights["inner_bias"] -= rate * back.sum(1)
        different, flat = _compact(around.T.ravel(), known + 2)
        count = np.maximum(np.bincount(flat), 16)
        weights["embed"][different] -= step * np.stack(
            [np.bincount(flat, down[:, k].ravel()) / count for k in range(SIZE)], 1).astype(np.float32)
    out = np.empty(len(token), np.float64)
    out[order] = result
    return out


def _spelling(keys: np.ndarray, n: np.ndarray, trust: float = 8.0) -> np.ndarray:
    """Log-probability of each letter after the two before it, leaning on shorter contexts where these are seldom."""
    last, pair = keys & 255, keys & 0xFFFF
    one = (np.bincount(last, n, 256) + 1) / (n.sum() + 256)
    before = np.bincount(pair >> 8, n, 256)[pair >> 8]
    two = (np.bincount(pair, n, 1 << 16)[pair] + trust * one[last]) / (before + trust)
    return np.log((n + trust * two) / (np.bincount(keys >> 8, n, 1 << 16)[keys >> 8] + trust)).astype(np.float32)


def read_vocabulary(texts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """All words that ``texts`` has at least ``frequent`` times, and how its words are spelled."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(is_word: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys), pa.array(n)], ["is_word", "key", "n"])

        def total(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(keys)
            keys = keys[order]
            runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return keys[runs], np.add.reduceat(n[order], runs)

        letters, found, waiting = np.zeros(1 << 24, np.int64), [], 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = words_of(part)
                if not len(words.hashes):
                    continue
                keys, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                np.add.at(letters, _spelled(part, words, at)[1], 1)  # a word counts once a slice, or frequent ones would hide the rest
                found.append((keys.view(np.int64), n))
                waiting += len(keys)
                if waiting > 2 * PENDING:
                    found = [total(found)]
                    waiting = len(found[0][0])
                    if waiting > PENDING:
                        yield rows(True, *found[0])
                        found, waiting = [], 0
        if found:
            yield rows(True, *total(found))
        used = np.flatnonzero(letters)
        yield rows(False, used, letters[used])

    table = (texts.mapInArrow(counted, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))
             .where(~F.col("is_word") | (F.col("n") >= frequent)).toArrow())  # letters are of fixed size
    is_word, keys, n = (table.column(k).to_numpy() for k in range(3))
    is_word = is_word.astype(bool)
    hashes, count = keys[is_word].view(np.uint64), n[is_word]
    hashes = hashes[np.lexsort((hashes, -count))]
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order, keys[~is_word], _spelling(keys[~is_word], n[~is_word]))


def _learn(weights: Weights, depth: int, token: np.ndarray, around: np.ndarray, step: float, seed: int) -> None:
    """Train on every word once, in random order."""
    order = np.random.default_rng(seed).permutation(len(token))
    for at in range(0, len(order), BATCH):
        some = order[at:at + BATCH]
        log_probabilities(weights, depth, token[some], around[some], step)


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 1, step: float = 1.0) -> np.ndarray:
    """The network's weights after ``rounds`` passes of every task over its texts.

    A pass learns to predict every word of every text from the words around it.
    A weight moves by the mean of the tasks that had a use for it. Each task passes
    on a whole network, so there is one task for each core, however many texts there are.
    """
    context = texts.sparkSession.sparkContext
    texts = texts.coalesce(context.defaultParallelism)
    values = first_weights(vocabulary)
    for _ in range(rounds):
        start = context.broadcast((values, vocabulary))

        def trained(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, vocabulary = start.value[0].copy(), start.value[1]
            weights, depth, seen = unpacked(own, vocabulary), vocabulary.depth, 0
            for batch in batches:
                for part in text_slices(batch.column(0)):
                    token, around, _ = _tokens(part, vocabulary)
                    _learn(weights, depth, token, around, step, seen)
                    seen += len(token)
            if seen:
                own -= start.value[0]
                for at in range(0, len(own), CHUNK):
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([own[at:at + CHUNK].tobytes()], pa.binary()), pa.array([seen])],
                                                     ["place", "moved", "seen"])

        def averaged(table: pa.Table) -> pa.Table:
            total = used = 0
            for moved, seen in zip(table.column("moved"), table.column("seen").to_pylist(), strict=True):
                move = np.frombuffer(moved.as_py(), np.float32)
                total, used = total + move * float(seen), used + (move != 0) * float(seen)
            mean = (total / np.maximum(used, 1)).astype(np.float32)
            return pa.table({"place": table.column("place")[:1], "moved": pa.array([mean.tobytes()], pa.binary())})

        moves = (texts.mapInArrow(trained, "place long, moved binary, seen long").groupBy("place")
                 .applyInArrow(averaged, "place long, moved binary").toArrow())
        values = values.copy()
        for at, moved in zip(moves.column("place").to_pylist(), moves.column("moved"), strict=True):
            values[at:at + CHUNK] += np.frombuffer(moved.as_py(), np.float32)
    return values


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 1) -> DataFrame:
    """One row per row of ``docs``: id, n_words, log_probability, per_word.

    ``log_probability`` sums the log-probabilities of all words, each given the
    words on both sides, and ``per_word`` is its mean. Word counts and training
    cover all texts. A null text is empty; without words the sum is 0 and the
    mean null. Null and repeated ids are rows like any other, and other columns
    are ignored.
    """
    texts = docs.select(F.col(text_col).alias("text_"))
    vocabulary = read_vocabulary(texts)
    model = docs.sparkSession.sparkContext.broadcast((train(texts, vocabulary, rounds), vocabulary))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, vocabulary = model.value
        weights, depth = unpacked(values, vocabulary), vocabulary.depth
        spelling = np.zeros(1 << 24, np.float32)
        spelling[vocabulary.letters] = vocabulary.chances
        for batch in batches:
            count, total = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for part in text_slices(batch.column(1)):
                token, around, words = _tokens(part, vocabulary)
                chances = np.concatenate([log_probabilities(weights, depth, token[at:at + BATCH], around[at:at + BATCH])
                                          for at in range(0, len(token), BATCH)] or [np.zeros(0)])
                seldom = np.flatnonzero(token == len(vocabulary.hashes))
                word, letters = _spelled(part, words, seldom)
                chances[seldom] += np.bincount(word, spelling[letters], len(seldom))
                texts = len(words.first) - 1
                own = slice(part.first, part.first + texts)
                count[own] = np.diff(words.first)
                total[own] = np.bincount(np.repeat(np.arange(texts), count[own]), chances, texts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(total)],
                                             [id_col, "n_words", "log_probability"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("text_")).mapInArrow(
        scored, f"`{id_col}` {kind}, n_words long, log_probability double").withColumn(
        "per_word", F.col("log_probability") / F.nullif("n_words", F.lit(0)))
