"""Aligning the tokens of two tokenizers, and how often the corpus links each pair.

Both tokenizers split a whole text first. Where a token that begins with a space
starts in both, all tokens before it end together, so the text is cut there into
short windows of token ids. Most windows are words that come again and again;
each distinct pair of id tuples is aligned once per Python worker.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.llm.token_counts import MODEL, PRE_TOKEN, SPACE
from termlens.session import fresh_dir

#: The byte-level tokenizer's file, and its vocabulary as ranks for a faster library.
BYTES, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
#: Longer texts go through the slower library, as the faster one can overflow on a million blanks.
LONG = 300_000
#: How the byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of token ids as one number: the first id above the bits of the second.
BITS = 15
#: Windows, and words, that a Python worker remembers before it starts anew.
WINDOWS = 600_000
#: Parts the ids of both tokenizers, two bytes each, in the key of a window; neither has this id.
BETWEEN = 0xFFFF


class Alignment(NamedTuple):
    first: int
    second: int
    groups: int
    links: np.ndarray
    shown: str


NOTHING = Alignment(0, 0, 0, np.zeros(0, np.int32), "")


class Aligner:
    """Aligns the byte-level tokens of a text with its SentencePiece tokens."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.folder, self.long_model = folder, None
        self.bytes_model = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces_model = model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL))
        pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or len(pieces) > 1 << BITS:
            raise ValueError(f"{MODEL} has pieces that span words, or more than {1 << BITS}")
        #: The bytes that each token id stands for, by tokenizer.
        self.texts = (sorted(ranks, key=ranks.__getitem__),
                      [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace(SPACE, " ").encode() for k, x in enumerate(pieces)])
        self.lengths = [np.array([len(x) for x in texts]) for texts in self.texts]
        self.spaced = [np.array([x[:1] == b" " for x in texts]) for texts in self.texts]
        self.words: dict[str, bytes] = {"": np.array([model.piece_to_id(SPACE)], np.uint16).tobytes()}
        self.windows: dict[bytes, tuple[int, bytes, str]] = {}

    def _byte_ids(self, text: str) -> list[int]:
        if len(text) <= LONG:
            return self.bytes_model.encode_ordinary(text)
        if self.long_model is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self.long_model = Tokenizer.from_file(os.path.join(self.folder, BYTES))
            self.long_model.encode_special_tokens = True  # their strings inside texts are plain text
        return self.long_model.encode(text, add_special_tokens=False).ids

    def _piece_ids(self, text: str) -> np.ndarray:
        """All ids of a text. No piece has a space after another character, so each distinct word is encoded once."""
        if SPACE in text:
            text = text.replace(SPACE, " ")
        words = text.split(" ") if text[0] != " " and "  " not in text else [x[1:] for x in PRE_TOKEN.findall(" " + text)]
        found = list(map(self.words.get, words))
        if None in found:
            for k in [k for k, ids in enumerate(found) if ids is None]:
                found[k] = self.words[words[k]] = array("H", self.pieces_model.encode(words[k])).tobytes()
            if len(self.words) > WINDOWS:
                self.words = {"": self.words[""]}
        return np.frombuffer(b"".join(found), np.uint16)

    def _window(self, first: list[int], second: list[int]) -> tuple[int, bytes, str]:
        """Number of groups, all linked pairs, and the groups as text. There are no groups if the bytes of both differ."""
        texts_a, texts_b = [self.texts[0][x] for x in first], [self.texts[1][x] for x in second]
        if b"".join(texts_a) != b"".join(texts_b):
            return 0, b"", ""
        if len(first) == 1 or len(second) == 1:  # one token holds all of the other's: a single group
            return 1, array("i", [a << BITS | b for a in first for b in second]).tobytes(), _shown(first, second)
        ends_a, ends_b = list(accumulate(map(len, texts_a))), list(accumulate(map(len, texts_b)))
        links, groups, i, j, from_i, from_j = array("i"), [], 0, 0, 0, 0
        while i < len(first):  # both end together
            links.append(first[i] << BITS | second[j])
            a, b = ends_a[i], ends_b[j]
            if a <= b:
                i += 1
            if b <= a:
                j += 1
            if a == b:
                single = i - from_i == 1 == j - from_j
                groups.append(f"{first[from_i]}|{second[from_j]}" if single else _shown(first[from_i:i], second[from_j:j]))
                from_i, from_j = i, j
        return len(groups), links.tobytes(), ";".join(groups)

    def align(self, text: str | None) -> Alignment:
        """A text without tokens, or whose tokens don't give it back byte by byte, aligns to nothing."""
        if not text:
            return NOTHING
        ids = np.array(self._byte_ids(" " + text), np.uint16), self._piece_ids(text)
        starts, spaced = [], []
        for own, lengths, marked in zip(ids, self.lengths, self.spaced, strict=True):
            length = lengths[own]
            ends = np.cumsum(length)
            if ends[-1] != len(text.encode()) + 1:
                return NOTHING
            starts.append(ends - length)
            spaced.append(starts[-1][marked[own]])
        shared = np.zeros(ends[-1], bool)
        shared[spaced[0]] = True
        anchors = spaced[1][shared[spaced[1]]]
        if not len(anchors) or anchors[0] > 0:  # both begin with the space before the text
            return NOTHING
        cuts = [np.append(np.searchsorted(x, anchors), len(x)) for x in starts]
        keys = _keys(ids, cuts)
        found = list(map(self.windows.get, keys))
        if None in found:
            if len(self.windows) > WINDOWS:
                self.windows.clear()
            for k in [k for k, window in enumerate(found) if window is None]:
                found[k] = self.windows[keys[k]] = self.windows.get(keys[k]) or self._window(
                    *(own[cut[k]:cut[k + 1]].tolist() for own, cut in zip(ids, cuts, strict=True)))
        groups, links, shown = zip(*found, strict=True)
        if 0 in groups:
            return NOTHING
        return Alignment(len(ids[0]), len(ids[1]), sum(groups), np.frombuffer(b"".join(links), np.int32), ";".join(shown))


def _keys(ids: tuple[np.ndarray, np.ndarray], cuts: list[np.ndarray]) -> list[bytes]:
    """The ids of each window: those of the first tokenizer, ``BETWEEN``, and those of the second."""
    (first, second), (a, b), window = ids, cuts, np.arange(len(cuts[0]))
    joined = np.full(len(first) + len(second) + len(a) - 1, BETWEEN, np.uint16)
    joined[np.arange(len(first)) + np.repeat((b + window)[:-1], np.diff(a))] = first
    joined[np.arange(len(second)) + np.repeat(a[1:] + window[1:], np.diff(b))] = second
    text, at = joined.tobytes(), (2 * (a + b + window)).tolist()
    return [text[start:end] for start, end in zip(at, at[1:])]


def _shown(first: list[int], second: list[int]) -> str:
    return f"{','.join(map(str, first))}|{','.join(map(str, second))}"


_aligners: dict[str, Aligner] = {}


def _ints(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def _links_of(row_pairs: pa.Scalar, row_times: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumsum(np.frombuffer(row_pairs.as_py(), "<i4"), dtype=np.int64), np.frombuffer(row_times.as_py(), "<i4"))


def _total(pairs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sum of each one's times."""
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(times), len(distinct)).astype(np.int64)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, times, held = [], [], 0

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[0], times[0])], ["pair", "links"])

    for batch in batches:
        for row in zip(batch.column(0), batch.column(1), strict=True):
            own = _links_of(*row)
            pairs.append(own[0])
            times.append(own[1])
            held += len(own[0])
            if held > 4_000_000:
                pairs, times = ([x] for x in _total(pairs, times))
                held = len(pairs[0])
                if held > 2_000_000:  # pass on what this task has, so that its memory stays bounded
                    yield counted()
                    pairs, times, held = [], [], 0
    if pairs:
        pairs, times = ([x] for x in _total(pairs, times))
        yield counted()


def align_tokenizers(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     known_pairs: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs``: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A token of the first tokenizer links with each of the second whose bytes it
    shares; a group ends where tokens of both end. A pair's count is its number
    of links in all documents. ``n_best`` counts links whose pair is the most
    frequent one of its second token, ties included; ``count_sum`` adds up the
    counts of a document's links. ``groups_sha256`` is the digest of the groups'
    ids, written as ``a1,a2|b1;a3|b2,b3``.

    Alignments are stored in the shared folder once, so nothing is tokenised
    twice. The ``known_pairs`` most frequent pairs travel to every task (13
    bytes each); the links of all other pairs are joined with their counts.

    ``folder`` holds both tokenizers' files on every executor; by default it is
    TOKENIZER_DIR. Null and empty texts, and texts that a tokenizer doesn't give
    back byte by byte, have zeros and an empty digest. Null and repeated ids are
    rows like any other, and other columns are ignored.
    """
    spark = docs.sparkSession

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = folder or os.environ["TOKENIZER_DIR"]
        aligner = _aligners.get(path) or _aligners.setdefault(path, Aligner(path))
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own = aligner.align(text.as_py())
                pairs, times = np.unique(own.links, return_counts=True)
                rows.append((own.first, own.second, own.groups, len(own.links),
                             sha256(own.shown.encode()).hexdigest() if own.shown else "",
                             _ints(np.diff(pairs, prepend=0)), _ints(times)))
            if rows:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
    kind = docs.schema[id_col].dataType.simpleString()
    path = fresh_dir(spark, "token_alignment")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        aligned, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))
    stored = spark.read.parquet(f"{path}/documents")

    by_second = Window.partitionBy(F.col("pair").bitwiseAND((1 << BITS) - 1))
    (stored.select("pairs", "times").mapInArrow(_count_links, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
     .withColumn("best", F.col("links") == F.max("links").over(by_second)).write.parquet(f"{path}/pairs"))
    counts = spark.read.parquet(f"{path}/pairs")
    top = counts.orderBy(F.desc("links"), "pair").limit(known_pairs).toArrow().sort_by("pair")  # bounded by known_pairs
    known = spark.sparkContext.broadcast((top["pair"].to_numpy().astype(np.int32), top["links"].to_numpy(),
                                          top["best"].to_numpy(zero_copy_only=False)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document the sums over known pairs, and a row for each other pair."""
        pairs, links, best = known.value
        for batch in batches:
            row, key, weight, n_best, total = [], [], [], [], []
            for k, stored_row in enumerate(zip(batch.column("pairs"), batch.column("times"), strict=True)):
                own, times = _links_of(*stored_row)
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                hit = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                at, known_times, rest = at[hit], times[hit], own[~hit]
                row += [k] * (1 + len(rest))
                key += [-1 - k, *rest.tolist()]  # no pair is negative, so a document's own row meets none
                weight += [0, *times[~hit].tolist()]
                n_best += [int(known_times @ best[at])] + [0] * len(rest)
                total += [int(known_times @ links[at])] + [0] * len(rest)
            if row:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("at").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (key, weight, n_best, total))],
                    ["at", "key", "weight", "n_best", "count_sum"])

    numbered = spark.read.parquet(f"{path}/documents").withColumn("at", F.monotonically_increasing_id())
    sums = (numbered.select("at", "pairs", "times").mapInArrow(summed, "at long, key long, weight long, n_best long, count_sum long")
            .join(counts, F.col("key") == F.col("pair"), "left").groupBy("at")
            .agg(F.sum(F.col("n_best") + F.when(F.col("best"), F.col("weight")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("count_sum") + F.coalesce(F.col("weight") * F.col("links"), F.lit(0))).alias("count_sum")))
    return numbered.join(sums, "at").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")
