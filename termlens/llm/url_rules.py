"""Allow and block rules for URLs, looked up in a sorted array of digests.

The rules become one file: 64-bit xxhash keys in order, and the full rule
strings behind them. Spark copies the file to every executor, where all tasks
map the same memory. A URL probes the array with each of its host's suffixes
and path prefixes of a length that some rule has, and a hit counts only if the
stored string is the probed one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class DigestArray:
    """A file of rules in the order of their digests, mapped and not read."""

    def __init__(self, path: str):
        count, levels, lengths = np.fromfile(path, "<i8", 3)
        at = 24

        def mapped(kind: str, n: int) -> np.ndarray:
            nonlocal at
            part = np.memmap(path, kind, "r", at, (int(n),)) if n else np.zeros(0, kind)
            at += part.nbytes
            return part

        self.keys, self.ends = mapped("<u8", count), mapped("<i8", count)
        self.levels, self.lengths = mapped("<i8", levels), mapped("<i8", lengths)
        self.blocks, self.text = mapped("u1", count), mapped("u1", self.ends[-1] if count else 0)

    @staticmethod
    def write(rules: Iterable[tuple[str, str]], path: str) -> None:
        """Write (verdict, rule) pairs; of a repeated rule the last one holds."""
        last = {rule.encode(): verdict for verdict, rule in rules}
        order = sorted(last, key=lambda r: (xxhash.xxh64_intdigest(r), r))
        hosts = [r.partition(b"/") for r in order]
        with open(path, "wb") as out:
            levels = sorted({h.count(b".") + 1 for h, _, _ in hosts})
            lengths = sorted({len(slash + rest) for _, slash, rest in hosts})
            np.array([len(order), len(levels), len(lengths)], "<i8").tofile(out)
            np.array([xxhash.xxh64_intdigest(r) for r in order], "<u8").tofile(out)
            np.cumsum([len(r) for r in order], dtype="<i8").tofile(out)
            np.array(levels, "<i8").tofile(out)
            np.array(lengths, "<i8").tofile(out)
            np.array([last[r] == BLOCK for r in order], "u1").tofile(out)
            out.write(b"".join(order))

    def find(self, probes: list[bytes]) -> np.ndarray:
        """The place of each probed string, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        place = np.searchsorted(self.keys, digests)
        found = np.full(len(probes), -1)
        for k in np.flatnonzero(self.keys[np.minimum(place, len(self.keys) - 1)] == digests) if len(self.keys) else ():
            at = place[k]
            while at < len(self.keys) and self.keys[at] == digests[k]:
                if self.rule(at) == probes[k]:
                    found[k] = at
                    break
                at += 1
        return found

    def rule(self, at: int) -> bytes:
        return self.text[self.ends[at - 1] if at else 0:self.ends[at]].tobytes()


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               otherwise: str = ALLOW) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, verdict.

    ``rules`` are (allow or block, host with path) pairs. A rule fits its host
    and all subdomains when the URL's path starts with the rule's, byte by byte;
    the longest fitting rule decides. A URL that no rule fits gets ``otherwise``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path goes on up to ``?``, ``#`` or the end.
    Both are empty for a null URL or one without ``://``. Null and repeated ids
    are rows like any other, and other columns are ignored.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    local = os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name)
    DigestArray.write(rules, local)
    pages.sparkSession.sparkContext.addFile(local)  # executors fetch it from Spark, also after a loss

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(SparkFiles.get(name))
        for batch in batches:
            best: list[bytes | None] = [None] * len(batch)
            verdicts = [otherwise] * len(batch)
            hosts = [x.encode().split(b".") for x in batch.column(1).to_pylist()]
            paths = [x.encode() for x in batch.column(2).to_pylist()]
            for level in index.levels:
                own = [k for k, h in enumerate(hosts) if len(h) >= level]
                suffix = [b".".join(hosts[k][-level:]) for k in own]
                for length in index.lengths:
                    fits = [(k, s + paths[k][:length]) for k, s in zip(own, suffix, strict=True) if len(paths[k]) >= length]
                    places = index.find([probe for _, probe in fits])
                    for hit in np.flatnonzero(places >= 0):
                        k, rule = fits[hit]
                        if best[k] is None or len(rule) > len(best[k]):
                            best[k], verdicts[k] = rule, BLOCK if index.blocks[places[hit]] else ALLOW
            found = pa.array([None if r is None else r.decode("utf-8", "replace") for r in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, pa.array(verdicts, pa.string())],
                                             [*batch.schema.names, "rule", "verdict"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER).alias("host"),
                        F.regexp_extract(url, pattern, 2).alias("path")).mapInArrow(
        judged, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
