"""Repairing conversations whose turns don't alternate, by the cheapest edits.

A repaired conversation is empty, or pairs of a user's and an assistant's turn
after at most one system turn. Its roles are thus the beginning of one of two
endless strings, ``uaua...`` and ``suaua...``. The turns are aligned with both by
dynamic programming (Wagner and Fischer), in which each allowed length is an end.
Only cells that an alignment no dearer than the best one known can reach are
computed (Ukkonen's band), and the edit lists of both strings are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLES = ("user", "assistant")
BLANKS = " \t\n\v\f\r"
ALTERNATING = {"su", "ua", "au"}
NEVER = 1 << 28
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def _first_cost(initials: str, bad: str) -> int:
    """The cost of one valid repair, found in one pass: what the best one costs at most."""
    cost, expected = 0, "u"
    for k, (initial, fault) in enumerate(zip(initials, bad, strict=True)):
        if fault == "x":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        other = "a" if expected == "u" else "u"
        if initial == expected:
            expected = other
        elif initial == other and initials[k + 1:k + 2] != other:
            cost += INSERT  # the expected turn is missing, and this one follows it
        else:
            cost += REROLE
            expected = other
    return cost + INSERT * (expected == "a")


def _align(initials: str, bad: str, system: int, most: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair with (1) or without (0) a system turn, if it costs at most ``most``.

    Of equally cheap repairs it takes the one whose edits come first in ASCII order.
    """
    n, usable, late = len(initials), np.cumsum([0] + [x != "x" for x in bad]), bad.count("t")
    spare = most - DELETE * bad.count("x") - TRUNCATED * late  # what is left for edits that a turn's faults don't demand
    if spare < 0:
        return None
    # Column k of row i is place usable[i] + k - down of the role string, before turn i: a repair that costs at most
    # ``most`` deletes no more than ``down`` usable turns, and inserts no more than the columns beyond.
    down = min(spare, late) + max(0, spare - late) // DELETE  # deleting a truncated turn costs 1 more than keeping it
    width = down + spare // INSERT + 1
    columns, steps = np.arange(width) - down, INSERT * np.arange(width)
    cells = np.full((n + 1, width + 1), NEVER, np.int32)
    roles = np.frombuffer((b"s" * system + b"ua" * (n + width))[:n + width + 1], np.uint8)
    for i in range(n, -1, -1):
        place = usable[i] + columns
        after = cells[min(i + 1, n), :width]
        if i == n:
            own = np.where((place >= 3 * system) & ((place - system) % 2 == 0), 0, NEVER)
        elif bad[i] == "x":
            own = after + DELETE
        else:
            role = roles[np.maximum(place, 0)]
            own = after + np.where(role == ord(initials[i]), KEEP, np.where(role == ord("s"), NEVER, REROLE)) + TRUNCATED * (bad[i] == "t")
            own[1:] = np.minimum(own[1:], after[:-1] + DELETE)
        inserted = np.minimum.accumulate((own + steps)[::-1])[::-1] - steps
        own = np.where(place >= system, inserted, own)  # a system turn can't be inserted
        cells[i, :width] = np.where(place >= 0, np.minimum(own, NEVER), NEVER)
    best = left = int(cells[0, down])
    if best > most:
        return None
    edits, i, k = [], 0, down
    while i < n or left:
        place = usable[i] + k - down
        deleted = i < n and k - (bad[i] != "x")  # the column after a deletion
        if i < n and deleted >= 0 and cells[i + 1, deleted] + DELETE == left:
            edits.append("D")
            i, k, left = i + 1, deleted, left - DELETE
        elif place >= system and cells[i, k + 1] + INSERT == left:
            edits.append("I")
            k, left = k + 1, left - INSERT
        else:
            edits.append("K" if roles[place] == ord(initials[i]) else "R")
            i, left = i + 1, int(cells[i + 1, k])
    return best, "".join(edits)


@lru_cache(100_000)
def cheapest_edits(initials: str, bad: str) -> tuple[int, str]:
    """Cost and edits (K keep, R change the role, D delete, I insert) of the best repair.

    ``initials`` has the first letter of each turn's role. ``bad`` says of each
    turn whether it must be deleted (x), is truncated (t) or is fine (a space).
    """
    found = _align(initials, bad, 0, _first_cost(initials, bad))
    return min(found, _align(initials, bad, 1, found[0]) or found) if "s" in initials else found


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, cheapest edits and repaired turns of one conversation, in the order of ``RESULT``."""
    seen, bad = set(), []
    for _, role, text in turns:
        last = text.rstrip(BLANKS)[-1:]
        bad.append("b" if not last else "d" if (role, text) in seen else " " if last in ".!?" else "t")
        seen.add((role, text))
    initials = [role[:1] or " " for _, role, _ in turns]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ALTERNATING for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits("".join(x if x in "sua" else " " for x in initials), "".join("x" if x in "bd" else x for x in bad))
    repaired, left = [], iter(turns)
    system = sum(x != "D" for x in audit) % 2
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLES[(len(repaired) - system) % 2], "text": text})
    return gaps, bad.count("b"), bad.count("d"), bad.count("t"), illegal, cost, audit, repaired


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    A turn is blank if it has nothing but white space, else duplicate if its role
    and text came before, else truncated if it doesn't end with a full stop,
    exclamation or question mark. Blank and duplicate turns are deleted, at 4 each,
    as any other may be; changing a role or inserting an empty turn costs 3, and so
    does a truncated turn that stays. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles can't follow each other. ``audit`` has a
    letter for each edit of the cheapest repair (K keep, R change the role,
    D delete, I insert), the first one in ASCII order if several cost the same.

    Turns come by number, nulls first, then by role and text. A row with neither
    role nor text is no turn: it only names its conversation, which may have no
    other rows. If one of both is null, it is empty. Rows without an id are one
    conversation; other columns are ignored. Each conversation is repaired as a
    whole by one task, which holds its texts.
    """
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.select(F.col(id_col).alias("id"), F.when(F.coalesce(role_col, text_col).isNotNull(), turn).alias("turn")).groupBy(
        "id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    kind = turns.schema[id_col].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [repair([tuple(x.values()) for x in turns.as_py()]) for turns in batch.column(1)]
            if rows:
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    names = [x.split()[0] for x in RESULT.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    return grouped.mapInArrow(repaired, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The repairs with a digest of the repaired turns, ``role:text`` line by line, in place of the turns."""
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
