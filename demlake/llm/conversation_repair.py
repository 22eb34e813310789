"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or a system turn at most, then user and assistant in turns, the assistant
last. Every way to edit a conversation into one is a path through a lattice: its nodes say how many turns
are dealt with and what the result ends with. The cheapest path is found from both ends at once.

Texts stay in parts of bounded size. The search sees a few bytes a turn: the initial of its role, its fault
and a hash to tell repeated turns.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.session import cut_lineage

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1  #: costs; keeping a turn costs nothing
EMPTY, SYSTEM, USER, ASSISTANT = range(4)  #: what the result ends with
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
BEFORE = {EMPTY: (), SYSTEM: (EMPTY,), USER: (EMPTY, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
PART_BITS = 10  #: a part holds the turns of 1,024 numbers
_WHITE = r"\x20\x09-\x0D"
_STEPS = "array<struct<at: int, role: string>>"


@dataclass
class RepairedConversations:
    summary: DataFrame  #: a row per conversation: ``id_col, gaps, blank, duplicate, truncated, illegal, cost, audit``
    turns: DataFrame  #: a row per turn of the results: ``id_col, place, role, text``, places from 0


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> RepairedConversations:
    """Find the faults of each conversation and repair it.

    Turns go by number, those without one first; equal numbers by role, then text. A turn has one fault at
    most: it is ``blank`` without a character other than space, tab and line breaks; else a ``duplicate`` if
    role and text came before; else ``truncated`` if its last such character is none of ``.!?``. ``gaps`` counts the
    numbers missing between the first and the last, and ``illegal`` the neighbours whose roles may not follow each other.

    Edits, by initial: Keep a turn; Rerole it to user or assistant for 2; Delete it for 3, as blank and duplicate ones
    must be; Insert an empty user or assistant turn for 2. A truncated turn that stays costs 1 more. ``audit`` has the
    initials of the cheapest edits in order, of equally cheap ones the first in ASCII order.

    Roles are told by their first letter. A null role is none of the three; a null text is blank. Rows without an id are
    one conversation. Conversations that lose all turns have a summary, but no turns. Other columns are ignored.
    """
    number = F.col(turn_col).cast("long")
    turn = F.struct(number.alias("turn"), F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text"))
    parts = cut_lineage(turns.select(F.struct(F.col(id_col).alias("id")).alias("conv"), turn.alias("turn"),
                                     F.coalesce(F.shiftright(number, PART_BITS), F.lit(-(1 << 62))).alias("part"))
                        .groupBy("conv", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    signs = parts.select("conv", F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), F.size(numbers).alias("numbers"),
                         F.struct("part", F.array_join(F.transform("turns", _sign), "").alias("signs"), F.transform(
                             "turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("hashes")).alias("part"))
    whole = signs.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    id_type = turns.schema[id_col].dataType.simpleString()
    repairs = cut_lineage(whole.mapInArrow(
        _repaired, f"conv struct<id: {id_type}>, gaps long, blank long, duplicate long, truncated long, illegal long, "
                   f"cost long, audit string, parts array<struct<part: long, first: long, steps: {_STEPS}>>"))
    steps = repairs.select("conv", F.explode("parts").alias("p")).select("conv", "p.part", "p.first", "p.steps")
    kept = parts.join(steps, ["conv", "part"]).select("conv", "first", F.posexplode(F.transform("steps", lambda s: F.struct(
        F.coalesce(s["role"], F.get("turns", s["at"])["role"]).alias("role"),
        F.coalesce(F.get("turns", s["at"])["text"], F.lit("")).alias("text")))).alias("k", "turn"))
    conversation = F.col("conv.id").alias(id_col)
    return RepairedConversations(
        repairs.select(conversation, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        kept.select(conversation, (F.col("first") + F.col("k")).alias("place"), "turn.role", "turn.text"))


def _sign(turn: Column) -> Column:
    """Two characters: the initial of the role, ``-`` if it is none of the three, and ``b`` blank, ``t`` truncated or ``-``."""
    initial, text = F.substring(turn["role"], 1, 1), F.coalesce(turn["text"], F.lit(""))
    fault = F.when(~text.rlike(f"[^{_WHITE}]"), "b").when(~text.rlike(f"[.!?][{_WHITE}]*\\z"), "t").otherwise("-")
    return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    part_type = pa.list_(pa.struct([("part", pa.int64()), ("first", pa.int64()), ("steps", pa.list_(
        pa.struct([("at", pa.int32()), ("role", pa.string())])))]))
    for batch in batches:
        rows, results = [], []
        for parts in batch.column("parts").to_pylist():
            signs, hashes = "".join(p["signs"] for p in parts), [h for p in parts for h in p["hashes"]]
            initials, faults, seen = signs[::2], list(signs[1::2]), set()
            for i, h in enumerate(hashes):
                if h in seen and faults[i] != "b":
                    faults[i] = "d"
                seen.add(h)
            faults = "".join(faults)
            cost, audit = cheapest_audit(initials, faults)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit))
            results.append(_steps(audit, initials, [(p["part"], len(p["hashes"])) for p in parts]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("gaps"),
             *[pa.array([r[k] for r in rows], pa.string() if c == "audit" else pa.int64()) for k, c in enumerate(columns)],
             pa.array(results, part_type)], ["conv", "gaps", *columns, "parts"])


def _steps(audit: str, initials: str, parts: list[tuple[int, int]]) -> list[dict]:
    """By part, the turns of the result: the place of a turn in its part, none if inserted, and its new role, if any.

    An inserted turn belongs to the part of the turn that follows it, or to the last part.
    """
    out = [{"part": name, "first": 0, "steps": []} for name, _ in parts]
    k, start, i, last, placed = 0, 0, 0, EMPTY, 0
    for edit in audit:
        while i - start == parts[k][1] and k + 1 < len(parts):
            start, k = i, k + 1
            out[k]["first"] = placed
        if edit != "D":
            if edit == "K" and initials[i] == "s":
                last = SYSTEM
            else:
                last = ASSISTANT if last == USER else USER
            out[k]["steps"].append({"at": None if edit == "I" else i - start, "role": None if edit == "K" else ROLES[last]})
            placed += 1
        i += edit != "I"
    return out


@lru_cache(1 << 14)
def cheapest_audit(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, of equally cheap ones the first in ASCII order.

    Dijkstra's search from both ends of the lattice. It goes on until no path as cheap as the best can be left, so
    every cheapest path has been crossed; then the letters are chosen one by one among the edits on such paths. Nodes of
    equal cost go by turn, so what a free edit leads to is final when it is taken.
    """
    n = len(initials)
    lattice = _Lattice(initials, faults)
    start, goals = (0, EMPTY), ((n, EMPTY), (n, ASSISTANT))
    reached = ({start: 0}, {g: 0 for g in goals})
    final: tuple[dict, dict] = ({}, {})
    heaps = ([(0, 0, start)], [(0, 0, g) for g in goals])
    best = DELETE * n
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, _, node = heapq.heappop(heaps[side])
        if node in final[side]:
            continue
        final[side][node] = cost
        for _, price, other in (lattice.onward, lattice.back)[side](node):
            total = cost + price
            if total < reached[side].get(other, best + 1):
                reached[side][other] = total
                heapq.heappush(heaps[side], (total, n - other[0] if side else other[0], other))
            if other in reached[1 - side]:
                best = min(best, total + reached[1 - side][other])
    ahead, behind = final[0], {g: 0 for g in goals} | final[1]

    on_path = [u for u, cost in ahead.items() if any(behind.get(v, best + 1) == best - cost - price for _, price, v in lattice.onward(u))]
    marked = set(on_path)
    while on_path:
        node = on_path.pop()
        for _, price, u in lattice.back(node):
            if u not in marked and ahead.get(u, best + 1) == ahead[node] - price:
                marked.add(u)
                on_path.append(u)

    node, cost, audit = start, 0, []
    while node not in goals or cost < best:
        letter, price, node = min(
            (letter, price, v) for letter, price, v in lattice.onward(node)
            if behind.get(v, best + 1) == best - cost - price or v in marked and ahead[v] == cost + price)
        audit.append(letter)
        cost += price
    return best, "".join(audit)


class _Lattice:
    """Edits as edges between nodes ``(turns dealt with, end of the result)``; the letters of a node's edges differ."""

    def __init__(self, initials: str, faults: str):
        self._kinds, self._faults = [INITIALS.get(c) for c in initials], faults

    def _turn(self, i: int, end: int) -> Iterator[tuple[str, int]]:
        """How turn ``i`` can stay and become the new ``end``."""
        if self._faults[i] in "bd":
            return
        extra = TRUNCATED * (self._faults[i] == "t")
        if self._kinds[i] == end:
            yield "K", extra
        if end in ROLES:
            yield "R", REROLE + extra

    def onward(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        i, end = node
        ends = (ASSISTANT,) if end == USER else (SYSTEM, USER) if end == EMPTY else (USER,)
        yield "I", INSERT, (i, ends[-1])
        if i < len(self._kinds):
            yield "D", DELETE, (i + 1, end)
            for new in ends:
                for letter, price in self._turn(i, new):
                    yield letter, price, (i + 1, new)

    def back(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        i, end = node
        if end in ROLES:
            yield from (("I", INSERT, (i, old)) for old in BEFORE[end])
        if i:
            yield "D", DELETE, (i - 1, end)
            for letter, price in self._turn(i - 1, end):
                yield from ((letter, price, (i - 1, old)) for old in BEFORE[end])
