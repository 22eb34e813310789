"""Where patterns match in a text, as columns: built-in functions only.

A span is a struct ``start, end, kind, value``: code points from 0, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256
SPAN = "struct<start: bigint, end: bigint, kind: string, value: string>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sum(numbers: Column) -> Column:
    """For each place of an array the sum of the numbers before it and its own.

    Works in chunks, as appending to one long array would copy it for each number.
    """
    zero = F.lit(0).cast("long")
    none = F.array().cast("array<bigint>")

    def sums(values: Column) -> Column:
        return F.aggregate(values, F.struct(zero.alias("sum"), none.alias("all")), lambda s, x: F.struct(
            (s["sum"] + x).alias("sum"), F.array_append(s["all"], s["sum"] + x).alias("all")))["all"]

    def joined(parts: Column) -> Column:
        before = sums(F.transform(parts, lambda p: F.element_at(p, -1)))
        return bind(before, lambda b: F.flatten(F.transform(parts, lambda p, k: F.transform(
            p, lambda x: x + F.when(k > 0, F.get(b, k - 1)).otherwise(zero)))))

    chunks = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(CHUNK))
    return F.when(F.size(numbers) <= CHUNK, sums(numbers)).otherwise(
        joined(F.transform(chunks, lambda at: sums(F.slice(numbers, at, CHUNK)))))


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    The text between matches gives their places: splitting and extracting find the same matches.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def located(between: Column) -> Column:
        return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: bind(
            running_sum(F.zip_with(F.slice(between, 1, F.size(found)), found,
                                   lambda gap, m: (F.char_length(gap) + F.char_length(m)).cast("long"))),
            lambda ends: F.zip_with(found, ends, lambda m, end: F.struct(
                (end - F.char_length(m)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m.alias("value")))))

    return bind(F.split(text, pattern, -1), lambda between: F.when(F.size(between) > 1, located(between)).otherwise(none))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the place of their kind in ``kinds``."""
    rank = F.create_map(*[F.lit(x) for k, kind in enumerate(kinds) for x in (kind, k)])
    ranked = F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"], s["value"]))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))


def overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of its spans, given by start, replaced by ``[kind]``; overlapping ones count as one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def put(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(
            gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    whole = bind(F.aggregate(spans, start, put), lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
