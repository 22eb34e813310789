"""Find credentials in text: known forms, and strings too random to be words.

A candidate is a long unbroken string. Windows slide over it, one character in and one out; from
the counts of the characters in the window follows its Shannon entropy. A candidate whose window
comes near the entropy of random characters of its class is reported, unless it is of a kind on
the allow list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.llm.spans import bind, in_order, masked, match_spans, overlaps

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
#: Character classes of candidates, the first that fits, and the bits a character that tell random strings.
CLASSES = (("0123456789abcdef", 3.0), ("0123456789ABCDEF", 3.0),
           ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-", 3.9),
           ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7))
#: Harmless candidates: numbers and dates, UUIDs, and placeholders.
ALLOWED = (
    r"^[0-9+/_=-]+$|^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$|"
    r"(?i)example|sample|placeholder|changeme|x{6}|0{8}"
)


def scan_secrets(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED, out_col: str = "secrets") -> DataFrame:
    """``docs`` with a column ``out_col``: spans of kind assign, access, hex and entropy, by start.

    Known forms are always reported; ``allowed`` is a pattern that only silences the entropy scan,
    which also leaves alone what a known form covers. Null and empty texts have no spans. All rows
    and other columns stay; one named ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(match_spans(text, ASSIGNMENT, "assign"), lambda s: F.char_length(
        F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= ASSIGNED_LENGTH)
    known = F.concat(assigned, match_spans(text, ACCESS_KEY, "access"), match_spans(text, HEX_STRING, "hex"))
    random = F.filter(match_spans(text, CANDIDATE, "entropy"), lambda s: ~s["value"].rlike(allowed) & is_random(s["value"]))
    spans = bind(known, lambda k: in_order(F.concat(k, F.filter(random, lambda s: ~overlaps(k, s))), KINDS))
    return docs.withColumn(out_col, spans)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by its kind in brackets; null texts and other columns stay."""
    free = "_".join(["secrets", *docs.columns])  # longer than any column's name
    return scan_secrets(docs, text_col, out_col=free).withColumn(text_col, masked(F.col(text_col), F.col(free))).drop(free)


def is_random(value: Column) -> Column:
    """Whether a window of ``value`` has the entropy of random characters of its class."""
    found = F.lit(False)
    for alphabet, bits in reversed(CLASSES):
        found = F.when(F.translate(value, alphabet, "") == "", highest_entropy(value, alphabet) >= bits).otherwise(found)
    return found


def highest_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The most bits a character in any window of ``value``, whose characters are all of ``alphabet``.

    For counts c of the characters in a window of w, entropy is log2(w) - sum(c log2 c) / w. The
    counts and the sum are carried along and change only by the characters that enter and leave.
    """
    weight = F.array(*[F.lit(float(c * math.log2(c)) if c else 0.0) for c in range(window + 2)])
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))

    def over(places: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            enters, leaves = F.get(places, i), F.when(i >= window, F.get(places, i - window)).otherwise(F.lit(-1))
            counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
            more, fewer = F.get(state["counts"], enters), F.get(state["counts"], F.greatest(leaves, F.lit(0)))
            change = F.get(weight, more + 1) - F.get(weight, more) + F.when(
                leaves >= 0, F.get(weight, fewer - 1) - F.get(weight, fewer)).otherwise(0.0)
            total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(change)
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), start, slide)["least"]

    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return F.lit(math.log2(window)) - bind(places, over) / window
