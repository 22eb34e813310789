"""Find personal data: known forms, and identifiers that stand where known forms stand.

E-mail and IP addresses, card and telephone numbers are found by form. They are the seeds of a
bootstrap. What stands before a value is a lexical pattern: a label and its mark ("member id: "), or
in running text the last word and the last two ("number is "). Patterns and the values they
introduce make a graph: a pattern is trusted as far as its values are, and a value as far as its
patterns are. After a few rounds over the whole corpus, values that look like identifiers and have
trusted patterns are reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.llm.spans import SPAN, bind, in_order, match_spans
from demlake.session import cut_lineage

# The possessive quantifiers and look-behinds change no match; they keep long runs of characters linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LABELLED = r"""(?<![\p{L}\p{N}_])\p{L}[\p{L}_]++["']?\x20?[:=#]\x20?["']?[^\s"',;]{4,}+"""
LABEL = r"""^[\p{L}_]+["']?\x20?[:=#]\x20?["']?"""
#: One or two words and a value with a digit or an at sign, its last letter or digit the end
INTRODUCED = r"""(?<![\p{L}\p{N}_])\p{L}++(?:\x20\p{L}++)?\x20[+(]?(?=[^\s"',;:=]*[0-9@])[^\s"',;:=]*[\p{L}\p{N}]"""
WORDS = r"^\p{L}+\x20(?:\p{L}+\x20)?"
KINDS = ["email", "ip", "card", "phone", "identifier"]

ROUNDS = 3
LEAST_TRUST = 0.6
LEAST_SEEDS = 3  #: different seeds that a pattern must introduce
LEAST_DIGITS = 4  #: of an identifier


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col, personal`` per row of ``docs``: its spans of personal data by start.

    Kinds are email, ip, card, phone and, for what the bootstrap discovers, identifier. Null and
    empty texts have none. Repeated rows stay rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.select(F.col(id_col).alias("id"), text.alias("text"), known_spans(text).alias("known"))
    found = cut_lineage(known.select("id", "known", _labelled(F.col("text"), F.col("known")).alias("labelled")))
    found = found.withColumn("row", F.monotonically_increasing_id())
    values = found.select("row", F.explode("labelled").alias("v")).select("row", "v.*")
    trusted = trusted_values(values)
    discovered = values.where("seed is null").join(trusted, ["pattern", "value"]).groupBy("row").agg(F.collect_set(
        F.struct("start", "end", F.lit("identifier").alias("kind"), "value")).cast(f"array<{SPAN}>").alias("more"))
    spans = F.concat("known", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))
    return found.join(discovered, "row", "left").select(F.col("id").alias(id_col), in_order(spans, KINDS).alias("personal"))


def known_spans(text: Column) -> Column:
    """Spans of the known forms; a match that fails its check is dropped."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    between = lambda s, low, high: F.char_length(digits(s)).between(low, high)
    part = lambda p: F.char_length(F.ltrim(p, F.lit("0"))) <= 3
    return F.concat(
        match_spans(text, EMAIL, "email"),
        F.filter(match_spans(text, IP, "ip"), lambda s: F.forall(
            F.split(s["value"], r"\."), lambda p: part(p) & (F.expr("0") + F.right(p, F.lit(9)).cast("int") <= 255))),
        F.filter(match_spans(text, CARD, "card"), lambda s: between(s, 14, 19) & passes_luhn(digits(s))),
        F.filter(match_spans(text, PHONE, "phone"), lambda s: between(s, 10, 15)))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit: every second from the right counts double."""
    value = lambda d, k: bind(d.cast("int") * (1 + k % 2), lambda v: v - F.when(v > 9, 9).otherwise(0))
    each = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(each, F.lit(0), lambda s, v: s + v) % 10 == 0


def _labelled(text: Column, known: Column) -> Column:
    """Values with what introduces them: ``start, end, pattern, value, seed``; a known form there is the value, and ``seed`` its kind."""
    def part(s: Column, before: str) -> Column:
        return bind(F.regexp_extract(s["value"], before, 0), lambda label: bind(
            s["start"] + F.char_length(label), lambda start: bind(
                F.get(F.filter(known, lambda k: (k["start"] < s["end"]) & (k["end"] > start)), F.lit(0)), lambda seed: F.struct(
                    start.alias("start"), s["end"].alias("end"), F.lower(label).alias("pattern"),
                    F.coalesce(seed["value"], F.substr(s["value"], F.char_length(label) + 1)).alias("value"),
                    seed["kind"].alias("seed")))))

    def with_last_word(v: Column) -> Column:
        return F.array(v, v.withField("pattern", F.regexp_extract(v["pattern"], r"\p{L}+\x20$", 0)))

    labelled = F.transform(match_spans(text, LABELLED, "labelled"), lambda s: part(s, LABEL))
    introduced = F.transform(match_spans(text, INTRODUCED, "introduced"), lambda s: bind(part(s, WORDS), with_last_word))
    return F.concat(labelled, F.flatten(introduced))


def trusted_values(values: DataFrame) -> DataFrame:
    """The pairs ``pattern, value`` of ``values(pattern, value, seed)`` that the graph trusts.

    Only values with ``LEAST_DIGITS`` digits or more can gain trust; all others count against
    their patterns. Pairs are counted once, however often they occur.
    """
    pairs = cut_lineage(values.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    like = F.char_length(F.regexp_replace("value", "[^0-9]", "")) >= LEAST_DIGITS
    trust = pairs.select("value", F.col("seed").isNotNull().cast("double").alias("trust")).groupBy("value").agg(
        F.max("trust").alias("trust"))
    for _ in range(ROUNDS):
        patterns = pairs.join(trust, "value").groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("confidence"), F.count("seed").alias("seeds")).where(
            F.col("seeds") >= LEAST_SEEDS)
        trust = cut_lineage(pairs.join(patterns, "pattern", "left").groupBy("value").agg(
            F.max(F.col("seed").isNotNull()).alias("seed"),
            (1 - F.exp(F.sum(F.log1p(-F.coalesce("confidence", F.lit(0.0)))))).alias("by_patterns")).select(
            "value", F.when(F.col("seed"), 1.0).when(like, F.col("by_patterns")).otherwise(0.0).alias("trust")))
    good = trust.where((F.col("trust") >= LEAST_TRUST) & like)
    return pairs.where("seed is null").join(good, "value", "left_semi").select("pattern", "value")
