"""Mix sources to target weights by Pareto order sampling.

Each source is taken some number of times. Whole copies of all its documents are certain. For the
rest a document draws a random number u and is ranked by the odds u / (1 - u) over the odds of
its inclusion; the first in that order are taken until the source has its words. So the size of
the sample is fixed while documents keep unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demlake.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  #: of the sources in the order of their names, repeating
SHARE = 1.5  #: words of the mix for each word of the input
MOST_COPIES = 2
SHORT_DOCUMENT = 50  #: words; shorter documents have proportionally lower odds
SEED = 42
LEVELS, LEVEL_BITS = 4, 12


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """One row ``id_col, source, size, source_size, target, copies`` per row of ``docs``.

    ``size`` is the number of words, 0 for a null text. Documents without a source are a source of
    their own, the last. A source's ``target`` is its weight's part of ``share`` of all words, but
    never over ``MOST_COPIES`` times its size; what it can't use goes to the others by weight.
    Its taken words differ from it by less than one document, unless rows repeat an id: those
    share one draw. Reruns agree. Other columns are ignored.
    """
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    rates = cut_lineage(source_targets(sized, weights, share))
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumns(
        {"whole": F.when(F.col("size") > 0, F.floor(_rate())).otherwise(0).cast("long"), "rank": _rank(seed)})
    borders = _borders(drawn)
    taken = drawn.join(borders, "place", "left").withColumn(
        "copies", F.col("whole") + F.coalesce(F.col("rank") <= F.col("border"), F.lit(False)).cast("long"))
    return taken.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies")


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it."""
    id_col = options.get("id_col", "doc_id")
    copies = mix_sources(docs, **options).where("copies > 0").groupBy(id_col).agg(F.max("copies").alias("copies_"))
    return docs.join(copies, docs[id_col].eqNullSafe(copies[id_col])).drop(copies[id_col]).withColumn(
        "copy_", F.explode(F.sequence(F.lit(1), F.col("copies_").cast("int")))).select(*docs.columns)


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Each source of ``sized(source, size)``: ``name, place, source_size, target, tilt``.

    Weighted shares with limits: sources whose limit is smallest for their weight fill up first;
    the first that doesn't sets the words for a unit of weight. ``tilt`` is the mean odds of a
    source's words, by which its documents' odds are scaled. There is one row per source here, so
    the windows see no documents.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.sum(F.col("size") * _odds()).alias("tilted"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    limit = F.lit(float(MOST_COPIES)) * F.col("source_size")
    filled = Window.orderBy("per_weight", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("per_weight", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (sources.withColumn("place", place).withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("per_weight", F.col("limit") / F.col("weight"))
              .withColumn("level", (F.lit(share) * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))) / F.sum("weight").over(rest))
              .withColumn("unit", F.min(F.when(F.col("level") <= F.col("per_weight"), F.struct(
                  "per_weight", "place", "level"))).over(everything)["level"]))
    target = F.least("limit", F.coalesce(F.col("unit") * F.col("weight"), "limit"))
    return ranked.select(F.col("source").alias("name"), "place", "source_size", target.alias("target"),
                         (F.col("tilted") / F.greatest("source_size", F.lit(1))).alias("tilt"))


def _odds() -> Column:
    return F.least(F.col("size") / SHORT_DOCUMENT, F.lit(1.0))


def _rate() -> Column:
    """Copies that the mix takes of a source's words."""
    return F.col("target") / F.greatest("source_size", F.lit(1))


def _rank(seed: int) -> Column:
    """The Pareto rank, as a whole number of ``LEVELS * LEVEL_BITS`` bits; null without room for a copy."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = (_rate() - F.floor(_rate())) * _odds() / F.col("tilt")
    part = F.least(F.greatest(part, F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = (u / (1 - u)) / (part / (1 - part))
    return F.when((F.col("size") > 0) & (F.floor(_rate()) < MOST_COPIES),
                  F.floor(odds / (1 + odds) * float((1 << LEVELS * LEVEL_BITS) - 1)))


def _borders(drawn: DataFrame) -> DataFrame:
    """``place, border``: the rank up to which each source's documents have another copy.

    The words by rank are summed in 4096 bins for each source, then again within the bin where the
    source reaches its target, until a bin is a single rank. No source is ever sorted in one task.
    """
    state = drawn.groupBy("place").agg((F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("wanted"))
    state = state.withColumn("prefix", F.lit(0).cast("long"))
    ranked = drawn.where("rank is not null").select("place", "rank", "size")
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        inside = ranked.join(state, "place").where(F.shiftright("rank", shift + LEVEL_BITS) == F.col("prefix"))
        bins = inside.groupBy("place", F.shiftright("rank", shift).alias("bin")).agg(
            F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
        before = F.coalesce(F.sum("words").over(
            Window.partitionBy("place").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        reached = bins.withColumn("before", before).where(F.col("before") <= F.greatest("wanted", F.lit(0.0)))
        last = reached.groupBy("place").agg(F.max(F.struct("bin", "before", "wanted", "words")).alias("x"))
        state = cut_lineage(last.select("place", (F.col("x.wanted") - F.col("x.before")).alias("wanted"),
                                        F.col("x.bin").alias("prefix"), F.col("x.words").alias("words")))
    # the document on the border goes where it brings the source nearer to its target
    return state.select("place", F.when(F.col("words") <= 2 * F.col("wanted"), F.col("prefix")).otherwise(
        F.col("prefix") - 1).alias("border"))
