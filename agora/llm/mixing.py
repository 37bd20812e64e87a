"""Mix sources to target weights by Pareto order sampling.

Every document is taken as often in full as its source's rate says for certain. The
rest of the target is drawn with unequal chances, by default higher for shorter
documents, so that a few very long ones don't fill it: documents are ranked by random
odds over inclusion odds and taken in that order until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.tables import settled

MOST_COPIES = 2
BINS = 4096


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _shared_out(rows: DataFrame, total: Column, *group: str) -> DataFrame:
    """``rows`` with what each is ``allotted`` of its group's ``total``: by its ``weight``, but never above ``most``.

    What full rows can't take is shared among the others by weight. Rows sorted by how
    soon they fill up make that one pass of running sums.
    """
    names = [F.col(c).asc_nulls_last() for c in rows.columns if c not in ("most", "weight")]
    rows = rows.withColumn("full_at", F.col("most") / F.col("weight"))
    order, everything = Window.partitionBy(*group).orderBy("full_at", *names), Window.partitionBy(*group)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # The first row that the level doesn't fill sets the level for itself and all later ones.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    allotted = F.least("most", F.coalesce(level * F.col("weight"), F.col("most")))
    return rows.withColumn("allotted", allotted).drop("full_at", "level", "most", "weight")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Per source: its size, and its target share of ``share`` times all sizes.

    Sources take the weights in turn, in code point order with null last. No target
    exceeds ``MOST_COPIES`` times the source's size.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", (MOST_COPIES * F.col("source_size")).cast("double"))
    wanted = share * F.sum("source_size").over(Window.partitionBy())
    return _shared_out(totals.withColumn("wanted", wanted), F.col("wanted")).select("source", "source_size", F.col("allotted").alias("target"))


def draw_chances(sizes: DataFrame, targets: DataFrame, favour: float) -> DataFrame:
    """Per source and size band: the certain whole ``copies`` of each document, and the ``chance`` of one more.

    ``rest`` is what the source's target leaves to draw. Chances fall with the size to
    the power of ``favour``, are 1 at most, and make the expected draw equal to ``rest``.
    """
    copies = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    plans = targets.withColumn("copies", copies).withColumn("rest", F.round("target").cast("long") - F.col("copies") * F.col("source_size"))
    plans = plans.withColumnRenamed("source", "of")
    bands = sizes.join(plans, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    words = F.greatest("size", F.lit(1)).cast("double")
    bands = bands.withColumn("most", F.col("size").cast("double")).withColumn("weight", words * F.pow(F.lit(2.0), -favour * F.col("band")))
    chance = F.least(F.lit(1.0), F.col("allotted") / words)
    return _shared_out(bands, F.col("rest"), "source").withColumn("chance", chance).drop("size", "allotted")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, favour: float = 0.25, seed: int = 1
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)``: the words the mix takes from each document.

    ``taken`` counts repeats and never exceeds ``MOST_COPIES * size``; per source it
    adds up to the target, rounded. To meet it, the last document drawn from a source
    is taken in part. With ``favour`` 0 all documents of a source have equal chances
    to be drawn; the larger it is, the more shorter ones are preferred. Draws depend on
    ``doc_id``, ``size`` and ``seed`` alone, so reruns agree. Empty and null texts have
    size 0 and nothing is taken. Repeated rows are drawn together. A source's ranking is
    cut by a histogram first, so that only the documents of the one bin where its target
    is reached are put in order.
    """
    # A uniform draw in (0, 1) from the upper 52 bits of a hash.
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0**52)
    # Documents whose sizes have equally many binary digits have equal chances.
    band = F.length(F.bin("size"))
    sized = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw")).withColumn("band", band))
    # At most 64 bands per source.
    sizes = settled(sized.groupBy("source", "band").agg(F.sum("size").alias("size")))
    chances = settled(draw_chances(sizes, source_targets(sizes, weights, share), favour))
    chances = chances.withColumnsRenamed({"source": "of", "band": "of_band"})
    same_source = F.col("source").eqNullSafe(F.col("of"))
    ranked = sized.join(chances, same_source & (F.col("band") == F.col("of_band"))).drop("of", "of_band")
    # Random odds over inclusion odds, r, as r / (1 + r): the same order between 0 and 1. Smaller ranks are drawn first.
    against, for_it = F.col("draw") * (1 - F.col("chance")), (1 - F.col("draw")) * F.col("chance")
    ranked = ranked.withColumn("rank", against / (against + for_it)).withColumn("bin", F.floor(F.col("rank") * BINS))
    # The histogram has at most BINS rows per source; its running sum finds the bin that reaches the target.
    bins = ranked.where("size > 0").groupBy("source", "rest", "bin").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("bin")
    bins = bins.withColumn("until", F.sum("words").over(running)).withColumn("before", F.col("until") - F.col("words"))
    reached = bins.where("before < rest AND until >= rest").select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), "before")
    edge = ranked.join(reached, same_source & (F.col("bin") == F.col("last_bin")))
    edge = edge.where("size > 0").groupBy("source", "rest", "before", "rank", "doc_id").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id")
    edge = edge.withColumn("until", F.col("before") + F.sum("words").over(in_order))
    last = edge.where("until >= rest").groupBy("source").agg(
        F.min(F.struct("rank", "doc_id", (F.col("rest") - F.col("until") + F.col("words")).alias("part"))).alias("last")
    )
    cuts = settled(last.select(F.col("source").alias("of"), "last"))
    place, end = F.struct("rank", "doc_id"), F.struct("last.rank", "last.doc_id")
    drawn = F.when(F.col("last").isNull() | (F.col("rest") <= 0), 0).when(place < end, F.col("size")).when(place == end, F.least("size", "last.part"))
    taken = F.col("copies") * F.col("size") + F.coalesce(drawn, F.lit(0))
    return ranked.join(cuts, same_source, "left").select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
