"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget in words.  A source whose budget exceeds its size is
read in whole epochs first; the rest of the budget is drawn without replacement
in the order of exponential keys scaled by document quality, summed up to the
budget.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.sources.tables import persisted, read_table

SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def natural_word_length(text: Column, size: Column) -> Column:
    """A quality weight in (0, 1]: highest where words average six characters.

    Runs of symbols, pasted keys and single letters pull the average away.
    """
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(1 / (1 + F.abs(F.log(F.greatest(mean, F.lit(0.1)) / 6))), F.lit(0.5))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Sources in code-point order (NULL last)
    get ``weights`` in turn and divide ``share`` times the total size by weight,
    none above ``most`` times its own size; what a full source cannot take goes
    to the others.  Equivalently, every target is the smaller of its cap and its
    weight times one common level, which follows from the sources sorted by the
    level at which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (
        sizes.withColumn("n", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                    (F.col("n") % len(weights)).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
    )
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = ranked.withColumn(
        "level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest))
    # The first source that the remaining budget does not fill sets the level;
    # the levels computed for the sources after it are lower.
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.col("weight") * F.coalesce(common, F.lit(float("inf")))).alias("target"))


def choose_copies(items: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  most: float = 2.0, seed: int = 11) -> DataFrame:
    """How often each document enters the mix.

    ``items`` has ``doc_id``, ``source``, ``size`` (words) and ``quality`` (a
    positive weight; better documents come earlier).  Returns them with
    ``source_size``, ``target`` and ``copies``.

    Documents are ordered by u^(1/quality), u being a hash of id and size, so
    reruns agree.  The order is summed up in ``SLICES`` slices of the key and
    then inside each slice, so that a source of any size is spread over many
    tasks.  Where the budget ends inside a document, the one document that
    closes the gap best is taken instead.
    """
    # Both uniform in (0, 1): 52 bits of a hash, shifted off zero.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5) / float(1 << 52)
    keyed = items.withColumn("key", F.pow(u, 1 / F.col("quality"))).withColumn(
        "slice", F.floor(F.col("key") * SLICES))
    keyed = persisted(keyed, "mix-keys")
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_key = Window.partitionBy("source").orderBy(F.col("slice").desc())
    slices = persisted(slices.select(
        "source", "slice",
        (F.sum("slice_size").over(by_key) - F.col("slice_size")).alias("above"),
        F.sum("slice_size").over(Window.partitionBy("source")).alias("source_size")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.max("source_size").alias("source_size")),
                             weights, share, most)
    targets = persisted(targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0,
                         F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    plan = slices.drop("source_size").alias("s").join(
        targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", *[
            f"t.{c}" for c in ("source_size", "target", "epochs", "rest")])
    inner = Window.partitionBy("source", "slice").orderBy(
        F.col("key").desc(), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0)))
    placed = summed.alias("k").join(
        plan.alias("p"), F.expr("k.source <=> p.source AND k.slice = p.slice")).select(
            "k.*", *[f"p.{c}" for c in ("source_size", "target", "epochs", "rest", "above")])
    placed = persisted(placed.withColumn(
        "drawn", F.col("above") + F.col("within") + F.col("size") <= F.col("rest")), "mix-drawn")
    taken = placed.where("drawn").groupBy("source").agg(F.sum("size").alias("sum"))
    gaps = targets.alias("t").join(taken.alias("d"), F.expr("t.source <=> d.source"), "left").select(
        "t.source", (F.col("rest") - F.coalesce("sum", F.lit(0))).alias("gap"))
    closing = (
        placed.where("NOT drawn AND size > 0").alias("p")
        .join(gaps.alias("g"), F.expr("p.source <=> g.source AND abs(p.size - g.gap) < g.gap"))
        .groupBy("p.source")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), -F.col("key"), F.col("doc_id"),
                            F.col("size"))).alias("best"))
        .select("source", "best.doc_id", "best.size")
    )
    return placed.alias("p").join(closing.alias("c"), F.expr(
        "p.source <=> c.source AND p.doc_id <=> c.doc_id AND p.size = c.size"), "left").select(
            "p.doc_id", "p.source", "p.size", "source_size", "target",
            (F.col("epochs") + (F.col("drawn") | F.col("c.size").isNotNull()).cast("int"))
            .cast("long").alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, word count and quality weight of every document."""
    size = word_count(F.col("text"))
    return docs.select("doc_id", "source", "text", size.alias("size")).select(
        "doc_id", "source", "size", natural_word_length(F.col("text"), F.col("size")).alias("quality"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to 150% of their size, sources weighing 3, 1, 2 in turn.

    One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its
    source's) and ``taken`` (words that enter the mix, repeats counted).
    """
    chosen = choose_copies(sized(read_table(spark, data_dir, "documents")))
    return chosen.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"))
