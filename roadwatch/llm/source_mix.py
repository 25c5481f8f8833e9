"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the corpus's words by weight, but at most a fixed
multiple of its own.  A document is first taken as often as its expected number of
copies has whole ones.  The rest is a sample with unequal inclusion odds: documents
are ranked by random odds divided by inclusion odds, and the lowest ranks are taken
until the source's words are filled.  The random numbers are hashes of ids, so reruns
and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# Ranks are summed in this many bins per source, and by row only in the bin where the words run out.
RANK_BINS = 4096
# Each pass fills what the last one left open with documents that still fit.
FILLING_PASSES = 4


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_out(items: DataFrame, amount: Column, weight: Column, cap: Column, within: list[str], name: str) -> DataFrame:
    """Split ``amount`` by weight, no item above its cap, what is cut off shared by the rest.

    The uncapped items all get the same amount per unit of weight.  With items sorted by
    cap per weight, that level follows from the running sums.  ``within`` names the
    columns of independent splits.
    """
    ordered = Window.partitionBy(*within).orderBy("_ratio")
    whole = Window.partitionBy(*within)
    return (
        items.withColumns({"_cap": cap.cast("double"), "_weight": weight.cast("double"), "_amount": amount.cast("double")})
        .withColumn("_ratio", F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).otherwise(0.0))
        .withColumn("_level", F.try_divide(
            F.col("_amount") - F.sum("_cap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_cap"),
            F.sum("_weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(whole))
        .withColumn(name, F.coalesce(F.least(F.col("_cap"), F.col("_level") * F.col("_weight")), F.col("_cap")))
        .drop("_cap", "_weight", "_amount", "_ratio", "_level")
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` of every source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share out all
    words.  The table has one row per source, so its global order is cheap.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = sources.withColumn("_total", F.sum("source_size").over(everything)).withColumn(
        "_share", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    return share_out(sources, F.col("_total"), F.col("_share"), max_copies * F.col("source_size"), [], "target").drop("_total", "_share")


def _draw(doc_id: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the id and the seed only."""
    return (F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's plan, whole copies and rank from 0 to 1; low ranks are taken first."""
    copies = F.aggregate(
        "levels", F.lit(0.0), lambda found, level: F.when(level["level"] == F.col("preference"), level["copies"]).otherwise(found))
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("part")) / F.col("part")
    return (
        rows.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")))
        .drop("plan_source").withColumn("copies", copies)
        .withColumn("whole", F.floor("copies")).withColumn("part", F.col("copies") - F.col("whole"))
        .withColumn("rank", F.when(F.col("part") > 0, odds / (1 + odds)))
    )


def _taken_in(passes: Column) -> Column:
    """Whether a ranked row was taken in one of the passes."""
    return F.coalesce(F.exists(passes, lambda p: (F.col("size") <= p["gap"]) & (F.col("rank") < p["cut"])), F.lit(False))


def _next_pass(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The plan with one more pass: up to which rank documents fit into the words still open.

    Sums by source and bin of ranks show in which bin the words run out; only that
    bin's rows are sorted and added up one by one.
    """
    open_rows = (
        _ranked(rows, plan).where((F.col("rank").isNotNull()) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_taken_in(F.col("passes")))
        .select("source", "gap", "size", "rank", F.floor(F.col("rank") * RANK_BINS).alias("bin"))
    )
    by_bin = Window.partitionBy("source").orderBy("bin")
    bins = (
        open_rows.groupBy("source", "gap", "bin").agg(F.sum("size").alias("words"))
        .withColumn("reached", F.sum("words").over(by_bin))
    )
    full = bins.where(F.col("reached") > F.col("gap")).groupBy("source").agg(
        F.min_by(F.struct("bin", (F.col("reached") - F.col("words")).alias("before")), "bin").alias("last"))
    last = full.select(F.col("source").alias("full_source"), "last.*")
    reached = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cuts = (
        open_rows.join(last.withColumnRenamed("bin", "full_bin"), F.col("source").eqNullSafe(F.col("full_source")) & (F.col("bin") == F.col("full_bin")))
        .withColumn("reached", reached)
        .groupBy("source").agg(
            F.min(F.when(F.col("reached") > F.col("gap"), F.col("rank"))).alias("cut"),
            F.coalesce(F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))), F.max("before")).alias("filled"))
        .select(F.col("source").alias("cut_source"), "cut", "filled")
    )
    # Where no bin runs full, every open document fits.
    all_fit = bins.groupBy("source").agg(F.max("reached").alias("all_words")).withColumnRenamed("source", "all_source")
    return (
        plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .join(all_fit, F.col("source").eqNullSafe(F.col("all_source")), "left")
        .withColumn("passes", F.concat("passes", F.array(F.struct("gap", F.coalesce("cut", F.lit(2.0)).alias("cut")))))
        .withColumn("gap", F.col("gap") - F.coalesce("filled", "all_words", F.lit(0)))
        .select(plan.columns)
    )


def plan_mix(rows: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """How each source is mixed, from rows of ``source, size, preference, draw``.

    One row per source: its size and target, the expected copies at each preference,
    and the passes of the sample.  A source's target is shared out among its documents by
    size times preference.  The passes leave less open than the smallest document that
    did not fit, at most a small part of one document.
    """
    targets = source_targets(rows, weights, max_copies)
    levels = rows.groupBy("source", "preference").agg(F.sum("size").alias("words"))
    levels = levels.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    levels = share_out(levels, F.col("target"), F.col("words") * F.col("preference"), max_copies * F.col("words"), ["source"], "level_target")
    copies = F.least(F.lit(float(max_copies)), F.coalesce(F.try_divide("level_target", "words"), F.lit(0.0)))
    plan = (
        levels.withColumn("copies", copies).groupBy("source").agg(
            F.first("source_size").alias("source_size"), F.first("target").alias("target"),
            F.collect_list(F.struct(F.col("preference").alias("level"), "copies")).alias("levels"),
            (F.first("target") - F.sum(F.floor("copies") * F.col("words"))).alias("gap"))
        .withColumn("passes", F.array().cast("array<struct<gap:double,cut:double>>"))
    )
    plan = materialize(plan, "source-mix")
    for _ in range(FILLING_PASSES):
        plan = materialize(_next_pass(rows, plan), "source-mix")
    return plan


def mix_sources(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int = 11, **shares) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: the id, ``size`` (words), ``source_size``, ``target`` and
    ``copies``.  Documents under 50 words are taken half as readily as others.  Empty and
    null texts have size 0; whether they are taken changes no word count, and they are not.
    Rows that repeat an id are taken or left together.  Null ids and sources are values
    like any other.
    """
    size = count_words(F.col(text_col))
    rows = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), _draw(F.col(id_col), seed).alias("draw"))
        .withColumn("preference", F.when(F.col("size") < 50, 0.5).otherwise(1.0)),
        "document-sizes",
    )
    chosen = _ranked(rows, plan_mix(rows, **shares))
    copies = F.when(F.col("size") > 0, F.col("whole") + _taken_in(F.col("passes")).cast("bigint")).otherwise(0)
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it, all columns kept."""
    copies = mix_sources(docs, id_col, text_col, source_col, **options).where("copies > 0")
    copies = copies.groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("copies"))
    return (
        docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_own"))
        .join(copies, F.col("_own").eqNullSafe(F.col("_id")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
    )
