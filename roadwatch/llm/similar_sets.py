"""Grouping sets by Jaccard similarity, once bands have brought likely partners together.

Every set of a band is first compared with two others, which joins the copies of one
original at little cost.  Then only sets of different groups are compared: all of them in a
band of few sets, and in a crowded band all similar pairs are found exactly.  There each set
is described by how it differs from a typical one, which bands with sets in common share.  Two sets that are not both
similar to that one can only be similar when they share about half of these differences, so
sets that have merely a template in common never meet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.session import discard, materialize

# Bands with more sets than this are crowded.
FEW = 16
# With two partners each, all sets of such a band have been compared.
_SETTLED = 3
# A set's sketch is this many 64-bit words, in which each member flips one bit.
_WORDS = 8
# So many frequent differences around a centre are tried last.
_USUAL = 1_000
# How often bands that have a set in common take over the more typical centre.
_TURNS = 2
# Products of sizes and similarities are rounded; a pair too many is compared, none is missed.
_ROUNDING = 1e-6


def first_pairs(members: DataFrame) -> DataFrame:
    """``a, b``: each set of a band (``id, band, order``) with the first set of the band and the one before it."""
    in_band = Window.partitionBy("band").orderBy("order", "id")
    partners = F.array_compact(F.array(F.first("id").over(in_band), F.lag("id").over(in_band)))
    return members.select(F.col("id").alias("a"), partners.alias("partners")).select("a", F.explode("partners").alias("b")).where("a != b").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets (``id, cells``) have at least the similarity ``least``."""
    common = F.size(F.array_intersect("cells_a", "cells_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("cells").alias("cells_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("cells").alias("cells_b")), "b")
        .where(common >= least * (F.size("cells_a") + F.size("cells_b") - common)).select("a", "b")
    )


def _tolerance(least: float) -> float:
    """Similar sets differ by at most this share of their summed sizes."""
    return (1 - least) / (1 + least)


def _from_centres(centred: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, centre, size, centre_size, cells``: the members that only the set or only its centre has."""
    centres = sets.select(F.col("id").alias("centre"), F.col("cells").alias("centre_cells"))
    apart = F.concat(F.array_except("cells", "centre_cells"), F.array_except("centre_cells", "cells"))
    return centred.where("id != centre").join(sets, "id").join(centres, "centre").select(
        "id", "centre", F.size("cells").alias("size"), F.size("centre_cells").alias("centre_size"), apart.alias("cells"))


def _is_near(least: float) -> Column:
    """Whether a set and its centre have at least the similarity ``least``."""
    common = (F.col("size") + F.col("centre_size") - F.size("cells")) / 2
    return common >= least * (F.col("size") + F.col("centre_size") - common)


def _usual_members(sets: DataFrame) -> DataFrame:
    """``centre, usual``: differences that many sets around a centre have, from rare to frequent.

    They only say in which order differences are tried, so an eighth of the sets is counted and the list is bounded.
    """
    some = sets.where(F.pmod(F.xxhash64("id"), F.lit(8)) == 0).select("centre", F.explode("cells").alias("cell"))
    often = some.groupBy("centre", "cell").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("centre").orderBy(F.desc("n"), "cell"))
    first = often.withColumn("place", place).where(F.col("place") <= _USUAL)
    return first.groupBy("centre").agg(F.sort_array(F.collect_list(F.struct("n", "cell"))).alias("usual")).select("centre", F.col("usual.cell").alias("usual"))


def _sketch(cells: Column) -> Column:
    """``_WORDS`` 64-bit words in which every member flips one bit."""
    def word(i: int) -> Column:
        def flipped(bits: Column, cell: Column) -> Column:
            place = F.pmod(F.xxhash64(cell), F.lit(64 * _WORDS)).cast("int")
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64)
            return F.when(F.shiftright(place, 6) == i, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(cells, F.lit(0).cast("bigint"), flipped)

    return F.array(*map(word, range(_WORDS)))


def _rare_members(sets: DataFrame, least: float) -> DataFrame:
    """The differences from their centre (``cell``) by which sets of different groups can meet.

    ``sets`` are those of ``_from_centres`` with their ``group``; sets without a centre (``id, group, cells``) differ
    from an empty one.  Differences are ordered, those that many sets have last.  Similar sets have at least half their
    summed ``excess`` in common, so the first common difference leaves that many (``behind``) from it on in both, and
    only the first differences of a set need to be looked at.  Of two similar sets of different groups, one at least is
    ``far`` from the centre; the other has the first common difference where it ``leads``.
    """
    share = _tolerance(least)
    if "centre" not in sets.columns:
        sets = sets.withColumns({"centre": F.lit(0), "size": F.size("cells"), "centre_size": F.lit(0)})
    groups = sets.groupBy("centre", "group").agg(F.count("*").alias("n"))
    mixed = groups.groupBy("centre").agg(F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n")
    around = sets.join(mixed, "centre").join(_usual_members(sets.join(mixed, "centre", "left_semi")), "centre", "left")
    usual = F.coalesce("usual", F.array().cast(sets.schema["cells"].dataType))
    n_cells, excess = F.size("cells"), F.size("cells") - share * F.col("size")
    enough = (excess + share * F.col("centre_size")) / 2 - _ROUNDING
    at_least = excess - share / least * F.col("size") - _ROUNDING
    n_first = F.floor(n_cells - F.when(_is_near(least), F.greatest(at_least, enough)).otherwise(at_least)).cast("int") + 1
    ordered = F.concat(F.array_except(F.sort_array("cells"), usual), F.array_intersect(usual, "cells"))
    one = F.struct(
        "id", "group", "size", (F.col("group") == F.col("largest.group")).alias("in_largest"), (~_is_near(least)).alias("far"),
        n_cells.alias("n_cells"), excess.alias("excess"), enough.alias("enough"))
    firsts = materialize(
        around.select("centre", one.alias("one"), _sketch(F.col("cells")).alias("sketch"), F.slice(ordered, 1, F.greatest(n_first, F.lit(0))).alias("cells")),
        "first-differences")
    members = firsts.select("centre", "one", "sketch", F.posexplode("cells").alias("at", "cell"))
    shared = (
        members.groupBy("centre", "cell").agg(F.min("one.group").alias("low"), F.max("one.group").alias("high"))
        .where("low != high").select("centre", "cell")
    )
    behind = F.col("one.n_cells") - F.col("at")
    front = materialize(
        members.join(shared, ["centre", "cell"], "left_semi").select(
            "centre", "cell", "one.id", "one.group", "one.size", "one.in_largest", "one.far", (behind >= F.col("one.enough")).alias("leads"),
            "one.excess", behind.alias("behind"), "sketch"),
        "rare-members")
    discard(firsts)
    return front


def _all_pairs(front: DataFrame, least: float) -> DataFrame:
    """``a, b``: every pair of sets of different groups that can be similar enough.

    Within the largest group around a centre nothing is joined, and pairs that differ too much are left out while
    joining: every bit in which two sketches differ stands for a member that only one of the sets has.
    """
    def meet(far: DataFrame, other: DataFrame) -> DataFrame:
        a, b = far.where("far").alias("a"), other.where("leads").alias("b")
        differing = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(_WORDS))
        return a.join(b, (F.col("a.centre") == F.col("b.centre")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.group") != F.col("b.group"))
                      & (F.least("a.behind", "b.behind") >= (F.col("a.excess") + F.col("b.excess")) / 2 - _ROUNDING)
                      & (differing <= _tolerance(least) * (F.col("a.size") + F.col("b.size")) + _ROUNDING)
                      ).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))

    return meet(front.where("not in_largest"), front).union(meet(front.where("in_largest"), front.where("not in_largest"))).distinct()


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with an ``id`` and their ``group``; a set without links is its own group."""
    return members.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component")


def _open_rows(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, band, n, group`` of the bands that hold several groups."""
    grouped = _with_groups(members.select("id", "band", "n"), groups)
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return materialize(grouped.join(mixed, "band", "left_semi"), "unsettled-sets")


def _pairs_in_few(rows: DataFrame) -> DataFrame:
    """``a, b``: all sets of different groups in each band."""
    before = Window.partitionBy("band").orderBy("id").rowsBetween(1 - FEW, -1)
    met = rows.withColumn("others", F.collect_list(F.struct("id", "group")).over(before))
    others = F.explode(F.filter("others", lambda other: other["group"] != F.col("group"))).alias("other")
    return met.select(F.col("id").alias("a"), others).select("a", F.col("other.id").alias("b")).distinct()


def _with_centres(rows: DataFrame) -> DataFrame:
    """``id, centre``: each set with a typical one for each of its bands, which meets the most sets in all bands.

    Bands with a set in common take the more typical of their centres, so that most sets have only one.
    """
    met = rows.groupBy("id").agg(F.sum("n").alias("met")).select("id", F.struct("met", "id").alias("centre"))
    for _ in range(_TURNS):
        centres = rows.join(met, "id").groupBy("band").agg(F.max("centre").alias("centre"))
        met = rows.join(centres, "band").groupBy("id").agg(F.max("centre").alias("centre"))
    centres = rows.join(met, "id").groupBy("band").agg(F.max("centre").alias("centre"))
    return rows.join(centres, "band").select("id", F.col("centre.id").alias("centre")).distinct()


def complete_groups(links: DataFrame, members: DataFrame, sets_of: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """``node, component`` after linking all similar sets that share a band.

    ``links`` (``a, b``) are the similar pairs among ``first_pairs``, ``members`` holds ``id, band, n`` (sets of the
    band), and ``sets_of`` returns ``id, cells`` for a table with the ids wanted.
    """
    groups = materialize(connected_components(links), "groups")

    def also(more: DataFrame) -> DataFrame:
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        joined = materialize(connected_components(known.union(more)), "groups")
        discard(groups)
        return joined

    rows = _open_rows(members.where(F.col("n") > _SETTLED), groups)
    pairs = materialize(_pairs_in_few(rows.where(F.col("n") <= FEW)), "unsettled-pairs")
    centred = materialize(_with_centres(rows.where(F.col("n") > FEW)), "centres")
    discard(rows)
    sets = materialize(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).union(centred.select("id")).distinct()), "unsettled-cells")
    apart = materialize(_from_centres(centred, sets), "differences")
    near = apart.where(_is_near(least)).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    groups = also(similar_pairs(pairs, sets, least).union(near))
    front = _rare_members(_with_groups(apart, groups), least)
    discard(pairs, centred, apart)
    if not front.isEmpty():
        groups = also(similar_pairs(_all_pairs(front, least), sets, least))
    discard(front, sets)
    return groups
