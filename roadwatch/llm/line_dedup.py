"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Equal lines are found by hash.  Near-equal lines are found by MinHash: a line is cut
into character shingles, each is hashed, and bands are formed from the lowest and the
highest hashes, so that lines which share most shingles share a band.  Lines of a
band are compared by the exact Jaccard similarity of all their character 5-grams,
matches are joined into components by distributed union-find, and of each component
the first line stays.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.similar_sets import complete_groups, first_pairs, similar_pairs
from roadwatch.session import discard, materialize

# Shorter lines are removed only as exact copies: one character is a large part of them.
MIN_FUZZY_CHARS = 20
MIN_SIMILARITY = 0.8
# Bands take 3 of the 4 lowest and 3 of the 4 highest hashes.  They are named by their end only,
# since an edit moves the hashes that two lines share to other positions.
BAND_CHOICE, BAND_ROWS = 4, 3
N_BANDS = 2 * comb(BAND_CHOICE, BAND_ROWS)
# Texts with longer stretches between spaces are in scripts without spaces.
MAX_SHINGLE_CHARS = 24
_GRAMS = r"(?s)(?=(.{5}))"


def _grams(line: Column) -> Column:
    """All character 5-grams of a line, in lower case."""
    return F.regexp_extract_all(F.lower(line), F.lit(_GRAMS), F.lit(1))


def line_bands(line: Column) -> Column:
    """The band keys of a line (``array<bigint>``).

    Shingles are the stretches between spaces, or all 5-grams where spaces are rare.
    The hashes of short ones, which most lines share, are moved towards zero and so
    away from both ends of the sorted hashes.
    """
    def ranked(shingle: Column) -> Column:
        shift = F.lit(8).cast("int") / (F.octet_length(shingle) + 1)
        return F.call_function("shiftright", F.xxhash64(shingle), shift.cast("int"))

    def ranks(shingles: Column) -> Column:
        return F.sort_array(F.array_distinct(F.transform(shingles, ranked)))

    def bands_of(ranks_there: Column) -> Column:
        ends = ([F.try_element_at(ranks_there, F.lit(sign * (i + 1))) for i in range(BAND_CHOICE)] for sign in (1, -1))
        return F.array(*(F.xxhash64(F.lit(end), *hashes) for end, there in enumerate(ends) for hashes in combinations(there, BAND_ROWS)))

    words = F.split(F.lower(line), " ")
    spaced = F.length(line) <= MAX_SHINGLE_CHARS * F.size(words)
    # The ranks are worked out once, as the only element of an array.
    return F.flatten(F.transform(F.array(F.when(spaced, ranks(words)).otherwise(ranks(_grams(line)))), bands_of))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, at, hash, line`` of every line with more than white space."""
    return (
        docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n", -1)).alias("at", "line"))
        .where(F.col("line").rlike(r"\S")).select("id", "at", F.xxhash64("line").alias("hash"), "line")
    )


def _shared_bands(lines: DataFrame) -> DataFrame:
    """``id, band, n, order``: the bands that several different lines share, of each line once.

    Equal lines are merged first.  Each band key then travels once, and those of one line,
    which are most, are not written.
    """
    keys = [f"band_{i}" for i in range(N_BANDS)]
    long_enough = lines.where(F.length("line") >= MIN_FUZZY_CHARS).select("hash", line_bands(F.col("line")).alias("bands"))
    once = long_enough.select("hash", *(F.get("bands", F.lit(i)).alias(key) for i, key in enumerate(keys))).groupBy("hash").agg(
        *(F.first(key).alias(key) for key in keys))
    bands = once.select(F.col("hash").alias("id"), F.explode(F.array_distinct(F.array(*keys))).alias("band"))
    shared = bands.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1")
    return materialize(shared.select("band", "id", "n", F.lit(0).alias("order")), "shared-line-bands")


def _line_texts(docs: DataFrame, id_col: str, text_col: str, lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hash, line`` for the given hashes, each read from the first document that has the line."""
    places = lines.join(hashes, "hash", "left_semi").groupBy("hash").agg(F.min(F.struct("id", "at")).alias("first"))
    wanted = places.groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct("first.at", "hash")).alias("wanted"))
    texts = docs.select(F.col(id_col).alias("id"), F.split(text_col, "\n", -1).alias("lines"))
    found = texts.join(wanted, "id").select("lines", F.explode("wanted").alias("one"))
    # Rows that repeat an id can hold another line at the same place.
    return (
        found.select("one.hash", F.get("lines", F.col("one.at")).alias("line"))
        .where(F.xxhash64("line") == F.col("hash")).dropDuplicates(["hash"])
    )


def similar_lines(docs: DataFrame, id_col: str, text_col: str, lines: DataFrame) -> DataFrame:
    """``node, component``: hashes of different lines, joined where their 5-gram sets have at least the least similarity.

    All lines that share a band are compared, or belong together already.
    """
    shared = _shared_bands(_lines(docs, id_col, text_col))
    pairs = materialize(first_pairs(shared), "line-pairs")

    def grams_of(ids: DataFrame) -> DataFrame:
        return _line_texts(docs, id_col, text_col, lines, ids.select(F.col("id").alias("hash"))).select(
            F.col("hash").alias("id"), F.array_distinct(F.transform(_grams(F.col("line")), lambda gram: F.hash(gram))).alias("cells"))

    grams = materialize(grams_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()), "line-grams")
    # Every line that shares a band is in one of these pairs.
    groups = complete_groups(similar_pairs(pairs, grams, MIN_SIMILARITY), shared, lambda ids: grams.join(ids, "id", "left_semi"), MIN_SIMILARITY)
    discard(shared, pairs, grams)
    return groups


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, a line elsewhere.

    Of each group of equal and similar lines, the one with the least id and, within it,
    the first place stays.  Returns one row per input row with all its columns, the text
    without its repeated lines, and ``removed_lines`` (``bigint``).  Texts that lose no line
    stay as they are, null stays null.  Lines of white space always stay; lines under 20
    characters go only as exact copies.  Rows that repeat an id and a text count as one
    document and lose the same lines.
    """
    lines = materialize(_lines(docs, id_col, text_col).drop("line"), "lines")
    groups = similar_lines(docs, id_col, text_col, lines)
    grouped = lines.join(groups, F.col("hash") == F.col("node"), "left").select(
        "id", "at", "hash", F.coalesce("component", "hash").alias("group"))
    first = grouped.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = (
        grouped.join(first, "group").where(F.struct("id", "at") != F.col("first"))
        .groupBy("id").agg(F.collect_set(F.xxhash64("at", "hash")).alias("gone"))
    )
    # The input's columns travel as one, so that none can clash with those added here.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains("gone", F.xxhash64(at, F.xxhash64(line))))
    found = (
        rows.join(gone, F.col("row")[id_col] == F.col("id"), "left")
        .withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
        .withColumn("removed", F.coalesce(F.size(F.split(text, "\n", -1)) - F.size("kept"), F.lit(0)).cast("bigint"))
    )
    shortened = F.when(F.col("removed") > 0, F.array_join("kept", "\n")).otherwise(text)
    return found.select(
        *((shortened if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"),
        F.col("removed").alias("removed_lines"))
