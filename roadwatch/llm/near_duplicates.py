"""Grouping near-duplicate documents by DartMinHash.

A document is the weighted set of its five-word shingles.  Every shingle owns a
region as wide as its count, into which hashed darts are thrown; each dart has a rank
and belongs to one coordinate of the signature, and the earliest dart of a coordinate
stays.  Only the few darts below a rank limit are ever computed, so a long
document costs little more than reading it.  Documents that agree on a band of
coordinates are compared exactly, and matches are joined into groups.  Texts that share
a template without being copies do not hide the copies among them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.columns import text_function
from roadwatch.llm.similar_sets import complete_groups, first_pairs, similar_pairs
from roadwatch.session import discard, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At similarity 0.8, one of 21 bands of 6 agrees with a chance of 0.998.
BANDS, BAND_ROWS = 21, 6
COORDINATES = BANDS * BAND_ROWS

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit values (splitmix64's finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2^64, extended as longer texts come."""

    def __init__(self, base: int):
        self._base, self._powers = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self._powers) < n:
            step = np.uint64(pow(self._base, len(self._powers), 1 << 64))
            self._powers = np.concatenate([self._powers, self._powers * step])
        return self._powers[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def shingle_cells(text: str) -> np.ndarray:
    """One hash for every shingle and occurrence, so that common cells are common weight.

    Words are runs without white space, in lower case.  A text of fewer than five words
    is one shingle; a text without words has none.
    """
    data = b" ".join(text.lower().encode().split())
    if not data:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(codes == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(codes)]])
    width = min(SHINGLE_WORDS, len(starts))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * _UP.first(len(codes)))])
    starts, ends = starts[: len(starts) + 1 - width], ends[width - 1 :]
    hashes = np.sort(_mixed((sums[ends] - sums[starts]) * _DOWN.first(len(codes))[starts]))
    repeated = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    if len(repeated):
        places = np.arange(len(hashes))
        firsts = places.copy()
        firsts[repeated] = 0
        hashes = _mixed(hashes + (places - np.maximum.accumulate(firsts)).astype(np.uint64) * _GOLDEN)
    return hashes


def dart_signature(cells: np.ndarray) -> np.ndarray:
    """The earliest dart of every coordinate, over all cells of a document.

    Darts hit a cell as a Poisson process in rank, each at a random coordinate.  The
    limit leaves a coordinate without a dart about once in 150 documents; then it doubles.
    """
    limit = (math.log(COORDINATES) + 5) / len(cells)
    while True:
        signature, hit = np.zeros(COORDINATES, np.uint64), np.zeros(COORDINATES, bool)
        steps = max(1, int(COORDINATES * limit)) if len(cells) < 200 else 1
        live, reached, thrown, found = cells, np.zeros(len(cells)), 0, []
        while len(live):
            turns = np.arange(thrown + 1, thrown + steps + 1, dtype=np.uint64) * _GOLDEN
            darts = _mixed(live[:, None] + turns[None, :])
            waits = -np.log(((darts >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / COORDINATES
            ranks = reached[:, None] + np.cumsum(waits, axis=1)
            early = ranks < limit
            found.append((ranks[early], darts[early]))
            on = early[:, -1]
            live, reached, thrown = live[on], ranks[on, -1], thrown + steps
        ranks, darts = (np.concatenate(part) for part in zip(*found, strict=True))
        darts = _mixed(darts[np.argsort(-ranks)] + np.uint64(1))
        coordinates = (darts % np.uint64(COORDINATES)).astype(np.int64)
        # Of several darts at one coordinate the last assigned stays: the one of lowest rank.
        signature[coordinates], hit[coordinates] = darts, True
        if hit.all():
            return signature
        limit *= 2


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band of the signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * _GOLDEN + row)
    return keys.view(np.int64)


def _bands(text: Column) -> Column:
    def make():
        def each(value: str | None) -> np.ndarray | None:
            cells = shingle_cells(value or "")
            return band_keys(dart_signature(cells)) if len(cells) else None

        return each

    return text_function(make, "array<bigint>", pa.list_(pa.int64()))(text)


def _cells(text: Column) -> Column:
    return text_function(lambda: lambda value: shingle_cells(value or "").view(np.int64), "array<bigint>", pa.list_(pa.int64()))(text)


def _shared_bands(texts: DataFrame) -> DataFrame:
    """``id, band, n, order``: the bands that several different texts share.

    Copies that were edited in different places resemble their original more than each
    other.  The original shares bands with most of them, so it comes first in a band.
    """
    bands = texts.groupBy("content").agg(F.first("bands").alias("bands")).select(F.col("content").alias("id"), F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(bands.join(shared, "band"), "shared-bands")
    weights = shared.groupBy("id").agg((-F.sum("n")).alias("order"))
    return materialize(shared.join(weights, "id"), "ordered-bands")


def _grouped_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, content, group`` of every row: the hash of its text and of its group, null for texts without words."""
    texts = materialize(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), _bands(F.col(text_col)).alias("bands")),
        "text-bands")
    worded = texts.where("bands is not null")
    shared = _shared_bands(worded)
    pairs = materialize(first_pairs(shared), "text-pairs")
    contents = pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()
    # Each text is read from one of its documents, so a large group of copies is not moved.
    places = worded.select("id", "content").join(contents, "content", "left_semi").groupBy("content").agg(F.min("id").alias("id"))
    sources = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cells = materialize(
        sources.join(places, "id").where(F.xxhash64("text") == F.col("content")).dropDuplicates(["content"])
        .select(F.col("content").alias("id"), _cells(F.col("text")).alias("cells")), "text-cells")
    groups = complete_groups(
        similar_pairs(pairs, cells, MIN_SIMILARITY), shared, lambda ids: cells.join(ids, "id", "left_semi"), MIN_SIMILARITY)
    discard(shared, pairs, cells)
    return texts.join(groups, F.col("content") == F.col("node"), "left").select(
        "id", "content", F.when(F.col("bands").isNotNull(), F.coalesce("component", "content")).alias("group"))


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The group of every document: one row per input row with its id and ``class_id``.

    ``class_id`` is the least id of the group.  Equal texts belong together, and so do texts
    whose weighted Jaccard similarity of five-word shingles is 0.8 or more, also over
    several steps.  Null texts and texts without words are alone: their class is their own
    id.  Rows that repeat an id are treated like other rows; null ids come last.
    """
    texts = _grouped_texts(docs, id_col, text_col)
    grouped = texts.where("group is not null")
    least = grouped.groupBy("group").agg(F.min("id").alias("class_id"), F.count("*").alias("n"))
    several = grouped.join(least.where("n > 1"), "group").select("id", "class_id")
    alone = least.where("n = 1").select(F.col("class_id").alias("id"), "class_id")
    wordless = texts.where("group is null").select("id", F.col("id").alias("class_id"))
    return several.unionByName(alone).unionByName(wordless).withColumnRenamed("id", id_col)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group the row with the least id, with all its columns.

    Rows are told apart by id and text, so a text that shares its id with a removed one stays.
    Of rows equal in both, one stays.  Null texts and texts without words all stay.
    """
    grouped = materialize(_grouped_texts(docs, id_col, text_col).where("group is not null"), "grouped-texts")
    row = F.struct(F.isnull("id").alias("no_id"), "id", "content")
    first = grouped.groupBy("group").agg(F.min(row).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = grouped.join(first, "group").select("id", "content", row.eqNullSafe(F.col("first")).alias("is_first"))
    dropped = again.where("not is_first").select("id", "content").distinct()

    def same(found: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(found["id"]) & (F.xxhash64(docs[text_col]) == found["content"])

    kept = docs.join(dropped, same(dropped), "left_anti")
    repeated = again.where("is_first").groupBy("id", "content").agg(F.count("*").alias("n")).where("n > 1").select("id", "content")
    if repeated.isEmpty():
        return kept
    one = docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, same(repeated), "left_anti").unionByName(one)
