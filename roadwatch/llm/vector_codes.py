"""Compressing vectors to four bytes by product quantisation.

Vectors become integers and are cut into parts; every part position has a codebook of
up to 256 entries, improved by Lloyd's rounds.  Distances are exact integers, so results
do not depend on how rows lie over tasks.

Between rounds the assigned entry of every part and its exact distance are stored.  A part
whose entry did not move is compared with the moved entries only, since its distance to
all others is unchanged; a part whose entry moved is compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import discard, materialize

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Larger components are left out: squared distances must fit a long.
MAX_COMPONENT = 1 << 17
# Components packed into one row, which bounds a task's memory whatever the vectors' length.
BLOCK_COMPONENTS = 1 << 20

Codebook = np.ndarray
_PACKED = "rows {rows}, vectors binary, codes binary, distances binary"


def part_slices(width: int) -> list[slice]:
    """Consecutive parts of a vector, equal where the width can be divided by their number."""
    return [slice(width * i // PARTS, width * (i + 1) // PARTS) for i in range(PARTS)]


def squared_distances(vectors: np.ndarray, book: Codebook) -> np.ndarray:
    """Exact squared distances of every vector to every entry."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(book).max(initial=0))
    # Below 2^53 floating-point sums of integers are exact, and their products much faster.
    exact = np.float64 if 4 * float(largest) ** 2 * max(vectors.shape[1], 1) < 1 << 53 else np.int64
    a, b = vectors.astype(exact), book.astype(exact)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def reassign(vectors: np.ndarray, codes: np.ndarray, distances: np.ndarray, book: Codebook, moved: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` up to date after the entries flagged in ``moved`` changed.

    Of equally near entries the lowest index is taken.
    """
    lost = moved[codes]
    if lost.any():
        found = squared_distances(vectors[lost], book)
        codes[lost], distances[lost] = found.argmin(1), found.min(1)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        kept = np.flatnonzero(~lost)
        found = squared_distances(vectors[kept], book[active])
        entry, distance = active[found.argmin(1)], found.min(1)
        nearer = (distance < distances[kept]) | ((distance == distances[kept]) & (entry < codes[kept]))
        codes[kept[nearer]], distances[kept[nearer]] = entry[nearer], distance[nearer]


def _unpack(block: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(block["vectors"], np.int32).reshape(-1, width)
    codes = np.frombuffer(block["codes"], np.uint8).reshape(-1, PARTS).copy()
    return vectors, codes, np.frombuffer(block["distances"], np.int64).reshape(-1, PARTS).copy()


def _blocks(kept: DataFrame, width: int) -> DataFrame:
    """Many vectors to a row, as integers; no entry is assigned yet."""
    rows = kept.schema["row"].dataType.simpleString()
    n_rows = max(1, BLOCK_COMPONENTS // max(width, 1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, n_rows):
                part = batch.slice(start, n_rows)
                n = part.num_rows
                vectors = np.floor(part.column("vector").flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int32)
                row = part.column("row")
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), row),
                    *(pa.array([data], pa.binary()) for data in (vectors.tobytes(), bytes(n * PARTS), bytes(n * PARTS * 8))),
                ], ["rows", "vectors", "codes", "distances"])

    return kept.mapInArrow(pack, _PACKED.format(rows=f"array<{rows}>"))


def _assign(blocks: DataFrame, width: int, books: list[Codebook], moved: list[np.ndarray]) -> DataFrame:
    slices = part_slices(width)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for block in batch.select(["vectors", "codes", "distances"]).to_pylist():
                vectors, codes, distances = _unpack(block, width)
                for i, part in enumerate(slices):
                    code = codes[:, i].astype(np.int64)
                    reassign(vectors[:, part], code, distances[:, i], books[i], moved[i])
                    codes[:, i] = code
                packed.append((block["vectors"], codes.tobytes(), distances.tobytes()))
            columns = [pa.array(column, pa.binary()) for column in zip(*packed, strict=True)] if packed else [pa.array([], pa.binary())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("rows"), *columns], ["rows", "vectors", "codes", "distances"])

    return blocks.mapInArrow(update, blocks.schema)


def _means(blocks: DataFrame, width: int, books: list[Codebook]) -> list[Codebook]:
    """The entries moved to the floor of the mean of their parts; unused ones stay.

    Tasks add up their own parts, so a shuffle carries one row for each entry and
    component of a task, and the driver receives one codebook.
    """
    slices = part_slices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for block in batch.to_pylist():
                vectors, codes, _ = _unpack(block | {"distances": b""}, width)
                for i, part in enumerate(slices):
                    order = np.argsort(codes[:, i], kind="stable")
                    used, starts, counts = np.unique(codes[order, i], return_index=True, return_counts=True)
                    if len(used):
                        sums[i][used, :-1] += np.add.reduceat(vectors[order, part].astype(np.int64), starts, axis=0)
                        sums[i][used, -1] += counts
        for i, total in enumerate(sums):
            entry, at = np.nonzero(np.repeat(total[:, -1:] > 0, total.shape[1], axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), i)), pa.array(entry), pa.array(at), pa.array(total[entry, at])], ["part", "entry", "at", "total"])

    totals = blocks.select("vectors", "codes").mapInArrow(add, "part bigint, entry bigint, at bigint, total bigint")
    sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
    for part, entry, at, total in totals.groupBy("part", "entry", "at").agg(F.sum("total")).collect():
        sums[part][entry, at] = total
    return [np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book) for total, book in zip(sums, books, strict=True)]


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimals."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_col: str, vector_col: str, carried: tuple[str, ...] = ()) -> tuple[DataFrame, list[Codebook]]:
    """Codes and errors of all usable vectors, and the codebooks that the codes point into.

    Returns one row per usable vector with its id, the ``carried`` columns, ``code``
    (``binary``, one entry index per part) and ``error`` (``bigint``, squared distances summed
    over parts, in units of 1/1024).  Codebooks start as the parts of the vectors with the
    lowest ids; among equal ids the smaller vector comes first.

    Left out are null and empty vectors and those with null, infinite or NaN components, with
    components beyond 131,072, or with another length than the vector of the lowest id.
    Repeated rows and ids are kept.  Without a usable vector the result is empty.
    """
    value = F.col(vector_col)
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_COMPONENT))
    kept = vectors.where(value.isNotNull() & usable).select(
        F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate((id_col, *carried)))).alias("row"), value.alias("vector"))
    in_order = (F.asc_nulls_last("row.c0"), "vector")
    first = kept.orderBy(*in_order).limit(1).collect()
    width = len(first[0]["vector"]) if first else 0
    kept = kept.where(F.size("vector") == width)
    start = np.array([row["vector"] for row in kept.orderBy(*in_order).limit(ENTRIES).select("vector").collect()])
    start = np.floor(start.reshape(len(start), width).astype(np.float64) * SCALE).astype(np.int64)
    books = [start[:, part] for part in part_slices(width)]
    moved = [np.ones(len(book), bool) for book in books]

    blocks = materialize(_blocks(kept, width), "vector-blocks")
    for _ in range(ROUNDS):
        before, blocks = blocks, materialize(_assign(blocks, width, books, moved), "vector-blocks")
        discard(before)
        means = _means(blocks, width, books)
        moved = [(new != old).any(1) for new, old in zip(means, books, strict=True)]
        books = means

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch.column("rows"), batch.select(["vectors", "codes", "distances"]).to_pylist(), strict=True):
                _, codes, distances = _unpack(block, width)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(distances.sum(1))], ["row", "code", "error"])

    found = _assign(blocks, width, books, moved).mapInArrow(unpack, f"row {kept.schema['row'].dataType.simpleString()}, code binary, error bigint")
    names = [F.col(f"row.c{i}").alias(c) for i, c in enumerate((id_col, *carried))]
    return found.select(*names, "code", "error"), books
