"""Aligning the tokens of two tokenizers over a corpus.

Where tokens of both end at the same byte, a text is cut into groups; tokens of one
group correspond.  How many documents hold a pair of token ids says which partner is a
token's usual one.

The pairs of a stretch of documents are stored as one compressed run, ordered by the first
tokenizer's id.  Only the runs' sums are shuffled: they are dealt out by that id, sorted and
merged into corpus counts, whose order also yields each id's most frequent partner.  The
counts then go back to the runs that hold the pair, where every document adds them up.
A pair that stands in every document is therefore moved once for each run.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.byte_bpe import SPLIT_PATTERN
from roadwatch.session import materialize

# Tokens of a run, which bounds the pairs that a task holds; a longer text is a run of its own.
RUN_TOKENS = 2_000_000


class _Vocabulary(NamedTuple):
    """Token bytes end to end with their bounds, and ids as text, each with one of four endings."""

    data: pa.Array
    lengths: np.ndarray
    names: pa.Array


def _vocabulary(tokens: list[bytes]) -> _Vocabulary:
    names = [f"{i}{ending}" for ending in ("", ",", "|", ";") for i in range(len(tokens))]
    return _Vocabulary(pa.array(tokens, pa.binary()), np.array([len(token) for token in tokens]), pa.array(names, pa.binary()))


def _joined(pieces: pa.Array) -> bytes:
    """The bytes of all pieces, end to end, as the array already holds them."""
    _, bounds, data = pieces.buffers()
    starts = np.frombuffer(bounds, np.int32)
    return data[starts[pieces.offset] : starts[pieces.offset + len(pieces)]].to_pybytes() if len(pieces) else b""


class Tokenizers:
    """A byte-level BPE tokenizer and a sentencepiece model; both name bytes in ways of their own.

    The first one's file must number its tokens in the order of their merges, as is usual.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        ids = {bytes(byte_of[c] for c in name): i for name, i in json.loads(byte_level)["model"]["vocab"].items()}
        # Same ids as the file's own library, in a sixth of the time.
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.second = second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = token
        self.first_tokens = _vocabulary(tokens)
        self.second_tokens = _vocabulary([
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(second.get_piece_size())])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of both tokenizers for every text; none where the tokens do not spell the text."""
        nothing = np.empty(0, np.int64)
        for text, b in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            a, b = np.array(self.first.encode_ordinary(f" {text}"), np.int64), np.array(b, np.int64)
            # Byte-level tokens always spell their text.
            same = text and _joined(self.second_tokens.data.take(pa.array(b))) == f" {text}".encode()
            yield (a, b) if same else (nothing, nothing)


class Aligned(NamedTuple):
    """The groups of one text: how many, their digest, and linked pairs of ids with their number of links."""

    n_groups: int
    groups_sha256: str
    a: np.ndarray
    b: np.ndarray
    links: np.ndarray


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of every group, in its order, and how often each stands there."""
    keys, counts = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def align(a: np.ndarray, b: np.ndarray, first: _Vocabulary, second: _Vocabulary) -> Aligned:
    """Cut the tokens of one text into groups where both tokenizers end a token, and link within groups."""
    ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)

    def names(ids: np.ndarray, group: np.ndarray, known: _Vocabulary, last: int) -> np.ndarray:
        ending = np.ones(len(ids), np.int64)
        ending[np.flatnonzero(np.diff(group, append=-1))] = last
        return ids + ending * len(known.lengths)

    said_b = names(b, group_b, second, 3)
    said_b[-1] = b[-1]
    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    parts = pa.concat_arrays([first.names.take(pa.array(names(a, group_a, first, 2))), second.names.take(pa.array(said_b))])
    digest = hashlib.sha256(_joined(parts.take(pa.array(order)))).hexdigest()

    in_a, id_a, times_a = _distinct(group_a, a)
    in_b, id_b, times_b = _distinct(group_b, b)
    sizes = np.bincount(in_b, minlength=len(cuts))
    each = sizes[in_a]
    left = np.repeat(np.arange(len(id_a)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + (np.cumsum(sizes) - sizes)[in_a[left]]
    keys, places = np.unique(id_a[left] << 32 | id_b[right], return_inverse=True)
    links = np.bincount(places, times_a[left] * times_b[right], len(keys)).astype(np.int64)
    return Aligned(len(cuts), digest, keys >> 32, keys & 0xFFFFFFFF, links)


_FIGURES = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"
_PAIR = np.dtype([("pair", np.int32), ("doc", np.int32), ("links", np.int64)])


def _runs(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """One row for each stretch of documents: their ids and figures, its distinct pairs and, packed, the pairs of each document."""
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"docs array<struct<id: {id_type}, {_FIGURES}>>, pairs array<bigint>, n_docs array<int>, records binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tokenizers(*files.value)
        first, second = known.first_tokens, known.second_tokens
        ids, figures, keys, owners, links, held = [], [], [], [], [], 0

        def run() -> pa.RecordBatch:
            pair = np.concatenate([np.empty(0, np.int64), *keys])
            distinct, places, n_docs = np.unique(pair, return_inverse=True, return_counts=True)
            records = np.empty(len(pair), _PAIR)
            records["pair"], records["doc"] = places, np.repeat(np.array(owners, np.int32), [len(k) for k in keys])
            records["links"] = np.concatenate([np.empty(0, np.int64), *links])
            records = records[np.argsort(places, kind="stable")]
            # Column by column, as equal values then stand together.
            packed = b"".join(records[name].tobytes() for name in _PAIR.names)
            columns = [pa.array(column, kind) for column, kind in zip(
                zip(*figures, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)]
            rows = pa.StructArray.from_arrays([pa.concat_arrays(ids), *columns], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), pa.array(distinct)),
                pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), pa.array(n_docs.astype(np.int32))),
                pa.array([zstandard.compress(packed)], pa.binary()),
            ], ["docs", "pairs", "n_docs", "records"])

        for batch in batches:
            # Few texts at a time, as the tokenizers' results take many times the texts' memory.
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                ids.append(part.column("id"))
                for a, b in known.encode([text or "" for text in part.column("text").to_pylist()]):
                    if len(a):
                        found = align(a, b, first, second)
                        keys.append(found.a << 32 | found.b)
                        owners.append(len(figures))
                        links.append(found.links)
                        figures.append((len(a), len(b), found.n_groups, int(found.links.sum()), found.groups_sha256))
                        held += len(a) + len(b)
                    else:
                        figures.append((0, 0, 0, 0, ""))
                if held >= RUN_TOKENS:
                    yield run()
                    ids, figures, keys, owners, links, held = [], [], [], [], [], 0
        if figures:
            yield run()

    return docs.mapInArrow(pack, schema)


def _pair_counts(runs: DataFrame) -> DataFrame:
    """``pair, count, is_best``: documents that hold a pair, and whether no partner of its first id has more."""
    held = runs.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("one")).select(F.col("one.pairs").alias("pair"), F.col("one.n_docs").alias("n"))
    counts = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.call_function("shiftright", "pair", F.lit(32)))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))


def align_documents(docs: DataFrame, id_col: str, text_col: str, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every text: one row per input row.

    Returns the id, ``n_a`` and ``n_b`` (tokens of each), ``n_groups``, ``n_links`` (pairs of tokens in
    the same group), ``n_best`` (links to the partner that most documents hold, ties included),
    ``count_sum`` (documents that hold the pair, over all links) and ``groups_sha256`` (of the
    ids of all groups).  The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``; texts are read with a space in front.

    Texts that are null or empty, or that a tokenizer does not keep byte by byte, have no
    tokens: zeros and an empty digest.  Repeated rows and ids are documents of their own.
    """
    def content(path: str | None, name: str) -> bytes:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = _runs(texts, content(byte_level_path, "byte_bpe_50k.json"), content(pieces_path, "piece_bpe_32k.model"))
    packed = materialize(runs.withColumn("run", F.expr("uuid()")), "pair-runs")
    counts = materialize(_pair_counts(packed), "pair-counts")
    places = packed.select("run", F.posexplode("pairs").alias("at", "pair"))
    returned = places.join(counts, "pair").groupBy("run").agg(F.collect_list(F.struct("at", "count", "is_best")).alias("counts"))
    id_type = texts.schema["id"].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows, found = batch.column("docs")[row].values, batch.column("counts")[row].values
                data = zstandard.decompress(batch.column("records")[row].as_py())
                n = len(data) // _PAIR.itemsize
                pair, doc = np.frombuffer(data, np.int32, 2 * n).reshape(2, n)
                links = np.frombuffer(data, np.int64, n, 8 * n)
                count, is_best = np.zeros(len(found or ()), np.int64), np.zeros(len(found or ()), bool)
                if found is not None:
                    at = found.field("at").to_numpy()
                    count[at], is_best[at] = found.field("count").to_numpy(), found.field("is_best").to_numpy(zero_copy_only=False)
                best, total = np.zeros((2, len(rows)), np.int64)
                np.add.at(best, doc, links * is_best[pair])
                np.add.at(total, doc, links * count[pair])
                columns = {name: rows.field(name) for name in ("id", "n_a", "n_b", "n_groups", "n_links")}
                columns |= {"n_best": pa.array(best), "count_sum": pa.array(total), "groups_sha256": rows.field("groups_sha256")}
                yield pa.RecordBatch.from_pydict(columns)

    whole = packed.select("run", "docs", "records").join(returned, "run", "left").select("docs", "records", "counts")
    return whole.mapInArrow(add_up, f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string").withColumnRenamed("id", id_col)
