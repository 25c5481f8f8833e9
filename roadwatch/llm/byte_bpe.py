"""Byte-level BPE: texts to token ids and back.

A text is split by the tokenizer's pattern; each piece that is not itself a token
is merged pair by pair.  A segment tree over the piece's byte positions holds the
rank of the pair starting at each live position, so the lowest-ranked, leftmost
pair is at the root and one merge costs three updates of logarithmic depth.  A
piece of a million bytes therefore takes seconds, not hours.
"""

from __future__ import annotations

import base64
import os
from array import array
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from roadwatch.llm.columns import batch_function

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a task remembers (about 250 bytes each).
REMEMBERED_PIECES = 400_000
# Children of a node of the segment tree; a short piece's tree is one node.
FAN_OUT = 32
_NO_RANK = 1 << 40


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece after all merges, lowest rank first and leftmost among equals."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    get = ranks.get
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # A leaf holds rank * n + position: a node's minimum is the leftmost of the lowest rank.
    leaves = [get(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)]
    levels = [leaves]
    while len(levels[-1]) > FAN_OUT:
        below = levels[-1]
        levels.append([min(below[k : k + FAN_OUT]) for k in range(0, len(below), FAN_OUT)])
    top = levels[-1]
    none = _NO_RANK * n
    while top and (lowest := min(top)) < none:
        i = lowest % n
        gone = after[i]
        end = after[i] = after[gone]
        left = before[end] = i
        if end < n:
            leaves[gone] = none
            leaves[i] = get(piece[i : after[end]], _NO_RANK) * n + i
        else:
            leaves[i] = none
        if i:
            left = before[i]
            leaves[left] = get(piece[left:end], _NO_RANK) * n + left
        if top is not leaves:
            changed = {left, i, min(gone, n - 2)}
            for below, above in pairwise(levels):
                changed = {k // FAN_OUT for k in changed}
                for k in changed:
                    above[k] = min(below[k * FAN_OUT : (k + 1) * FAN_OUT])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return tuple(ids)


class _Pieces(dict):
    """Ids by piece, merged when first asked for; starts anew when full."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = merge_piece(piece.encode(), self.ranks)
        return ids


def _shared(spark: SparkSession, path: str | None):
    """The rank file as a broadcast; one vocabulary, whose size does not depend on the corpus."""
    return spark.sparkContext.broadcast(read_ranks(path))


def encode(text: Column, spark: SparkSession, ranks_path: str | None = None) -> Column:
    """Token ids (``array<int>``) of a whole text, without special tokens.

    A null or empty text gives an empty array.  The strings of special tokens are
    ordinary text.  Every distinct piece is merged once while a task remembers it.
    """
    content = _shared(spark, ranks_path)

    def make():
        ids_of, pieces = _Pieces(parse_ranks(content.value)).__getitem__, regex.compile(SPLIT_PATTERN).findall

        def encoded(texts: pa.Array) -> pa.Array:
            ids, ends = array("i"), [0]
            for text in texts:
                ids.extend(chain.from_iterable(map(ids_of, pieces(text.as_py() or ""))))
                ends.append(len(ids))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

        return encoded

    return batch_function(make, "array<int>")(text)


def decode(ids: Column, spark: SparkSession, ranks_path: str | None = None) -> Column:
    """The bytes that token ids stand for (``binary``); null or no ids give no bytes."""
    content = _shared(spark, ranks_path)

    def make():
        ranks = parse_ranks(content.value)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        known = pa.array(tokens, pa.binary())

        def decoded(lists: pa.Array) -> pa.Array:
            # The tokens of all texts lie end to end, so a text is a stretch of their bytes.
            joined = known.take(lists.flatten())
            _, starts, data = joined.buffers()
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
            texts = np.frombuffer(starts, np.int32)[ends] if len(joined) else np.zeros(len(ends), np.int32)
            return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(texts), data])

        return decoded

    return batch_function(make, "binary")(ids)
