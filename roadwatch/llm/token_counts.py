"""Counting tokens with finite-state transducers compiled from a byte-level BPE tokenizer.

The tokenizer file is compiled into two transducers.  The first reads character classes
and marks where pieces start.  It has few states, so a chunk of text is a small map from
the state before it to the state after it; all chunks of a batch compute their maps at
once, and a parallel prefix scan over the composed maps gives each chunk its true first
state.  The second reads the bytes of a piece; each transition says by how many tokens the
piece has grown.  Its states are compiled when they are first reached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from roadwatch.llm.columns import batch_function

# Pieces whose counts a task remembers, and states that it keeps compiled.
REMEMBERED_PIECES, REMEMBERED_STATES = 400_000, 100_000
# Characters of one batch step; a chunk is about the square root of it.
CHUNK = 512
# Characters whose pieces are held at once; a longer text is a step of its own.
STEP_CHARACTERS = 1_000_000

# Character classes. The letters are those of the endings 's 't 'm 'd, 're 've and 'll.
_CLASSES = ("letter", "stmd", "rv", "e", "l", "number", "space", "blank", "apostrophe", "other", "end")
_LETTERS = _CLASSES[:5]
# What a transition says: the current character starts a piece, or the one before it did.
STARTS, STARTED = 1, 2


def _after(state: str, kind: str) -> tuple[str, int]:
    """Next state and starts of pieces when a splitter in ``state`` reads a character of class ``kind``.

    ``edge``: a piece ends here.  ``space`` and ``blank``: one blank was read; ``spaces`` and
    ``blanks``: several, of which the last starts a piece only if a word follows.
    ``quote``: an apostrophe that may begin an ending; ``re`` and ``ll``: its letter may be one's first.
    """
    if state in ("re", "ll"):
        if kind == {"re": "e", "ll": "l"}[state]:
            return "edge", 0
        following, starts = _after("letter", kind)
        return following, starts | STARTED
    if kind == "end":
        return "edge", 0
    blank = kind in ("space", "blank")
    if state in ("space", "blank", "spaces", "blanks"):
        if blank:
            return kind + "s", 0
        before = STARTED if state in ("spaces", "blanks") else 0
        if state in ("space", "spaces"):
            return "letter" if kind in _LETTERS else "other" if kind == "apostrophe" else kind, before
        following, starts = _after("edge", kind)
        return following, starts | before
    if state == "quote":
        if kind == "stmd":
            return "edge", 0
        if kind in ("rv", "l"):
            return {"rv": "re", "l": "ll"}[kind], 0
        state = "other"
    run = "letter" if kind in _LETTERS else kind
    if run == state or (state == "other" and kind == "apostrophe"):
        return state, 0
    return "quote" if kind == "apostrophe" else run, STARTS


def compile_splitter() -> tuple[np.ndarray, np.ndarray]:
    """Transition table and starts of pieces, by state and character class; state 0 comes first."""
    states, rows = ["edge"], []
    for state in states:
        rows.append([_after(state, kind) for kind in _CLASSES])
        states += [s for s in dict.fromkeys(following for following, _ in rows[-1]) if s not in states]
    return (np.array([[states.index(s) for s, _ in row] for row in rows], np.uint8),
            np.array([[starts for _, starts in row] for row in rows], np.uint8))


def character_classes(pieces: Callable[[str], list[str]]) -> np.ndarray:
    """The class of every code point, as the tokenizer's own splitting function sees it.

    Unicode versions differ in which characters are letters, so the library is asked: a
    text of all characters falls apart where their class changes.
    """
    # Surrogates stand in no text.
    points = "".join(chr(i) if not 0xD800 <= i < 0xE000 else "\0" for i in range(0x110000))
    found, at = np.empty(len(points), np.uint8), 0
    for length in map(len, pieces(points)):
        # A space can belong to the run behind it, so a run's last character decides.
        probe = points[at + length - 1]
        kind = next((kind for kind, known in (("letter", "a"), ("number", "1"), ("other", "!")) if len(pieces(known + probe)) == 1), "blank")
        found[at : at + length] = _CLASSES.index(kind)
        at += length
    for kind, characters in (("stmd", "stmd"), ("rv", "rv"), ("e", "e"), ("l", "l"), ("space", " "), ("apostrophe", "'")):
        found[[ord(c) for c in characters]] = _CLASSES.index(kind)
    return found


def first_states(maps: np.ndarray) -> np.ndarray:
    """The state before each chunk, from the chunks' state maps, by a parallel prefix scan."""
    composed, step = maps.copy(), 1
    while step < len(composed):
        # Each map now covers up to ``step`` chunks; put the one before it in front.
        composed[step:] = np.take_along_axis(composed[step:], composed[:-step].astype(np.intp), axis=1)
        step *= 2
    return np.concatenate([np.zeros(1, maps.dtype), composed[:-1, 0]])


def piece_starts(classes: np.ndarray, splitter: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Positions at which pieces start, in texts that lie end to end, each closed by the class ``end``."""
    following, starts = splitter
    n, n_classes, end = len(classes), len(_CLASSES), len(_CLASSES) - 1
    chunks = np.full((-(-n // CHUNK), CHUNK), end, np.intp)
    chunks.ravel()[:n] = classes
    chunks = np.ascontiguousarray(chunks.T)
    step, marks = following.ravel(), starts.ravel()
    maps = np.repeat(np.arange(len(following), dtype=np.uint8)[None], chunks.shape[1], axis=0)
    for kinds in chunks:
        maps = step[maps * np.intp(n_classes) + kinds[:, None]]
    state = first_states(maps)
    said = np.empty(chunks.shape, np.uint8)
    for i, kinds in enumerate(chunks):
        at = state * np.intp(n_classes) + kinds
        said[i], state = marks[at], step[at]
    said = said.T.ravel()
    here = (said & STARTS) > 0
    here[:-1] |= (said[1:] & STARTED) > 0
    return np.flatnonzero(here[:n])


class Merger:
    """Counts the tokens of pieces by a transducer over their bytes.

    The tokens of every beginning of a piece follow from those of shorter beginnings: the
    last token is the one that stays apart from its neighbour when both are merged.
    ``merges`` lists pairs of tokens in the order in which they are merged.

    A state stands for the places from which a token may still reach further: for each, the
    node of the bytes since, the token before that place, and by how many tokens the count
    there differs.  States are numbers and transitions pairs of numbers, so that nothing here
    refers back to itself and all of it is freed with the last reference to the object.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        ids = {bytes([b]): b for b in range(256)}
        self.joined: dict[tuple[int, int], int] = {}
        # The tokens on a token's left and right edge at each time, with the merge that ends them.
        self.left_edges = [[(b, len(merges) + 256)] for b in range(256)]
        self.right_edges = [[(b, len(merges) + 256)] for b in range(256)]
        for new, (left, right) in enumerate(merges, 256):
            ids[left + right] = new
            self.joined[ids[left], ids[right]] = new
            for edges, inner in ((self.left_edges, ids[left]), (self.right_edges, ids[right])):
                (_, never), *older = edges[inner]
                edges.append([(new, never), (inner, new), *older])
        # Nodes of the tree of all tokens' bytes: by node and byte, the next node and the token that ends there.
        self.tree: dict[int, tuple[int, int]] = {}
        nodes = 1
        for token, number in ids.items():
            node = 0
            for i, byte in enumerate(token, 1):
                key = node << 8 | byte
                node, ended = self.tree.get(key, (0, -1))
                if not node:
                    node, nodes = nodes, nodes + 1
                self.tree[key] = (node, number if i == len(token) else ended)
        self.apart: dict[tuple[int, int], bool] = {}
        self.states: dict[tuple, int] = {}
        self.opened: list[tuple] = []
        # By state and byte: the next state and the new tokens.
        self.steps: dict[int, tuple[int, int]] = {}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states but the first."""
        for compiled in (self.states, self.opened, self.steps, self.apart):
            compiled.clear()
        self._state(((0, -1, 0),))

    def _state(self, opened: tuple) -> int:
        if opened not in self.states:
            self.states[opened] = len(self.opened)
            self.opened.append(opened)
        return self.states[opened]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two tokens.

        One does if it comes before both edge tokens have gone into larger ones; of equal
        merges the leftmost comes first.
        """
        for a, a_ends in self.right_edges[left]:
            for b, b_ends in self.left_edges[right]:
                merge = self.joined.get((a, b))
                if merge is not None and merge < a_ends and merge <= b_ends:
                    return False
        return True

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of a state for a byte it has not met before."""
        last, count, still = -1, 0, []
        for node, before, more in self.opened[state]:
            following, token = self.tree.get(node << 8 | byte, (0, -1))
            if following:
                still.append((following, before, more))
            if token >= 0 and last < 0:
                if before >= 0 and (apart := self.apart.get((before, token))) is None:
                    apart = self.apart[before, token] = self._stay_apart(before, token)
                if before < 0 or apart:
                    last, count = token, more + 1
        return self._state((*((node, before, more - count) for node, before, more in still), (0, last, 0))), count

    def count(self, piece: bytes) -> int:
        if len(self.states) > REMEMBERED_STATES:
            self.forget()
        state, total, steps = 0, 0, self.steps
        for byte in piece:
            key = state << 8 | byte
            if (step := steps.get(key)) is None:
                step = steps[key] = self.compile(state, byte)
            state, more = step
            total += more
        return total


class _Pieces(dict):
    """Token counts by piece; starts anew when full."""

    def __init__(self, merger: Merger):
        super().__init__()
        self.merger = merger

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = self[piece] = self.merger.count(piece.encode())
        return count


class TokenCounter:
    """A byte-level BPE tokenizer file compiled for counting.

    Such files write bytes as printable characters: those that are printable as
    themselves, the others as those from U+0100.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in content["model"]["merges"])
        self.merges = [tuple(bytes(byte_of[c] for c in token) for token in pair) for pair in pairs]
        self.added = [token["content"] for token in content["added_tokens"]]
        split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str

        def pieces(text: str) -> list[str]:
            return [text[a:b] for _, (a, b) in split(text)]

        self.classes, self.splitter = character_classes(pieces), compile_splitter()

    @cached_property
    def _count_of(self) -> Callable[[str], int]:
        return _Pieces(Merger(self.merges)).__getitem__

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text.

        The pieces of a text take many times its own room, so texts are worked off in steps of bounded length.
        """
        ends = np.cumsum([len(text or "") for text in texts], dtype=np.int64)
        steps = np.flatnonzero(np.diff(ends // STEP_CHARACTERS)) + 1
        return np.concatenate([self._count_step(texts[a:b]) for a, b in pairwise([0, *steps.tolist(), len(texts)])])

    def _count_step(self, texts: list[str | None]) -> np.ndarray:
        totals, sections, owners = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            parts = [text] if text else []
            for token in self.added:
                parts = [part for whole in parts for part in whole.split(token)]
            totals[i] = max(len(parts) - 1, 0)
            sections += parts
            owners += [i] * len(parts)
        if not sections:
            return totals
        joined = "\0".join(sections) + "\0"
        kinds = self.classes[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(section) + 1 for section in sections]) - 1
        kinds[ends] = len(_CLASSES) - 1
        # The place of a section's end stops its last piece and is no piece itself.
        is_bound = np.zeros(len(joined), bool)
        is_bound[piece_starts(kinds, self.splitter)] = is_bound[ends] = True
        bounds = np.flatnonzero(is_bound)
        count_of, pieces = self._count_of, pairwise([*bounds.tolist(), len(joined)])
        counts = np.fromiter((count_of(joined[a:b]) for a, b in pieces), np.int64, len(bounds))
        at_end = np.searchsorted(bounds, ends)
        counts[at_end] = 0
        np.add.at(totals, owners, np.add.reduceat(counts, np.concatenate([[0], at_end[:-1] + 1])))
        return totals


def count_tokens(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """The number of tokens (``bigint``) of a whole text, as the tokenizer's own library counts them.

    ``path`` is a byte-level BPE tokenizer file, by default ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``.  Null and empty texts have no tokens.  The string of an added token inside
    a text is that token, as is the library's default; no token is added at the ends.
    Time grows in proportion to a text's length.
    """
    counter = TokenCounter(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # One vocabulary and its character classes: their size does not depend on the corpus.
    shared = spark.sparkContext.broadcast(counter)

    def make():
        return lambda texts: pa.array(shared.value.count(texts.to_pylist()))

    return batch_function(make, "bigint")(text)
