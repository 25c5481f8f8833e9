"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes are computed once; any span's hash then follows from two of
them, so spans are compared without touching the text, and the longest stretch that
two texts share from given positions is found by binary search.  A fingerprint holds
the whole text's hash and the smallest hashes of its fixed-width spans, whose overlap
estimates how much text two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.columns import text_function
from roadwatch.llm.ranges import range_count, split_points

# Two primes below 2^31, each with a base: a span's hash has 62 bits, and products fit 64 bits.
_MODULI = ((2147483647, 1270916279), (2147483629, 905177513))
SPAN = 12
SKETCH = 64


class _Powers:
    """Powers of the base and of its inverse for one modulus, extended as longer texts come."""

    def __init__(self, modulus: int, base: int):
        self.modulus = modulus
        self._bases = base, pow(base, -1, modulus)
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            self.up, self.down = (
                np.concatenate([p, p * np.uint64(pow(base, size, self.modulus)) % np.uint64(self.modulus)])
                for p, base in zip((self.up, self.down), self._bases, strict=True)
            )


_POWERS = [_Powers(modulus, base) for modulus, base in _MODULI]


class PrefixHashes:
    """Prefix hashes of one text: equality of any spans, and longest common extensions."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self._prefixes = []
        for powers in _POWERS:
            powers.reach(self.n + 1)
            modulus = np.uint64(powers.modulus)
            # Terms stay below 2^31, so their running sum fits for any text below 2^33 characters.
            sums = np.cumsum(codes * powers.up[: self.n] % modulus) % modulus
            self._prefixes.append(np.concatenate([np.zeros(1, np.uint64), sums]))

    def span_hashes(self, starts: np.ndarray | slice, width: int) -> np.ndarray:
        """62-bit hashes of the spans of one width from each start."""
        parts = []
        for powers, prefix in zip(_POWERS, self._prefixes, strict=True):
            modulus = np.uint64(powers.modulus)
            ends = prefix[width:] if isinstance(starts, slice) else prefix[starts + width]
            begins = prefix[: self.n + 1 - width] if isinstance(starts, slice) else prefix[starts]
            shift = powers.down[: self.n + 1 - width] if isinstance(starts, slice) else powers.down[starts]
            parts.append((ends + modulus - begins) % modulus * shift % modulus)
        return (parts[0] << np.uint64(31)) | parts[1]

    def span_hash(self, start: int, end: int) -> int:
        return int(self.span_hashes(np.array([start]), end - start)[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters both texts share from the given positions on."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span_hash(start, start + middle) == other.span_hash(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes in an order that does not depend on the text's characters (splitmix64's finaliser)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _smallest_distinct(values: np.ndarray, k: int) -> np.ndarray:
    if len(values) > 8 * k:
        few = np.unique(values[values <= np.partition(values, 4 * k)[4 * k]])
        if len(few) >= k:
            return few[:k]
    return np.unique(values)[:k]


def fingerprint(hashes: PrefixHashes) -> str:
    """Hexadecimal fingerprint: the text's length and hash, then its span sketch.

    Equal texts have equal fingerprints.  A text shorter than a span is one span.
    """
    whole = f"{hashes.n:x}.{hashes.span_hash(0, hashes.n):016x}"
    if not hashes.n:
        return whole
    spans = hashes.span_hashes(slice(None), min(SPAN, hashes.n))
    sketch = _smallest_distinct(_mixed(spans) >> np.uint64(16), SKETCH)
    return whole + "." + sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of two texts' spans that stand in both, from 0 to 1, estimated from the fingerprints.

    1 for equal texts, also empty ones; twice the common spans over all spans of both.
    """
    if one == other:
        return 1.0
    sketches = [np.frombuffer(bytes.fromhex(f.split(".")[2]), np.uint8).reshape(-1, 6) if f.count(".") == 2 else None for f in (one, other)]
    if sketches[0] is None or sketches[1] is None:
        return 0.0
    a, b = (np.ascontiguousarray(s).view("V6").ravel().tolist() for s in sketches)
    smallest = sorted({*a, *b})[:SKETCH]
    common = len({*a} & {*b} & {*smallest}) / len(smallest)
    return 2 * common / (1 + common)


def edited_text(text: str, donor: str) -> str:
    """The text with its last third replaced by as many first characters of the donor, or all it has."""
    n = len(text) // 3
    return text[: len(text) - n] + donor[:n]


def fingerprint_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprints of every text and of an edited text made with the next document.

    Documents follow one another by descending id, and the first follows the last; the
    edited text is :func:`edited_text` with the next document as donor.  Returns one row
    per input row: the id, ``n_chars``, ``edited`` (the edited text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (:func:`likeness` to the
    edited and to the next text) and ``first_edit``, the length of the beginning that the
    text and its edited text share.  Null texts count as empty, null ids come last, and
    rows of one id follow one another by text; a single row is its own next document.

    Texts are shuffled once, into ranges of ids.  The next document of a range's last one
    is the first of the range below, of which that range gets a copy.
    """
    bounds = sorted(set(split_points(docs, id_col, range_count(docs))))
    place = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63)).cast("bigint"))
    rows = docs.select(F.col(id_col).alias("id"), place.alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
    limits = np.array(bounds, np.int64)
    range_of = text_function(lambda: lambda v: int(np.searchsorted(limits, v, "right")), "int", pa.int32())
    heads = {r.range: r.place for r in rows.groupBy(range_of(F.col("place")).alias("range")).agg(F.max("place").alias("place")).collect()}
    filled = sorted(heads)
    # The head of each range is also sent to the range above it, the top range's to the lowest.
    also = {heads[r]: filled[(i + 1) % len(filled)] for i, r in enumerate(filled)}

    def ranges_of():
        return lambda v: [int(np.searchsorted(limits, v, "right"))] + ([also[v]] if v in also else [])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in _batched(_compared(_rows(batches))):
            yield pa.RecordBatch.from_pylist(out, _COMPARED)

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        rows.withColumn("ranges", text_function(ranges_of, "array<int>", pa.list_(pa.int32()))(F.col("place")))
        .select("id", "place", "text", F.posexplode("ranges").alias("is_copy", "range"))
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("is_copy", F.desc("place"), F.desc("text"))
        .select("place", F.col("id").isNull().alias("no_id"), "text", "is_copy")
        .mapInArrow(compare, "id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
                             "near_edited double, near_next double, first_edit bigint")
        .withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
    )


_COMPARED = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                       ("first_edit", pa.int64())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batched(rows: Iterator[dict], size: int = 2000, chars: int = 8_000_000) -> Iterator[list[dict]]:
    out, held = [], 0
    for row in rows:
        out.append(row)
        held += len(row["edited"])
        if len(out) >= size or held >= chars:
            yield out
            out, held = [], 0
    if out:
        yield out


def _compared(rows: Iterator[tuple]) -> Iterator[dict]:
    """Each document of one range compared with the one after it; the copied head, last, only gives."""
    before = None
    for place, no_id, text, is_copy in rows:
        hashes = PrefixHashes(text)
        now = None if no_id else place, text, hashes, fingerprint(hashes)
        if before:
            yield _comparison(*before, text, now[3])
        if is_copy:
            return
        before = now


def _comparison(doc_id: int | None, text: str, hashes: PrefixHashes, own: str, donor: str, donor_print: str) -> dict:
    edited = edited_text(text, donor)
    edited_hashes = PrefixHashes(edited)
    edited_print = fingerprint(edited_hashes)
    return {
        "id": doc_id, "n_chars": hashes.n, "edited": edited, "fingerprint": own, "edited_fingerprint": edited_print,
        "near_edited": likeness(own, edited_print), "near_next": likeness(own, donor_print),
        "first_edit": hashes.common_extension(0, edited_hashes, 0),
    }
