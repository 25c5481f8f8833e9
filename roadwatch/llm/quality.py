"""Rejecting low-quality documents: counting rules and distribution divergence.

Counting rules reject texts that are too short or repeat themselves.  The rest are
compared with their language: histograms of character classes and of common words
against the language's reference histograms, by Jensen-Shannon distance.  Text in
capitals, tables of words, symbol litter and word lists lie far from any language's
running text.  The references are sums over the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.columns import text_function
from roadwatch.session import materialize

# Frequent function words of each language, in no particular order.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "en": "the of and to in a is that for it as was with be by on not he are this or from at which",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce",
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Distances from 0 (alike) to 1 (nothing in common), set on labelled documents.  Few words
# deviate from any reference by chance, about as the root of their number.
MAX_CHARACTER_DISTANCE = 0.33
MAX_WORD_DISTANCE = 0.265
CHANCE_WORD_DISTANCE = 0.5
# A language is a reference from this many characters on, if it also holds this share of the corpus.
MIN_REFERENCE_CHARACTERS = 5_000
MIN_REFERENCE_SHARE = 1e-4

_WORDS = {lang: [w.encode() for w in words.split()] for lang, words in COMMON_WORDS.items()}
_SYMBOLS = b"#*$%&|<>"
_CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "symbol", "other punctuation", "not ASCII")


def _class_of(byte: int) -> int:
    c = chr(byte)
    if byte >= 128:
        return 8
    if c.isalpha():
        return 0 if c.islower() else 1
    if c.isdigit():
        return 2
    if c in "\n\r":
        return 4
    if c in " \t\v\f":
        return 3
    return 5 if c in ".,;:?'\"" else 6 if byte in _SYMBOLS else 7


_CLASS_OF_BYTE = np.array([_class_of(b) for b in range(256)])


def _character_histogram(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.bincount(_CLASS_OF_BYTE, weights=counts, minlength=len(_CLASSES))


def _word_histogram(words: list[bytes], lang: str) -> np.ndarray:
    """Counts of the language's common words, then of all other words."""
    seen = Counter(words)
    common = [seen[w] for w in _WORDS.get(lang, [])]
    return np.array([*common, len(words) - sum(common)], float)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (root of the divergence in bits) of two histograms, 0 if one is empty."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, bits.sum() / 2)))


def language_references(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, tuple[list[float], list[float]]]:
    """Character-class and common-word histograms of each language, summed over all documents.

    Each task adds up its own rows first, so a few rows per task and language are
    shuffled, whatever the corpus's size.  Documents of null language share one reference.
    A language without a word list has one of characters only.  A language with less than
    ``MIN_REFERENCE_CHARACTERS``, or less than ``MIN_REFERENCE_SHARE`` of the corpus, has no
    reference; the share bounds how many there can be, whatever stands in the column.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data, lang = (text or "").encode(), lang or ""
                parts = _character_histogram(data), _word_histogram(data.split(), lang)
                sums[lang] = [a + b for a, b in zip(sums[lang], parts, strict=True)] if lang in sums else [*parts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), *(pa.array([parts[i].tolist() for parts in sums.values()], pa.list_(pa.float64())) for i in (0, 1))],
            ["lang", "characters", "words"])

    bins = {"characters": len(_CLASSES), "words": 1 + max(map(len, _WORDS.values()))}
    sums = (
        docs.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string"))
        .mapInArrow(add_up, "lang string, characters array<double>, words array<double>")
        .groupBy("lang").agg(*(
            F.array(*(F.sum(F.get(part, F.lit(i))) for i in range(n))).alias(part) for part, n in bins.items()))
        .withColumn("size", F.aggregate("characters", F.lit(0.0), lambda total, n: total + n))
    )
    sums = materialize(sums, "languages")
    least = MIN_REFERENCE_SHARE * (sums.agg(F.sum("size")).first()[0] or 0)
    large = sums.where(F.col("size") >= max(least, MIN_REFERENCE_CHARACTERS)).collect()
    return {row.lang: (row.characters, row.words[: 1 + len(_WORDS.get(row.lang, []))]) for row in large}


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that stand in the text twice or more."""
    windows = Counter(zip(*(words[i:] for i in range(width)), strict=False))
    if len(windows) == len(words) - width + 1:
        return 0
    covered, reached = 0, 0
    for start, window in enumerate(zip(*(words[i:] for i in range(width)), strict=False)):
        if windows[window] > 1:
            covered += start + width - max(start, reached)
            reached = start + width
    return covered


def duplicate_lines(text: bytes) -> int:
    """Lines with a word in them that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(text: Column, lang: Column, references: dict) -> Column:
    """Counts, divergences and verdicts of a text, as one struct.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (words are
    runs without ASCII white space), ``character_distance, word_distance``,
    ``base_failed`` (under 50 words, or over half of them inside repeated three-word
    windows) and ``kept``.  Shorter texts fail by the first rule, so a divergence is
    judged only where the text is long enough for a histogram.  Null texts count as
    empty and fail.  Languages without a word list are compared by characters alone, and
    those without a reference are judged by the counting rules.
    """

    def make():
        known = {k: tuple(np.array(h) for h in parts) for k, parts in references.items()}

        def each(value: str | None, language: str | None) -> dict:
            value, language = value or "", language or ""
            data = value.encode()
            words, characters = data.split(), _character_histogram(data)
            n_repeat = repeated_words(words) if len(words) >= 3 else 0
            failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
            by_character = by_word = allowed = 0.0
            if len(words) >= MIN_WORDS and language in known:
                by_character = distance(characters, known[language][0])
                by_word = distance(_word_histogram(words, language), known[language][1])
                allowed = MAX_WORD_DISTANCE + CHANCE_WORD_DISTANCE / len(words) ** 0.5
            return {
                "n_words": len(words), "word_chars": len(value) - len(data) + len(b"".join(words)),
                "n_symbols": sum(map(data.count, (_SYMBOLS[i : i + 1] for i in range(len(_SYMBOLS))))),
                "n_dup_lines": duplicate_lines(data), "n_repeat_words": n_repeat,
                "character_distance": by_character, "word_distance": by_word, "base_failed": failed,
                "kept": not failed and by_character <= MAX_CHARACTER_DISTANCE and by_word <= allowed,
            }

        return each

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    distances, verdicts = ("character_distance", "word_distance"), ("base_failed", "kept")
    return text_function(
        make,
        "struct<" + ",".join([f"{c}:bigint" for c in counts] + [f"{c}:double" for c in distances] + [f"{c}:boolean" for c in verdicts]) + ">",
        pa.struct([(c, pa.int64()) for c in counts] + [(c, pa.float64()) for c in distances] + [(c, pa.bool_()) for c in verdicts]),
    )(text, lang)


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass all quality rules, with all their columns unchanged."""
    references = language_references(docs, text_col, lang_col)
    return docs.where(measure(F.col(text_col), F.col(lang_col), references)["kept"])
