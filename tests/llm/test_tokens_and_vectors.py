"""Token counts, token alignment and vector codes, compared with the libraries and with plain loops."""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
import weakref
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm import queries, token_counts, vector_codes
from roadwatch.llm.token_alignment import align_documents

# Made up: whitespace, endings, other scripts, damaged words and the strings of special tokens.
ODD_TEXTS = [
    None, "", " ", "  ", "a", "It's they'll we'Re 'tis ''s 're", "tabs\t\tand \n\n lines \n", "x　y\x1cz ",
    "1234567890 ١٢٣ Ⅷ", "中文没有空格 日本語 한국어", "😀👩‍👩‍👧 é é", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<s> </s> <unk> <0x41> ▁",
    "q" * 5_000, " " * 3_000 + "end", "abcxyz" * 4_000, "The the THE the.", "The the THE the.", "\x00null\x00",
]


def _random_texts(n: int) -> list[str]:
    draw = random.Random(11)
    alphabet = [*"aestmdrvl''  \n\t.1!é中😀", "'re", "'ll", "<|endoftext|>"]
    return ["".join(draw.choices(alphabet, k=draw.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS + _random_texts(500))], "doc_id int, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library(spark, texts, tokenizer):
    tokenizer.encode_special_tokens = False
    for row in texts.select("text", token_counts.count_tokens(F.col("text"), spark).alias("n")).collect():
        assert row["n"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids), row["text"]


def test_scan_of_chunks_equals_reading_in_order():
    following, _ = splitter = token_counts.compile_splitter()
    draw = random.Random(3)
    classes = [draw.randrange(following.shape[1]) for _ in range(3 * token_counts.CHUNK + 5)]
    state, starts = 0, set()
    for i, kind in enumerate(classes):
        said = splitter[1][state, kind]
        starts |= {i} if said & token_counts.STARTS else set()
        starts |= {i - 1} if said & token_counts.STARTED else set()
        state = following[state, kind]
    assert token_counts.piece_starts(classes, splitter).tolist() == sorted(starts)


def _aligned(rows, tokenizer):
    """The alignment by plain loops: ids and figures of every row, in order."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer.encode_special_tokens = True
    linked, found, held = [], [], Counter()
    for text in rows:
        a = tokenizer.encode(f" {text or ''}", add_special_tokens=False)
        b = pieces.encode(text or "")
        data = f" {text}".encode()
        said = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        links = Counter()
        groups, ids_a, ids_b = [], list(a.ids), list(b)
        if text and b"".join(said) == data:
            sizes_a = [len(tokenizer_bytes(tokenizer, i)) for i in ids_a]
            at_a = at_b = 0
            group = ([], [])
            while ids_a or ids_b:
                if at_a <= at_b:
                    group[0].append(ids_a.pop(0))
                    at_a += sizes_a.pop(0)
                else:
                    group[1].append(ids_b.pop(0))
                    at_b += len(said.pop(0))
                if at_a == at_b and all(group):
                    groups.append(group)
                    links.update((x, y) for x in group[0] for y in group[1])
                    group = ([], [])
        else:
            ids_a = b = ()
        found.append((len(a.ids) if groups else 0, len(b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
        linked.append(links)
        held.update(links.keys())
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(n_a, n_b, n_groups, sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in links.items()), hashlib.sha256(said.encode()).hexdigest() if said else "")
            for (n_a, n_b, n_groups, said), links in zip(found, linked, strict=True)]


def tokenizer_bytes(tokenizer, i: int) -> bytes:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}
    return bytes(byte_of[c] for c in tokenizer.id_to_token(i))


def test_alignment_equals_plain_loops(spark, texts, tokenizer):
    got = {r["doc_id"]: tuple(r)[1:] for r in align_documents(texts.withColumn("run", F.lit(1)), "doc_id", "text").collect()}
    rows = sorted(texts.collect())
    assert [got[r["doc_id"]] for r in rows] == _aligned([r["text"] for r in rows], tokenizer)


def test_no_documents(spark, texts):
    nothing = texts.limit(0)
    assert align_documents(nothing, "doc_id", "text").collect() == []
    assert nothing.select(token_counts.count_tokens(F.col("text"), spark)).collect() == []


def _codes(rows):
    """Lloyd's rounds by full comparison with Python's integers."""
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v in rows] for p in range(4)]
    books = [[list(v) for v in part[:256]] for part in parts]

    def nearest():
        return [[min((sum((x - y) ** 2 for x, y in zip(v, e, strict=True)), k) for k, e in enumerate(book)) for v in part]
                for part, book in zip(parts, books, strict=True)]

    for _ in range(4):
        for part, book, found in zip(parts, books, nearest(), strict=True):
            for k in {k for _, k in found}:
                own = [v for v, (_, at) in zip(part, found, strict=True) if at == k]
                book[k] = [sum(xs) // len(own) for xs in zip(*own, strict=True)]
    found = nearest()
    return {i: (bytes(found[p][n][1] for p in range(4)), sum(found[p][n][0] for p in range(4))) for n, (i, _) in enumerate(rows)}, books


@pytest.mark.parametrize("n", [40, 700])
def test_codes_equal_full_comparison(spark, n):
    draw = random.Random(n)
    rows = [(i, [draw.choice((-0.01, 0.0, 0.002, draw.gauss(0, 0.2))) for _ in range(8)]) for i in range(n)]
    odd = [(-1, None), (-2, [0.0] * 7 + [None]), (-3, [math.nan] * 8), (-4, [math.inf] * 8), (-5, [])]
    df = spark.createDataFrame(rows + odd[:4], "id int, v array<double>").withColumn("error", F.lit("kept apart")).repartition(5)
    found, books = vector_codes.compress_vectors(df, "id", "v")
    want, want_books = _codes(rows)
    assert {r["id"]: (bytes(r["code"]), r["error"]) for r in found.collect()} == want
    assert [book.tolist() for book in books] == want_books


def test_codes_of_no_vectors(spark):
    found, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], "id int, v array<float>"), "id", "v", ())
    assert found.collect() == [] and vector_codes.codebook_digest(books) == hashlib.sha256(b"").hexdigest()


def test_embedding_errors_add_up_by_label(spark, sf001):
    rows = queries.compress_embeddings(spark, sf001).collect()
    labels = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    sums = Counter()
    for r in rows:
        sums[labels[r["vec_id"]]] += r["error"]
    assert rows and all(r["label_error"] == sums[labels[r["vec_id"]]] and len(r["code"]) == 8 for r in rows)


def test_pieces_of_many_texts_are_not_held_at_once(monkeypatch):
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    held, piece_starts = [], token_counts.piece_starts

    def watched(classes, splitter):
        held.append(len(classes))
        return piece_starts(classes, splitter)

    monkeypatch.setattr(token_counts, "piece_starts", watched)
    texts = ["a car " * 20_000, None, ""] * 30
    assert counter.count(texts).tolist() == counter.count(texts[:3]).tolist() * 30
    assert max(held) < 1_200_000


def test_a_counter_is_freed_with_its_last_reference():
    merger = token_counts.Merger([(b"a", b"b"), (b"ab", b"c")])
    assert merger.count(b"abcabxabc") == 4
    freed = weakref.ref(merger)
    gc.disable()
    try:
        del merger
        assert freed() is None
    finally:
        gc.enable()
