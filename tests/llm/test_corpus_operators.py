"""Operators that compare or count across documents, against brute force over small tables."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import fingerprints, line_dedup, near_duplicates, similar_sets, source_mix, url_rules
from roadwatch.llm.components import connected_components

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.net", "/en/x", "block"), ("example.net", "/en/", "block"), (None, "/", "block")]


def _judged(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_urls_are_judged_by_the_longest_rule(spark):
    rng = random.Random(1)
    hosts = ["Example.NET", "a.example.net", "b.a.example.net", "notexample.net", "net", "example.com", "x.org", "example.net:80", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/x/1', '/de/2', '/fr/'])}{rng.choice(['', '?q=/en/', '#x'])}" for _ in range(300)]
    urls += [None, "", "example.net/en/", "ftp://example.com/de/http://net/"] + ["http://a.example.net/en/same"] * 200
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("another column"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, "page_id", "url", rules).collect()}
    assert found == {i: _judged(url) for i, url in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id int, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, "page_id", "url", rules, "block").collect()] == [(1, "a", "/b", None, "block")]
    assert url_rules.judge_urls(pages.limit(0), "page_id", "url", rules).count() == 0


def test_span_hashes_and_common_extensions():
    rng = random.Random(2)
    text = "".join(rng.choice("abé😀") for _ in range(300))
    other = text[40:] + "tail"
    a, b = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(other)
    assert a.common_extension(40, b, 0) == 260
    for _ in range(300):
        i, j, n = rng.randrange(200), rng.randrange(200), rng.randrange(1, 6)
        assert (a.span_hash(i, i + n) == b.span_hash(j, j + n)) == (text[i : i + n] == other[j : j + n])


def test_documents_are_edited_with_the_next_one(spark):
    rng = random.Random(3)
    rows = [(i * 7, "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(200)))) for i in range(60)]
    rows += [(1000, None), (1001, ""), (1002, "same text"), (1003, "same text")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_next(spark.createDataFrame(rows, "doc_id bigint, text string"), "doc_id", "text").collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        n = len(text) // 3
        assert found[doc_id].edited == text[: len(text) - n] + following[:n]
        assert found[doc_id].n_chars == len(text)
        assert 0 <= found[doc_id].near_edited <= 1
        assert (found[doc_id].near_next == 1) == (text == following)
    assert found[1002].fingerprint == found[1003].fingerprint
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for _, t in rows})


def test_one_repeated_document_is_its_own_neighbour(spark):
    docs = spark.createDataFrame([(None, "abcdef"), (None, "abcdef")], "doc_id int, text string")
    rows = fingerprints.fingerprint_with_next(docs, "doc_id", "text").collect()
    assert [(r.doc_id, r.edited, r.near_next) for r in rows] == [(None, "abcdab", 1.0)] * 2
    assert fingerprints.fingerprint_with_next(docs.limit(0), "doc_id", "text").count() == 0


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {n: find(n) for a, b in edges if a != b for n in (a, b)}


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def _cells(text: str) -> set:
    words = text.lower().split()
    shingles = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
    return {(s, shingles[:i].count(s)) for i, s in enumerate(shingles)}


def test_near_duplicates_equal_brute_force_groups(spark):
    """Copies edited in different places resemble their original, not each other, and still share its group."""
    rng = random.Random(5)
    texts = []
    for length in (40, 80, 300, 1000):
        for _ in range(6):
            original = _prose(rng, length)
            texts.append(" ".join(original))
            for _ in range(6):
                copy = list(original)
                for _ in range(max(1, length // 120)):
                    copy[rng.randrange(5, length - 5)] = "edited"
                texts.append(" ".join(copy))
    texts += ["two words", "two  WORDS", "", None, "   ", texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, class_id int")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs, "doc_id", "text").collect()}
    cells = {i: _cells(t) for i, t in enumerate(texts) if t and t.split()}
    group = {i: i for i in range(len(texts))}
    for a, b in combinations(sorted(cells), 2):
        if group[a] != group[b] and len(cells[a] & cells[b]) >= 0.8 * len(cells[a] | cells[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    wrong = [i for i in group if found[i] != group[i]]
    assert len(found) == len(texts)
    assert all(found[i] >= group[i] for i in wrong)  # nothing is joined that does not belong together
    assert len(wrong) <= 0.02 * len(texts)
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(found.values()))


def test_near_duplicates_are_found_among_texts_on_one_template(spark):
    """Texts that share a template are no copies, but each has one partner that is."""
    rng = random.Random(9)
    template, texts = _prose(rng, 300), []
    for _ in range(150):
        own, shared = _prose(rng, 34), _prose(rng, 6)
        texts += [" ".join(template + shared + own), " ".join(template + shared + _prose(rng, 34))]
    cells = [_cells(t) for t in texts]
    assert all((len(a & b) >= 0.8 * len(a | b)) == (i // 2 == j // 2) for (i, a), (j, b) in combinations(enumerate(cells), 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs, "doc_id", "text").collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(6)
    agree = []
    for _ in range(300):
        cells = rng.integers(0, 2**63, 120, dtype=np.uint64)
        a, b = (near_duplicates.dart_signature(c) for c in (cells[:100], cells[20:]))
        agree.append(np.mean(a == b))
    assert abs(np.mean(agree) - 80 / 120) < 0.01


def _grams(line: str) -> set[str]:
    return {line.lower()[i : i + 5] for i in range(len(line) - 4)}


def test_repeated_and_similar_lines_keep_their_first_place(spark):
    rng = random.Random(7)
    originals = [" ".join(_prose(rng, 30)) for _ in range(40)]
    copies = [line.replace(line.split()[7], "changed", 1) for line in originals[:20]]
    docs = [(i, "\n".join([line, "short line", f"only in {i} and nowhere else at all"])) for i, line in enumerate(originals)]
    docs += [(100 + i, copy + "\r\n\n" + originals[i]) for i, copy in enumerate(copies)]
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(70))
    docs += [(300, None), (301, ""), (302, unspaced), (303, unspaced[:-1] + "丈"), (0, docs[0][1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id int, text string, removed_lines int")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(df).collect()}
    for a, b in zip(originals, copies):
        assert len(_grams(a) & _grams(b)) >= 0.8 * len(_grams(a) | _grams(b))
    assert found[0] == (docs[0][1], 0)
    for i, text in docs[1:40]:
        assert found[i] == (text.replace("\nshort line", ""), 1)
    assert [found[100 + i] for i in range(20)] == [("", 2)] * 20
    assert found[300] == (None, 0) and found[301] == ("", 0)
    assert found[302][1] == 0 and found[303][1] == 1
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_similar_lines_are_found_among_lines_on_one_template(spark):
    """Lines that share a template are no copies, but each has one partner that is."""
    rng = random.Random(10)
    template, lines = " ".join(_prose(rng, 24)), []
    for _ in range(100):
        line = template + " " + " ".join(_prose(rng, 8))
        lines += [line, line[:-1] + "z"]
    grams = [_grams(line) for line in lines]
    assert all((len(a & b) >= 0.8 * len(a | b)) == (i // 2 == j // 2) for (i, a), (j, b) in combinations(enumerate(grams), 2))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    found = {r.doc_id: r.removed_lines for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {i: i % 2 for i in range(len(lines))}


def test_similar_lines_are_found_near_the_least_similarity(spark):
    """Copies edited until one more word would make them too different, and addresses whose last letter differs."""
    rng, lines = random.Random(11), []
    for _ in range(600):
        words = _prose(rng, rng.randint(12, 40))
        line = copy = " ".join(words)
        for at in rng.sample(range(len(words)), len(words)):
            words[at] = _prose(rng, 1)[0]
            a, b = _grams(line), _grams(" ".join(words))
            if len(a & b) < 0.8 * len(a | b):
                break
            copy = " ".join(words)
        lines += [line, copy]
    for _ in range(20):
        address = "See www." + "".join(rng.choice("abcdefghijklmnop") for _ in range(34))
        lines += [address, address[:-1] + "z"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    found = {r.doc_id: r.removed_lines for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert not any(found[i] for i in range(0, len(lines), 2))
    assert all(found[i] for i in range(1201, len(lines), 2))
    assert sum(found[i] for i in range(1, 1200, 2)) >= 0.97 * 600


@pytest.mark.parametrize("longest", [60, 4000])
def test_mix_reaches_the_targets(spark, longest):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, longest), rng.choice(["a", "b", "b", "b", "c", None, "é"]), 5) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    found = source_mix.mix_sources(docs, "doc_id", "text", "source").collect()
    again = source_mix.mix_sources(docs.repartition(13), "doc_id", "text", "source").collect()
    assert len(found) == 2000
    assert {r.doc_id: r.copies for r in found} == {r.doc_id: r.copies for r in again}
    sizes = {name: sum(len(t.split()) for _, t, s, _ in rows if s == name) for name in ("a", "b", "c", "é", None)}
    targets, weights, total = {}, dict(zip(sizes, (1, 2, 3, 1, 2))), sum(sizes.values())
    while len(targets) < len(sizes):
        rest = {s: total * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in rest if rest[s] > 3 * sizes[s]] or [*rest]
        for s in full:
            targets[s] = min(rest[s], 3 * sizes[s])
            weights.pop(s)
        total -= sum(targets[s] for s in full)
    source = {i: s for i, _, s, _ in rows}
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        assert 0 <= row.copies <= 3
        assert row.target == pytest.approx(targets[source[row.doc_id]])
        taken[source[row.doc_id]] += row.size * row.copies
    for s in sizes:
        assert taken[s] == pytest.approx(targets[s], rel=0.01)


def test_mixing_odd_tables(spark):
    kind = "doc_id int, text string, source string, copies int"
    assert source_mix.mix_sources(spark.createDataFrame([], kind), "doc_id", "text", "source").count() == 0
    docs = spark.createDataFrame([(1, None, "a", 7), (2, "", None, 7), (None, "one two", "a", 7), (None, "one two", "a", 7)], kind)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} == {"one two"}


def test_rows_that_repeat_ids_keep_their_own_texts(spark):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, words), (2, words), (2, "a text of its own, which stays"), (3, "twice the same row"), (3, "twice the same row"), (None, words), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("content", F.lit(1)).withColumn("_dropped", F.lit(2))
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [
        (1, words), (2, "a text of its own, which stays"), (3, "twice the same row"), (4, ""), (4, "")]


def test_short_copied_lines_go_and_no_column_clashes(spark):
    docs = spark.createDataFrame([(1, "Menu\nfirst"), (2, "Menu\n\nsecond"), (3, "  \nMenu.")], "doc_id int, text string")
    docs = docs.withColumn("_kept", F.lit("mine")).withColumn("gone", F.lit(1)).withColumn("id", F.lit(9))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert sorted((r["doc_id"], r["text"], r["_kept"], r["removed_lines"]) for r in found.collect()) == [
        (1, "Menu\nfirst", "mine", 0), (2, "\nsecond", "mine", 1), (3, "  \nMenu.", "mine", 0)]


def test_sets_with_a_rare_member_in_common_are_paired_only_if_they_can_be_similar(spark):
    # Sets 1 and 3, and 2 and 4, differ in one member; 1 and 2 share only that one.
    left, right = [*range(100, 150)], [*range(200, 250)]
    sets = spark.createDataFrame([(1, 1, [0, *left]), (2, 2, [0, *right]), (3, 3, left), (4, 4, right)], "id bigint, group bigint, cells array<int>")
    pairs = similar_sets._all_pairs(similar_sets._rare_members(sets, 0.8), 0.8)
    assert {frozenset((r.a, r.b)) for r in pairs.collect()} == {frozenset((1, 3)), frozenset((2, 4))}


def test_distant_copies_of_one_original_are_not_compared_with_all_its_copies(spark, monkeypatch):
    rng = np.random.default_rng(12)

    def edited(cells: list, changes: int) -> list:
        gone = set(rng.choice(len(cells), changes, replace=False))
        added = iter(rng.choice(range(1000, 2000), changes, replace=False).tolist())
        return list(dict.fromkeys(next(added) if at in gone else cell for at, cell in enumerate(cells)))

    original = list(range(200))
    near = [original, *(edited(original, 5) for _ in range(200))]
    distant = [edited(original, 30) for _ in range(60)]
    partners = [edited(cells, 3) for cells in distant]
    rows = [(i, cells) for i, cells in enumerate(near + distant + partners)]
    sets = spark.createDataFrame(rows, "id bigint, cells array<int>")
    members = sets.select("id", F.lit(1).cast("bigint").alias("band"), F.lit(len(rows)).cast("bigint").alias("n"))
    links = spark.createDataFrame([(i, 0) for i in range(1, len(near))], "a bigint, b bigint")
    compared, similar_pairs = [], similar_sets.similar_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar_pairs(pairs, *others)

    monkeypatch.setattr(similar_sets, "similar_pairs", counted)
    found = similar_sets.complete_groups(links, members, lambda ids: sets.join(ids, "id", "left_semi"), 0.8)
    groups = {r.node: r.component for r in found.collect()}
    expected = {i: 0 for i in range(len(near))}
    expected |= {len(near) + i + at: len(near) + i for i in range(len(distant)) for at in (0, len(distant))}
    assert groups == expected
    assert sum(compared) <= 2 * len(rows)


def test_overlapping_bands_share_a_centre(spark):
    rows = [(i, band, 21) for band in range(3) for i in range(20 * band, 20 * band + 21)]
    centred = similar_sets._with_centres(spark.createDataFrame(rows, "id bigint, band bigint, n bigint")).collect()
    assert sorted(r.id for r in centred) == list(range(61))


def test_first_differences_bring_all_similar_sets_together(spark):
    rng = random.Random(5)
    originals = [[*range(60), *rng.sample(range(100, 130), 12 + kind)] for kind in range(12)]
    cells = {0: [*range(60)]} | {
        i: sorted({*rng.sample(original := rng.choice(originals), len(original) - rng.randrange(6)), *rng.sample(range(1000, 9000), rng.randrange(6))})
        for i in range(1, 150)}
    sets = spark.createDataFrame(list(cells.items()), "id bigint, cells array<int>").cache()
    apart = similar_sets._from_centres(sets.select("id", F.lit(0).cast("bigint").alias("centre")), sets).withColumn("group", F.col("id"))

    def similar(a: int, b: int) -> bool:
        common = len({*cells[a]} & {*cells[b]})
        return common >= 0.8 * (len(cells[a]) + len(cells[b]) - common)

    found = {(r.a, r.b) for r in similar_sets._all_pairs(similar_sets._rare_members(apart, 0.8), 0.8).collect()}
    expected = {(a, b) for a in range(1, 150) for b in range(a + 1, 150) if similar(a, b) and not (similar(a, 0) and similar(b, 0))}
    assert len(expected) > 100 and expected <= found
