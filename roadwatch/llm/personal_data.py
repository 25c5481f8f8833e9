"""Finding personal data in texts: fixed patterns, and contexts learned from them.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  These seeds teach contexts: where ``phone:`` or ``call me at`` often stands
before known entities, whatever else stands behind the same words is personal data
as well, even in a form that no fixed pattern knows.  Contexts and the values behind
them form a graph that Spark scores in rounds: values support contexts, trusted
contexts reveal values, and those support further contexts.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.columns import text_function
from roadwatch.session import materialize

KINDS = ("email", "ip", "card", "phone", "labelled")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a run of digits would also start at the run's first digit.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# White space, separators, brackets and quotation marks stand outside words.
_WORD = r"[^\s:=#,;<>\"'\[\]{}]"
_CONTEXT_WORD = re.compile(f"[:=#]|{_WORD}+")
_REST_OF_WORD = re.compile(f"{_WORD}*")
_INSIDE = re.compile(_WORD)
_MARK = re.compile(r"[0-9@]")
# A further group of digits, as in 020 7946 0958.
_NEXT_GROUP = re.compile(r"\x20\(?[0-9][0-9A-Za-z().-]*")
_LEAST_VALUE = 5
CONTEXT_WORDS = (2, 3)


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping addresses, found from their at signs in time linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every entity that a fixed pattern knows; positions in code points."""
    found = [("email", start, end) for start, end in find_emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _contexts(gap: str) -> list[str]:
    """The last two and the last three words of the sentence that a gap between values ends with."""
    words = []
    for word in _CONTEXT_WORD.findall(" ".join(gap[gap.rfind("\n") + 1 :].rsplit(maxsplit=4)[-4:])):
        words = [] if word[-1] in ".!?" else [*words, word.strip("()").lower()]
    return sorted({" ".join(words[-n:]) for n in CONTEXT_WORDS if len(words) >= n})


def find_in_context(text: str, entities: list[tuple[str, int, int]]) -> list[dict]:
    """Values that could be identifiers, with the words before them and whether a known entity is there.

    A value has a digit or an at sign and runs on over single spaces between groups of
    digits.  Its contexts are the last two and the last three words before it in its
    sentence; a colon, equals sign or number sign is a word.
    """
    known, at, free, found = sorted((start, end) for _, start, end in entities), 0, 0, []
    while mark := _MARK.search(text, free):
        start, end = mark.start(), _REST_OF_WORD.match(text, mark.start()).end()
        while start > free and _INSIDE.match(text[start - 1]):
            start -= 1
        gap, free = text[free:start], end
        while (text[free - 1].isalnum() or text[free - 1] == ")") and (group := _NEXT_GROUP.match(text, free)):
            free = group.end()
        value = text[start:free].rstrip(".!?")
        if value.endswith(")") and "(" not in value:
            value = value[:-1]
        end = start + len(value)
        while at < len(known) and known[at][1] <= start:
            at += 1
        if len(value) >= _LEAST_VALUE:
            contexts = _contexts(gap)
            if contexts:
                found.append({"contexts": contexts, "start": start, "end": end, "value": value.lower(),
                              "known": at < len(known) and known[at][0] < end})
    return found


def entities(text: Column) -> Column:
    """``struct<spans: array<struct<kind, rank, start, end>>, labelled: array<struct<contexts, start, end, known, value>>>``."""

    def make():
        rank = {kind: i for i, kind in enumerate(KINDS)}

        def each(value: str | None) -> dict:
            value = value or ""
            known = find_entities(value)
            return {
                "spans": [{"kind": k, "rank": rank[k], "start": start, "end": end} for k, start, end in known],
                "labelled": find_in_context(value, known),
            }

        return each

    span = pa.struct([("kind", pa.string()), ("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    labelled = pa.struct([("contexts", pa.list_(pa.string())), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_()),
                          ("value", pa.string())])
    return text_function(
        make,
        "struct<spans:array<struct<kind:string,rank:int,start:bigint,end:bigint>>,"
        "labelled:array<struct<contexts:array<string>,start:bigint,end:bigint,known:boolean,value:string>>>",
        pa.struct([("spans", pa.list_(span)), ("labelled", pa.list_(labelled))]),
    )(text)


def trusted_contexts(pairs: DataFrame, least_known: int = 3, least_share: float = 0.5) -> DataFrame:
    """Contexts behind which personal data stands, by repeated scoring of the context-value graph.

    ``pairs`` holds ``context``, ``value`` and ``known``.  A context is trusted when at least
    ``least_known`` distinct values behind it are known and these are at least
    ``least_share`` of its distinct values.  All values behind trusted contexts are known
    in the next round; rounds go on until no context is added.  Copies of a text add no
    support, because only distinct values count.
    """
    edges = pairs.groupBy("context", F.xxhash64("value").alias("value")).agg(F.max("known").alias("known"))
    # Contexts with too few values can never be trusted; most contexts go here.
    many = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= least_known).select("context")
    edges = materialize(edges.join(many, "context", "left_semi"), "context-values")
    seeds = edges.where("known").select("value")
    known, trusted = seeds.distinct(), -1
    while True:
        contexts = materialize(
            edges.join(known.withColumn("seen", F.lit(1)), "value", "left")
            .groupBy("context").agg(F.count("seen").alias("n_known"), F.count("*").alias("n_values"))
            .where((F.col("n_known") >= least_known) & (F.col("n_known") >= least_share * F.col("n_values")))
            .select("context"),
            "contexts",
        )
        before, trusted = trusted, contexts.count()
        if trusted == before or not trusted:
            return contexts
        known = edges.join(contexts, "context", "left_semi").select("value").union(seeds).distinct()


def find_personal_data(docs: DataFrame, id_col: str, text_col: str, **scoring) -> DataFrame:
    """Personal data of every text: one row per input row with its id and ``spans``.

    ``spans`` is an array of ``struct<kind, rank, start, end>`` in code points, ends
    exclusive.  Kind ``labelled`` marks values that only a learned context gives away; a
    value that a fixed pattern's match touches is not listed again.  Null and empty
    texts have an empty array; repeated rows each get their own row.
    """
    found = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                    entities(F.col(text_col)).alias("found")).select("row", "id", "found.*"),
        "personal-data",
    )
    behind = (
        found.where(F.size("labelled") > 0).select("row", F.explode("labelled").alias("hit"))
        .select("row", "hit.*").withColumn("context", F.explode("contexts"))
    )
    contexts = trusted_contexts(behind.select("context", "value", "known"), **scoring)
    learned = (
        behind.where("not known").join(contexts, "context", "left_semi")
        .groupBy("row").agg(F.collect_set(F.struct(
            F.lit("labelled").alias("kind"), F.lit(KINDS.index("labelled")).alias("rank"), "start", "end")).alias("learned"))
    )
    plain = found.where(~F.exists("labelled", lambda s: ~s["known"])).select("id", "spans")
    added = (
        found.where(F.exists("labelled", lambda s: ~s["known"])).join(learned, "row", "left")
        .select("id", F.when(F.col("learned").isNull(), F.col("spans")).otherwise(F.concat("spans", "learned")).alias("spans"))
    )
    return plain.unionByName(added).withColumnRenamed("id", id_col)
