"""Finding secrets in texts and telling live ones from widely copied examples.

Patterns find candidate secrets.  A credential that works belongs to somebody, so
it stands in one owner's texts; a sample key from a manual is copied by many.  The
candidates' hashes are therefore counted over the whole corpus by distinct owner,
repository and text.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.columns import text_function
from roadwatch.session import materialize

# An assignment's keyword is read in either case; its value is the second group.
_ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_KEY = re.compile(r"[0-9a-f]{16,}")
# A run that could be a key of any issuer: long, with digits and letters of both cases.
_ANY_KEY = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}")
_LEAST_ASSIGNED = 12
_LEAST_ENTROPY = 3.5
KINDS = ("assign", "access", "hex", "key")


def _entropy(value: str) -> float:
    """Bits per character of a string's own character frequencies."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _is_mixed(value: str) -> bool:
    kinds = any(c.isdigit() for c in value), any(c.islower() for c in value), any(c.isupper() for c in value)
    return all(kinds) and _entropy(value) >= _LEAST_ENTROPY


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of each candidate in a text; positions in code points.

    Kind ``key`` lists only runs that no other candidate touches.
    """
    found = [
        ("assign", m.start(), m.end(), m[2]) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _LEAST_ASSIGNED
    ]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS_KEY.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX_KEY.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in _ANY_KEY.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if (at == len(known) or known[at][0] >= m.end()) and _is_mixed(m[0]):
            found.append(("key", m.start(), m.end(), m[0]))
    return found


def candidates(text: Column) -> Column:
    """``array<struct<kind, rank, start, end, value>>`` of a text's candidate secrets; null gives none."""

    def make():
        rank = {kind: i for i, kind in enumerate(KINDS)}
        return lambda value: [
            {"kind": k, "rank": rank[k], "start": start, "end": end, "value": secret}
            for k, start, end, secret in find_candidates(value or "")
        ]

    fields = [("kind", pa.string()), ("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]
    return text_function(
        make, "array<struct<kind:string,rank:int,start:bigint,end:bigint,value:string>>", pa.list_(pa.struct(fields))
    )(text)


def find_secrets(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str | None = None,
                 shared_from: int = 2, widespread_from: int = 10) -> DataFrame:
    """Secrets of every text, each with how many owners, repositories and texts hold its value.

    Returns one row per input row: the id, and ``secrets``, an array of
    ``struct<kind, rank, start, end, value_hash, owners, repositories, texts, live>``.  A
    value is a copied example (``live`` false) where ``shared_from`` or more owners hold it
    in as many different texts, or where one owner has it in ``widespread_from`` or more
    repositories and texts.  Equal texts count once, so a mirrored document does not make its
    key an example.  Every secret is listed, live or not.  Texts without secrets and null
    texts have an empty array; a null owner counts as one more owner.  Without a repository
    column every id is a repository.  Values leave the texts only as hashes.
    """
    text = F.col(text_col)
    found = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository_col or id_col).cast("string"), F.lit("")).alias("repository"),
            F.xxhash64(text).alias("content"),
            candidates(text).alias("found"),
        ).withColumn("found", F.transform("found", lambda s: s.withField("value", F.sha2(s["value"], 256)))),
        "credentials",
    )
    hits = found.where(F.size("found") > 0).select("row", "id", "owner", "repository", "content", F.explode("found").alias("hit"))
    spread = hits.groupBy(F.col("hit.value").alias("value")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"),
        F.count_distinct("content").alias("texts"))
    shared = (F.col("owners") >= shared_from) & (F.col("texts") >= shared_from)
    widespread = (F.col("repositories") >= widespread_from) & (F.col("texts") >= widespread_from)
    judged = (
        hits.join(spread, F.col("hit.value") == spread["value"])
        .select("row", "id", F.struct(
            F.col("hit.kind").alias("kind"), F.col("hit.rank").alias("rank"), F.col("hit.start").alias("start"),
            F.col("hit.end").alias("end"), F.col("hit.value").alias("value_hash"), "owners", "repositories", "texts",
            (~(shared | widespread)).alias("live")).alias("secret"))
        .groupBy("row").agg(F.first("id").alias("id"), F.collect_list("secret").alias("secrets")).drop("row")
    )
    kind = judged.schema["secrets"].dataType
    clean = found.where(F.size("found") == 0).select("id", F.array().cast(kind).alias("secrets"))
    return clean.unionByName(judged).withColumnRenamed("id", id_col)
