"""Secrets in texts, with the parts of a credential linked across a text.

Assignments to secret names, cloud access keys and long hexadecimal strings
are secrets by their form. A login name, a random-looking string or a network
address is not, unless another part that completes it stands nearby: those weak
candidates are joined with the parts around them and reported only if a
complementary one is among these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import mapped
from loam.session import cut_lineage

KINDS = ("assign", "access", "hex", "login", "opaque", "endpoint")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LOGIN = re.compile(r"""\b(?:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?[\w.@-]+""",
                   re.IGNORECASE | re.ASCII)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])"
                    r"(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}")
ENDPOINT = re.compile(r"https?://[^\s\"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b", re.ASCII)
# What a part is (1 identifier, 2 secret, 4 address) and what completes a weak one.
ROLE = {"assign": 2, "access": 1, "hex": 2, "login": 1, "opaque": 2, "endpoint": 4}
COMPLETED_BY = {"login": 2, "opaque": 1 | 4, "endpoint": 2}
SCOPE = 200


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of what is a secret by its form."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def weak_spans(text: str) -> list[tuple[int, int, int]]:
    """Candidates that need another part, without those inside a strong span."""
    return [(m.start(), kind, m.end()) for kind, pattern in ((3, LOGIN), (4, OPAQUE), (5, ENDPOINT))
            for m in pattern.finditer(text)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        strong, weak = [], []
        for value in batch["text"]:
            text = value.as_py() or ""
            own = strong_spans(text)
            some = [s for s in weak_spans(text)
                    if not any(a < s[2] and s[0] < b for a, _, b in own)] \
                if re.search("[0-9:=]", text) else []
            strong.append([dict(zip(("start", "kind", "end"), s)) for s in own])
            weak.append([dict(zip(("start", "kind", "end"), s)) for s in some])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(strong, span), pa.array(weak, span)],
            ["doc_id", "text_hash", "strong", "weak"])


def _of_kind(values: dict[str, int], kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(values.get(k, 0)) for k in KINDS]), kind + 1)


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak parts (row, text_hash, start, kind, end) that a complementary part completes.

    The two parts don't overlap, and at most SCOPE characters lie between them,
    wherever they stand in the text. Each part meets those that begin in the
    scope it ends in or the next one; a scope of that length holds few parts.
    """
    part, scope = F.struct("start", "kind", "end"), F.floor(F.col("end") / SCOPE)
    one = parts.select("row", "text_hash", part.alias("one"),
                       F.explode(F.array(scope, scope + 1)).alias("scope"))
    two = parts.select("row", "text_hash", part.alias("two"),
                       F.floor(F.col("start") / SCOPE).alias("scope"))
    between = F.col("two.start") - F.col("one.end")

    def completed(weak: str, other: str) -> Column:
        return F.when(_of_kind(COMPLETED_BY, F.col(f"{weak}.kind")).bitwiseAND(
            _of_kind(ROLE, F.col(f"{other}.kind"))) != 0, F.col(weak))

    return (one.join(two, ["row", "text_hash", "scope"]).filter(between.between(0, SCOPE))
            .select("row", "text_hash", F.explode(F.array_compact(F.array(
                completed("one", "two"), completed("two", "one")))).alias("part"))
            .select("row", "text_hash", "part.*").distinct())


def _written(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the secrets in the text.

    n_assign, n_access and n_hex count those known by their form; base_sha256
    is the digest of their list; spans lists them and the linked weak parts as
    kind:start:end in characters, by start. Null texts are empty. Rows that
    repeat get equal results; other columns are ignored.
    """
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"),
                       F.xxhash64("text").alias("text_hash"))
    one = "array<struct<start:int,kind:int,end:int>>"
    found = cut_lineage(mapped(read, _scan, f"doc_id long, text_hash long, strong {one}, weak {one}")
                        .withColumn("row", F.xxhash64("doc_id", "text_hash")))
    parts = found.filter("size(weak) > 0").select(
        "row", "text_hash", F.explode(F.concat("strong", "weak")).alias("s")).select(
        "row", "text_hash", "s.*")
    added = linked_parts(parts).groupBy("row", "text_hash").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    kinds = F.transform("strong", lambda s: s["kind"])
    count = [(F.size("strong") - F.size(F.array_remove(kinds, k))).cast("long").alias(name)
             for k, name in enumerate(("n_assign", "n_access", "n_hex"))]
    every = F.array_sort(F.concat("strong", F.coalesce("added", F.array().cast(one))))
    return found.join(added, ["row", "text_hash"], "left").select(
        "doc_id", *count, F.sha2(F.encode(_written(F.col("strong")), "UTF-8"), 256)
        .alias("base_sha256"), _written(every).alias("spans"))
