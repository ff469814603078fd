"""Find credentials in texts, and the parts of credentials that only together are one.

Three kinds stand for themselves: a value assigned to a telling name (``assign``), a
cloud access key id (``access``) and a long hexadecimal string (``hex``). Weaker signs
are everywhere in clean text: a user name, a long string of letters and digits, an address.
They are reported only where complementary parts meet within ``SCOPE`` characters:

* ``weak_secret`` with an identifier or an endpoint,
* ``weak_id`` with a secret,
* ``endpoint`` with both an identifier and a secret.

Parts become rows and meet in an interval join on the text and its stretches of
``SCOPE`` characters, so each part sees a bounded number of others, however long the
text. Everything is Spark's own expressions, joins and windows.

Defined cases: a null text is empty; positions count code points, ends are exclusive;
matches of a kind don't overlap, and one that is too short is dropped with its text
used up; repeated rows are scanned one by one; a null id passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.tables import free_name, stored, stored_by

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group whose length counts and the least length; the order breaks ties.
KINDS = (
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]++", 0, 24),
    ("weak_secret", r"""(?i:\b(?:pwd|pass|auth|bearer|private_?key|access_?key|credentials?))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+|(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{40,}+=*""", 0, 10),
    ("weak_id", r"""(?i:\b(?:user(?:name|_?id)?|login|client_?id|key_?id|account_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.=-]+""", 0, 6),
    ("endpoint", r"""\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
)
BASE = 3
SCOPE = 200
MASK = "[secret]"


def _hits(text: str, number: int):
    """Gap before, length and counted length of every match of a kind; null if none is long enough."""
    kind, pattern, group, least = KINDS[number]
    p, t = F.lit(pattern), F.col(text)
    # a hexadecimal string that is long enough is a whole run, so only those need listing
    p = F.lit(r"[0-9a-f]{24,}+") if kind == "hex" else p
    gaps, found = F.split(t, p, -1), F.regexp_extract_all(t, p, F.lit(0))
    counted = F.regexp_extract_all(t, p, F.lit(group)) if group else found
    hits = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit"), counted.alias("part")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["hit"]), F.lit(0)).alias("size"), F.coalesce(F.length(x["part"]), F.lit(0)).alias("counted")))
    return F.when(F.rlike(t, p), hits)


def scanned(docs: DataFrame, text: str, carry: list[str], by_row: bool = False) -> tuple[DataFrame, str, str]:
    """The columns ``carry`` with a row number and the matches of every kind, stored; the two new names."""
    row, hits, body = free_name(docs, "row"), free_name(docs, "hits"), free_name(docs, "body")
    rows = docs.select(*(F.col(f"`{c}`") for c in carry), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(body))
    rows = rows.select(*(F.col(f"`{c}`") for c in carry), F.monotonically_increasing_id().alias(row), F.array(*(_hits(body, k) for k in range(len(KINDS)))).alias(hits))
    return (stored_by(rows, row, "secret-hits") if by_row else stored(rows, "secret-hits")), row, hits


def spans(rows: DataFrame, row: str, hits: str) -> DataFrame:
    """``row``, ``kind`` (its number in ``KINDS``), ``start`` and ``end`` of everything to report."""
    each = rows.select(F.col(row).alias("row"), F.posexplode(hits).alias("kind", "list")).where("list is not null")
    each = each.select("row", "kind", F.posexplode("list").alias("n", "hit")).select("row", "kind", "n", "hit.*")
    before = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    least = F.array(*(F.lit(k[3]) for k in KINDS))
    parts = each.withColumn("end", F.sum(F.col("gap").cast("long") + F.col("size")).over(before)).where((F.col("size") > 0) & (F.col("counted") >= F.get(least, F.col("kind"))))
    parts = stored(parts.select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end"), "secret-parts")
    base, weak = parts.where(F.col("kind") < BASE), parts.where(F.col("kind") >= BASE)

    stretch = F.floor(F.col("start") / SCOPE)
    near = parts.select("row", F.explode(F.sequence(stretch - 1, F.floor(F.col("end") / SCOPE) + 1)).alias("stretch"), F.col("kind").alias("k"), F.col("start").alias("s"), F.col("end").alias("e"))
    # a weak part can be longer than the scope, and its partner may stand at either end
    met = weak.withColumn("stretch", F.explode(F.sequence(stretch, F.floor(F.col("end") / SCOPE)))).join(near, ["row", "stretch"]).where((F.col("s") < F.col("end") + SCOPE) & (F.col("e") > F.col("start") - SCOPE))
    apart = (F.col("e") <= F.col("start")) | (F.col("s") >= F.col("end"))
    has = lambda *kinds: F.max(apart & F.col("k").isin(*kinds))
    met = met.groupBy("row", "kind", "start", "end").agg(
        has(0, 2, 3).alias("secret"), has(1, 4).alias("id"), has(5).alias("place"), F.max(~apart & (F.col("k") < BASE)).alias("known"))
    together = F.when(F.col("kind") == 3, F.col("id") | F.col("place")).when(F.col("kind") == 4, F.col("secret")).otherwise(F.col("id") & F.col("secret"))
    return base.unionByName(met.where(~F.col("known") & together).select("row", "kind", "start", "end"))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: ``doc_id`` and ``secrets``, an array of (start, kind, end), sorted;
    ``kind`` is a number in ``KINDS``."""
    rows, row, hits = scanned(docs, text, [doc_id])
    found = spans(rows, row, hits).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets"))
    ids = rows.select(F.col(row).alias("row"), F.col(doc_id))
    return ids.join(found, "row", "left").select(doc_id, F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets"))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each secret, and each group of overlapping ones, replaced by ``MASK``."""
    rows, row, hits = scanned(docs, text, docs.columns, by_row=True)
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    found = spans(rows, row, hits).withColumn("reach", F.max("end").over(before))
    order = Window.partitionBy("row").orderBy("start", "end")
    found = found.withColumn("run", F.sum(F.when(F.col("start") < F.col("reach"), 0).otherwise(1)).over(order))
    found = found.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    cuts, size = free_name(rows, "cuts"), F.length(F.col(f"`{text}`"))
    found = found.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(cuts))
    pieces = F.transform(F.col(cuts), lambda x, k: F.substring(F.col(f"`{text}`"), F.coalesce(F.get(F.col(cuts), k - 1)["end"], F.lit(0)).cast("int") + 1, (x["start"] - F.coalesce(F.get(F.col(cuts), k - 1)["end"], F.lit(0))).cast("int")))
    rest = F.substring(F.col(f"`{text}`"), (F.element_at(cuts, -1)["end"] + 1).cast("int"), size)
    masked = F.when(F.col(cuts).isNull(), F.col(f"`{text}`")).otherwise(F.concat(F.array_join(pieces, MASK), F.lit(MASK), rest))
    return rows.join(found, row, "left").select(*(masked.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))
