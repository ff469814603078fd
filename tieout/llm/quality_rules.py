"""Text quality: measures of a text, and a learned list of rules that rejects poor ones.

The measures are plain Spark expressions.  The rules are learned from labelled
texts by sequential covering: a rule starts empty and grows by the threshold
that best separates rejected from good texts among the rows it still matches;
it is then pruned on rows it was not grown on, kept if it is precise enough
there, and the rows it covers are set aside before the next rule.  The outcome
is an ordered list of readable conditions and one Spark ``CASE`` expression.
Every step aggregates all labelled rows in Spark; the driver sees only counts
per measure and threshold.

Defined cases: a null text counts as empty; an empty text has no words and all
its measures are 0; repeated rows are judged one by one; labels that are null
or have no text are ignored; without usable labels the list is empty and only
the fixed minimum rules apply.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.tables import free_name, stored

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")

#: What rules may test: shares that mean the same for short and long texts.
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    below: bool
    threshold: float

    def column(self, measures: str) -> Column:
        value = feature(measures, self.feature)
        return value < self.threshold if self.below else value >= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'<' if self.below else '>='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def feature(measures: str, name: str) -> Column:
    text = FEATURES[name]
    for count in sorted(COUNTS, key=len, reverse=True):
        text = text.replace(count, f"`{measures}`.{count}")
    return F.expr(text).cast("double")


def with_measures(docs: DataFrame, text: str = "text", measures: str = "measures") -> DataFrame:
    """``docs`` plus a struct column with the counts in ``COUNTS``.

    A repeated word is one in a three-word window found twice or more in its
    text.  Windows are compared by 64-bit hashes; only texts that have equal
    ones sort them, and no rows are shuffled.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns]
    t, w, g, s, p = (free_name(docs, f"_{measures}_{x}") for x in ("text", "words", "windows", "sorted", "places"))
    df = docs.select(*keep, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(t))
    df = df.select(*keep, t, F.array_remove(F.split(t, GAP, -1), "").alias(w))
    starts = F.sequence(F.lit(0), F.size(w) - 3)
    window = lambda i: F.xxhash64(F.col(w)[i], F.col(w)[i + 1], F.col(w)[i + 2])
    df = df.select(*keep, t, w, F.when(F.size(w) > 3, F.transform(starts, window)).alias(g))
    repeats = F.size(F.array_distinct(g)) < F.size(g)
    ranked = F.sort_array(F.transform(F.col(g), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.select(*keep, t, w, F.when(repeats, ranked).alias(s))
    equal = lambda e, k: (F.get(F.col(s), k - 1)["h"] == e["h"]) | (F.get(F.col(s), k + 1)["h"] == e["h"])
    places = F.transform(F.col(s), lambda e, k: F.when(equal(e, k), e["i"]))
    df = df.select(*keep, t, w, F.sort_array(F.array_compact(places)).alias(p))
    covered = F.aggregate(
        F.transform(F.col(p), lambda x, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), x - F.get(F.col(p), k - 1)))),
        F.lit(0), lambda a, x: a + x)
    lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select(*keep, t, w, lines.alias(s), F.coalesce(covered, F.lit(0)).alias(p))
    values = {
        "n_words": F.size(w), "word_chars": F.length(F.array_join(w, "")), "n_symbols": F.regexp_count(t, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(s) - F.size(F.array_distinct(s)), "n_repeat_words": F.col(p),
        "n_capitals": F.regexp_count(t, F.lit(r"\p{Lu}")), "n_marks": F.regexp_count(t, F.lit(r"[!?;:=+~^@_\\/]")),
        "n_lines": F.size(s),
    }
    return df.select(*keep, F.struct(*(values[c].cast("long").alias(c) for c in COUNTS)).alias(measures))


def fails_minimum(measures: str = "measures") -> Column:
    """Too few words, or more than half of them repeated."""
    m = F.col(measures)
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def learn_rules(
    labelled: DataFrame, poor: str, measures: str = "measures", max_rules: int = 8, max_conditions: int = 3,
    n_thresholds: int = 24, min_precision: float = 0.95, min_rows: int = 5,
) -> list[Rule]:
    """Rules that pick out the rows whose boolean column ``poor`` is true.

    A third of the rows, chosen by a hash of all their columns, is held back for
    pruning.  ``min_precision`` is the share of rejected texts that must be
    poor in both parts, ``min_rows`` the least number of poor rows to cover.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col(poor).isNotNull()).select(
        F.col(poor).cast("int").alias("y"), (F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0).alias("held"),
        *(feature(measures, n).alias(n) for n in names))
    steps = [i / (n_thresholds + 1) for i in range(1, n_thresholds + 1)]
    cuts_of = lambda part: part.select(*(F.percentile_approx(n, steps, 10_000).alias(n) for n in names)).first()
    found = [cuts_of(rows), cuts_of(rows.where("y = 1"))]
    cuts = {n: sorted({x for r in found for x in (r[n] or []) if math.isfinite(x)}) for n in names}
    at_or_over = lambda n: sum((F.when(F.col(n) >= c, 1).otherwise(0) for c in cuts[n][1:]), F.when(F.col(n) >= cuts[n][0], 1).otherwise(0))
    if not all(cuts.values()):
        return []
    rows = stored(rows.select("y", "held", *(at_or_over(n).cast("int").alias(n) for n in names)), "labelled-measures")
    test = lambda c: F.col(c.feature) <= cuts[c.feature].index(c.threshold) if c.below else F.col(c.feature) > cuts[c.feature].index(c.threshold)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule: Rule = ()
        part = rows.where(~F.col("held"))
        while len(rule) < max_conditions:
            best = _best_condition(part, names, cuts, min_rows)
            if best is None:
                break
            rule += (best[0],)
            part = part.where(test(best[0]))
            if not best[1]:
                break
        rule = _pruned(rows, rule, test, min_precision, min_rows)
        if not rule:
            break
        rules.append(rule)
        matched = F.lit(True)
        for c in rule:
            matched = matched & test(c)
        rows = rows.where(~matched)
    return rules


def _best_condition(part: DataFrame, names: list[str], cuts: dict, min_rows: int) -> tuple[Condition, int] | None:
    """The threshold with the largest information gain for poor rows, and the good rows left."""
    cells = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("bin")) for n in names)))
    counts = part.select("y", cells.alias("cell")).groupBy("cell.name", "cell.bin").agg(
        F.sum("y").alias("poor"), F.sum(1 - F.col("y")).alias("good")).collect()
    by = {n: {} for n in names}
    for r in counts:
        by[r["name"]][r["bin"]] = (r["poor"], r["good"])
    all_poor, all_good = (sum(x[k] for x in by[names[0]].values()) for k in (0, 1))
    if all_poor < min_rows or not all_good:
        return None
    base, best = math.log2(all_poor / (all_poor + all_good)), None
    for n in names:
        poor = good = 0
        for k, cut in enumerate(cuts[n]):
            poor, good = (a + b for a, b in zip((poor, good), by[n].get(k, (0, 0))))
            for below, p, g in ((True, poor, good), (False, all_poor - poor, all_good - good)):
                if p >= min_rows:
                    gain = p * (math.log2(p / (p + g)) - base)
                    if gain > 1e-9 and (best is None or gain > best[0]):
                        best = (gain, Condition(n, below, cut), g)
    return best and best[1:]


def _pruned(rows: DataFrame, rule: Rule, test, min_precision: float, min_rows: int) -> Rule:
    """The beginning of ``rule`` that does best on the held-back rows, or nothing."""
    if not rule:
        return ()
    matched, sums = F.lit(True), []
    for k, c in enumerate(rule):
        matched = matched & test(c)
        for held in (0, 1):
            here = matched & (F.col("held").cast("int") == held)
            sums += [F.sum(F.when(here, F.col("y"))).alias(f"p{k}{held}"), F.count(F.when(here, 1)).alias(f"n{k}{held}")]
    got, best, score = rows.agg(*sums).first(), (), -1.0
    for k in range(len(rule)):
        (p0, n0), (p1, n1) = ((got[f"p{k}{h}"] or 0, got[f"n{k}{h}"]) for h in (0, 1))
        if p0 + p1 >= min_rows and p0 >= min_precision * n0 and p1 >= min_precision * n1 and (2 * p1 - n1) > score:
            best, score = rule[: k + 1], 2 * p1 - n1
    return best


def rejected_by(rules: list[Rule], measures: str = "measures") -> Column:
    """The number, from 1, of the first rule that a row meets; null if none."""
    out = None
    for k, rule in enumerate(rules, 1):
        met = F.lit(True)
        for c in rule:
            met = met & c.column(measures)
        out = F.when(met, k) if out is None else out.when(met, k)
    return F.lit(None).cast("int") if out is None else out


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality",
          verdict: str = "verdict", carry: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with a struct ``verdict``: the measures,
    ``base_failed``, ``rule`` (text of the learned rule met, else null) and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality``, 0 for texts to reject.
    """
    m = free_name(docs, "measures")
    rows = with_measures(docs, text, m).select(*(F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)), m)
    rows = stored(rows, "text-measures")
    marks = labels.select(F.col(doc_id).alias("_id"), (F.col(quality) == 0).alias("_poor"))
    labelled = rows.select(F.col(f"`{doc_id}`").alias("_id"), m).where(~fails_minimum(m)).join(marks, "_id").select("_id", m, "_poor")
    rules = learn_rules(labelled, "_poor", m)
    number = free_name(rows, "rule")
    said = F.array(*(F.lit(" and ".join(map(str, r))) for r in rules)).cast("array<string>")
    rows = rows.withColumn(number, rejected_by(rules, m))
    fields = [F.col(m)[c].alias(c) for c in COUNTS]
    return rows.withColumn(verdict, F.struct(
        *fields, fails_minimum(m).alias("base_failed"), F.get(said, F.col(number) - 1).alias("rule"),
        (~fails_minimum(m) & F.col(number).isNull()).alias("kept"))).drop(m, number)
