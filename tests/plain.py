"""The reconciliation once more in plain Python, row by row, to compare the jobs with.

Money is whole cents.  Rows are dicts; a verdict is a dict of what the reports need.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq

CHECKS = {
    "payment": ("payments", "payment_id", "payment_amount", "payment_date", "payment_method", "remits", "remit_amount"),
    "charge": ("utility_charges", "charge_id", "charge_amount", "charge_date", "charge_type", "cust_charges", "cust_charge_amount"),
    "adjustment": ("adjustment_amts", "adjustment_id", "adjustment_amt", "adj_date", "reason_code", "adjustments", "adjustments_amount"),
}
SUMMARIES = ("remits", "cust_charges", "adjustments", "export_rc")
CYCLE_FEEDS = ("payments", "utility_charges", "adjustment_amts", *SUMMARIES)


def cents(x) -> int | None:
    return None if x is None else round(x * 100)


def load(folder: str) -> dict[str, list[dict]]:
    tables = {t: pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("accounts", *CYCLE_FEEDS)}
    for rows in tables.values():
        for row in rows:
            row.update({k: cents(v) for k, v in row.items() if isinstance(v, float)})
    return tables


def key(row: dict) -> tuple:
    return row["account_id"], row["batch_id"]


def ambiguous(tables: dict) -> set:
    """Keys with several rows in a summary; what the jobs return for them isn't fixed."""
    return {k for t in SUMMARIES for k, n in Counter(map(key, tables[t])).items() if n > 1}


def by_key(rows: list[dict]) -> dict:
    out = defaultdict(list)
    for row in rows:
        out[key(row)].append(row)
    return out


def zeroed(tables: dict) -> list[dict]:
    """Every ledger row with its flags: a repeat is zeroed while all repeats up to it fit the excess."""
    out = []
    for check, (ledger, record, amount, date, category, summary, target) in CHECKS.items():
        targets = {key(r): r[target] for r in tables[summary]}
        for k, rows in by_key(tables[ledger]).items():
            goal = targets.get(k) if k[0] is not None else None
            excess = sum(r[amount] or 0 for r in rows) - (goal or 0)
            seen, numbered = Counter(), []
            for r in sorted(rows, key=lambda r: r[record]):
                seen[r[amount]] += 1
                numbered.append((seen[r[amount]], r[record], r))
            spent = {True: 0, False: 0}
            for number, _, r in sorted(numbered, key=lambda x: x[:2]):
                value, gone = r[amount], False
                if number > 1 and value:
                    spent[value > 0] += value
                    gone = (value > 0) == (excess > 0) and excess != 0 and abs(spent[value > 0]) <= abs(excess)
                out.append({"check": check, "id": r[record], "key": k, "amount": value, "duplicate": number > 1, "zeroed": gone, "date": r[date], "category": r[category]})
    return out


def checked(tables: dict, rows: list[dict]) -> dict:
    """Per check and key with a summary: target, adjusted sum and whether they tie."""
    sums = Counter()
    for r in rows:
        sums[r["check"], r["key"]] += 0 if r["zeroed"] else r["amount"] or 0
    out = {}
    for check, (*_, summary, target) in CHECKS.items():
        for r in tables[summary]:
            total = sums[check, key(r)]
            out[check, key(r)] = (r[target], total, None if r[target] is None else abs(total - r[target]) <= 1)
    return out


def verdicts(tables: dict) -> dict:
    """Per key with all four summaries: flags and gaps of the checks, status, zeroed records."""
    rows = zeroed(tables)
    ties, gone = checked(tables, rows), defaultdict(Counter)
    for r in rows:
        if r["zeroed"]:
            gone[r["key"]][r["check"], r["id"]] += 1
    summary = {t: {key(r): r for r in tables[t]} for t in SUMMARIES}
    out = {}
    for k in set.intersection(*(set(summary[t]) for t in SUMMARIES)):
        remit, charge, adj, reported = (summary[t][k][c] for t, c in zip(SUMMARIES, ("remit_amount", "cust_charge_amount", "adjustments_amount", "reported_rc_difference")))
        computed = None if None in (remit, charge, adj) else charge + adj - remit
        flags = {c: ties[c, k][2] for c in CHECKS}
        flags["rc"] = None if None in (computed, reported) else abs(computed - reported) <= 1
        gaps = {c: None if ties[c, k][0] is None else abs(ties[c, k][1] - ties[c, k][0]) for c in CHECKS}
        gaps["rc"] = None if flags["rc"] is None else abs(computed - reported)
        out[k] = {"flags": flags, "gaps": gaps, "computed": computed, "status": "GREEN" if all(flags.values()) else "RED", "zeroed": gone[k], "date": summary["remits"][k]["remit_date"]}
    return out


def first_loads(tables: dict) -> dict:
    out = {}
    for t in CYCLE_FEEDS:
        for r in tables[t]:
            out[r["batch_id"]] = min(out.get(r["batch_id"], "9"), r["generated_at"])
    return out


def as_first_loaded(tables: dict) -> dict:
    loads = first_loads(tables)
    return {t: [r for r in rows if t == "accounts" or r["generated_at"] <= loads[r["batch_id"]]] for t, rows in tables.items()}
