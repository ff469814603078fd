"""Independent DuckDB statements of what jobs return, used by tests.

Statements on feeds read the Parquet feeds as views named after them.  Reports read
what other jobs return, as tables named ``zeroed``, ``rollup``, ``reconciliation`` and
``recon_export``; those jobs themselves are compared with a plain Python version.
"""

from __future__ import annotations

_STAGED = """
stg_accounts AS (
  SELECT account_id, customer_name, service_type, city, state,
         CAST(enrolled_date AS DATE) AS enrolled_date FROM accounts),
stg_payments AS (
  SELECT payment_id, account_id, batch_id, CAST(payment_date AS DATE) AS payment_date,
         payment_method, CAST(payment_amount AS DECIMAL(12,2)) AS payment_amount FROM payments),
stg_remits AS (
  SELECT remit_id, account_id, batch_id, CAST(remit_date AS DATE) AS remit_date,
         CAST(remit_amount AS DECIMAL(12,2)) AS remit_amount FROM remits),
stg_utility_charges AS (
  SELECT charge_id, account_id, batch_id, CAST(charge_date AS DATE) AS charge_date,
         charge_type, CAST(charge_amount AS DECIMAL(12,2)) AS charge_amount FROM utility_charges),
stg_cust_charges AS (
  SELECT cust_charge_id, account_id, batch_id,
         CAST(cust_charge_amount AS DECIMAL(12,2)) AS cust_charge_amount FROM cust_charges),
stg_adjustment_amts AS (
  SELECT adjustment_id, account_id, batch_id, CAST(adj_date AS DATE) AS adj_date,
         reason_code, CAST(adjustment_amt AS DECIMAL(12,2)) AS adjustment_amt FROM adjustment_amts),
stg_adjustments AS (
  SELECT adjustments_id, account_id, batch_id,
         CAST(adjustments_amount AS DECIMAL(12,2)) AS adjustments_amount FROM adjustments),
stg_export_rc AS (
  SELECT export_id, account_id, batch_id, CAST(export_date AS DATE) AS export_date,
         CAST(reported_rc_difference AS DECIMAL(12,2)) AS reported_rc_difference FROM export_rc),
assembled AS (
  SELECT r.account_id || '|' || r.batch_id AS recon_id, r.account_id, r.batch_id,
         r.remit_id, c.cust_charge_id, a.adjustments_id, x.export_id,
         r.remit_date, r.remit_amount, c.cust_charge_amount, a.adjustments_amount, x.reported_rc_difference
    FROM stg_remits r
    JOIN stg_cust_charges c ON c.account_id = r.account_id AND c.batch_id = r.batch_id
    JOIN stg_adjustments a ON a.account_id = r.account_id AND a.batch_id = r.batch_id
    JOIN stg_export_rc x ON x.account_id = r.account_id AND x.batch_id = r.batch_id)"""

_REPORTS = """
classes AS (
  SELECT recon_id, account_id, batch_id,
         CASE WHEN status = 'GREEN' AND total_zeroed_rows > 0 THEN 'repaired'
              WHEN needs_manual_review THEN 'review'
              WHEN NOT rc_check_passed AND NOT needs_manual_review THEN 'misreport'
              WHEN status = 'GREEN' AND total_zeroed_rows = 0 THEN 'clean' END AS outcome_class
    FROM reconciliation),
kpis AS (
  SELECT batch_id, min(remit_date) AS cycle_date, count(*) AS accounts,
         count(*) FILTER (WHERE status = 'GREEN') AS green,
         count(*) FILTER (WHERE status = 'RED') AS red,
         count(*) FILTER (WHERE needs_manual_review) AS manual_review,
         CAST((2000 * count(*) FILTER (WHERE status = 'GREEN') + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0
           AS match_rate_pct,
         sum(CASE WHEN abs(computed_rc_difference) > 0.01 THEN abs(computed_rc_difference) ELSE 0 END) AS open_rc,
         sum(total_zeroed_rows) AS zeroed_rows
    FROM reconciliation GROUP BY batch_id),
open_diffs AS (
  SELECT recon_id, account_id, batch_id, computed_rc_difference,
         CASE WHEN computed_rc_difference > 0 THEN 'remit short (owed)' ELSE 'remit over' END AS direction
    FROM recon_export WHERE abs(computed_rc_difference) > 0.01)"""



def _q(select: str) -> str:
    """A statement on the feeds alone."""
    return "WITH" + _STAGED + "\n" + select.strip() + "\n"


def _r(select: str) -> str:
    """A statement on the feeds and on what other jobs return."""
    return "WITH" + _STAGED + "," + _REPORTS + "\n" + select.strip() + "\n"


_EXPORT_COLS = (
    "recon_id, account_id, customer_name, batch_id, remit_date, status, status_color, "
    "payment_check_passed, charge_check_passed, adjustment_check_passed, rc_check_passed, "
    "needs_manual_review, remit_amount, payment_adjusted_sum, cust_charge_amount, charge_adjusted_sum, "
    "adjustments_amount, adjustment_adjusted_sum, computed_rc_difference, reported_rc_difference, "
    "total_zeroed_rows, total_zeroed_amount, notes, sox_adjustment_note, approval_status"
)

# ---- staging ------------------------------------------------------------------
STG_ACCOUNTS = _q("SELECT * FROM stg_accounts")
STG_PAYMENTS = _q("SELECT * FROM stg_payments")
STG_REMITS = _q("SELECT * FROM stg_remits")
STG_UTILITY_CHARGES = _q("SELECT * FROM stg_utility_charges")
STG_CUST_CHARGES = _q("SELECT * FROM stg_cust_charges")
STG_ADJUSTMENT_AMTS = _q("SELECT * FROM stg_adjustment_amts")
STG_ADJUSTMENTS = _q("SELECT * FROM stg_adjustments")
STG_EXPORT_RC = _q("SELECT * FROM stg_export_rc")
DIM_ACCOUNT = _q("SELECT * FROM stg_accounts")

# ---- zero-out -------------------------------------------------------------------
OCCURRENCE_NUMBER = _q("""
SELECT charge_id, account_id, batch_id, charge_amount,
       row_number() OVER (PARTITION BY account_id, batch_id, charge_amount ORDER BY charge_id) AS occurrence_num
  FROM stg_utility_charges""")
GROUP_EXCESS = _q("""
SELECT d.charge_id, d.account_id, d.batch_id, s.cust_charge_amount AS target_amount,
       sum(d.charge_amount) OVER (PARTITION BY d.account_id, d.batch_id) AS raw_detail_sum,
       sum(d.charge_amount) OVER (PARTITION BY d.account_id, d.batch_id)
         - coalesce(s.cust_charge_amount, 0) AS excess_amount
  FROM stg_utility_charges d
  LEFT JOIN stg_cust_charges s ON s.account_id = d.account_id AND s.batch_id = d.batch_id""")
ATTACH_TARGET = _q("""
SELECT p.payment_id, p.account_id, p.batch_id, p.payment_amount, r.remit_id, r.remit_amount AS target_amount
  FROM stg_payments p LEFT JOIN stg_remits r ON r.account_id = p.account_id AND r.batch_id = p.batch_id""")

# ---- tie-out and verdict -----------------------------------------------------------
_TOTALS = """
  SELECT check_name, account_id, batch_id, sum(original_amount) AS raw_sum, sum(adjusted_amount) AS adjusted_sum,
         count(*) AS detail_rows, count(*) FILTER (WHERE is_duplicate) AS duplicate_rows,
         count(*) FILTER (WHERE is_zeroed) AS zeroed_rows,
         sum(CASE WHEN is_zeroed THEN original_amount END) AS zeroed_amount
    FROM zeroed GROUP BY check_name, account_id, batch_id"""
DETAIL_TOTALS = _r(_TOTALS)
STACK_CHECKS = _q("""
SELECT 'payment' AS check_name, remit_id AS summary_id, account_id, batch_id, remit_amount AS target_amount FROM stg_remits
UNION ALL SELECT 'charge', cust_charge_id, account_id, batch_id, cust_charge_amount FROM stg_cust_charges
UNION ALL SELECT 'adjustment', adjustments_id, account_id, batch_id, adjustments_amount FROM stg_adjustments""")
SUMMARY_LEFT_DETAIL = _r(f"""
SELECT s.cust_charge_id, s.account_id, s.batch_id, s.cust_charge_amount AS target_amount,
       coalesce(t.raw_sum, 0) AS raw_detail_sum, coalesce(t.adjusted_sum, 0) AS adjusted_detail_sum,
       coalesce(t.detail_rows, 0) AS detail_rows
  FROM stg_cust_charges s
  LEFT JOIN ({_TOTALS}) t ON t.check_name = 'charge' AND t.account_id = s.account_id AND t.batch_id = s.batch_id""")
ASSEMBLE_SUMMARIES = _q("SELECT * FROM assembled")
RC_IDENTITY_CHECK = _q("""
SELECT recon_id, remit_id, cust_charge_id, adjustments_id, export_id,
       (cust_charge_amount + adjustments_amount) - remit_amount AS computed_rc_difference,
       reported_rc_difference,
       abs((cust_charge_amount + adjustments_amount) - remit_amount - reported_rc_difference) <= 0.01
         AS rc_check_passed
  FROM assembled""")
ZEROED_TOTALS = _r("SELECT recon_id, account_id, batch_id, total_zeroed_rows, total_zeroed_amount FROM reconciliation")
VERDICT_ROUTING = _r("""
SELECT recon_id, account_id, batch_id, payment_check_passed, charge_check_passed, adjustment_check_passed,
       rc_check_passed, all_checks_passed, status, needs_manual_review FROM reconciliation""")
RECON_NOTES = _r("SELECT recon_id, account_id, batch_id, notes FROM reconciliation")
AUDIT_NOTES = _r("SELECT recon_id, account_id, batch_id, sox_adjustment_note, approval_status FROM reconciliation")
ATTACH_CUSTOMER = _r("""
SELECT v.recon_id, v.account_id, v.batch_id, v.status, a.customer_name
  FROM reconciliation v JOIN stg_accounts a ON a.account_id = v.account_id""")
CHECK_BREAKDOWN = _r("""
SELECT recon_id, account_id, batch_id, check_name, raw_sum, repaired_sum, target_amount,
       repaired_sum - target_amount AS variance, check_passed
  FROM (
    SELECT recon_id, account_id, batch_id, 'payment' AS check_name, payment_raw_sum AS raw_sum,
           payment_adjusted_sum AS repaired_sum, remit_amount AS target_amount, payment_check_passed AS check_passed
      FROM reconciliation
    UNION ALL
    SELECT recon_id, account_id, batch_id, 'charge', charge_raw_sum, charge_adjusted_sum, cust_charge_amount,
           charge_check_passed FROM reconciliation
    UNION ALL
    SELECT recon_id, account_id, batch_id, 'adjustment', adjustment_raw_sum, adjustment_adjusted_sum,
           adjustments_amount, adjustment_check_passed FROM reconciliation
    UNION ALL
    SELECT recon_id, account_id, batch_id, 'rc', computed_rc_difference, computed_rc_difference,
           reported_rc_difference, rc_check_passed FROM reconciliation)""")


def _fact(check: str, id_col: str, date_col: str, cat_col: str) -> str:
    return _r(f"""
SELECT record_id AS {id_col}, account_id, batch_id, record_date AS {date_col}, category AS {cat_col},
       original_amount, adjusted_amount, is_duplicate, is_zeroed
  FROM zeroed WHERE check_name = '{check}'""")


FCT_PAYMENTS = _fact("payment", "payment_id", "payment_date", "payment_method")
FCT_UTILITY_CHARGES = _fact("charge", "charge_id", "charge_date", "charge_type")
FCT_ADJUSTMENTS = _fact("adjustment", "adjustment_id", "adj_date", "reason_code")
ATTACH_ATTRIBUTES = FCT_PAYMENTS
UNRECONCILED_KEYS = _q("""
SELECT k.account_id, k.batch_id,
       r.account_id IS NULL AS missing_remit,
       c.account_id IS NULL AS missing_cust_charge,
       a.account_id IS NULL AS missing_adjustments,
       x.account_id IS NULL AS missing_export_rc,
       (SELECT count(*) FROM stg_payments p WHERE p.account_id = k.account_id AND p.batch_id = k.batch_id)
       + (SELECT count(*) FROM stg_utility_charges u WHERE u.account_id = k.account_id AND u.batch_id = k.batch_id)
       + (SELECT count(*) FROM stg_adjustment_amts j WHERE j.account_id = k.account_id AND j.batch_id = k.batch_id)
         AS detail_rows
  FROM (SELECT account_id, batch_id FROM stg_payments UNION SELECT account_id, batch_id FROM stg_utility_charges
        UNION SELECT account_id, batch_id FROM stg_adjustment_amts UNION SELECT account_id, batch_id FROM stg_remits
        UNION SELECT account_id, batch_id FROM stg_cust_charges UNION SELECT account_id, batch_id FROM stg_adjustments
        UNION SELECT account_id, batch_id FROM stg_export_rc) k
  LEFT JOIN (SELECT DISTINCT account_id, batch_id FROM stg_remits) r USING (account_id, batch_id)
  LEFT JOIN (SELECT DISTINCT account_id, batch_id FROM stg_cust_charges) c USING (account_id, batch_id)
  LEFT JOIN (SELECT DISTINCT account_id, batch_id FROM stg_adjustments) a USING (account_id, batch_id)
  LEFT JOIN (SELECT DISTINCT account_id, batch_id FROM stg_export_rc) x USING (account_id, batch_id)
 WHERE k.account_id IS NOT NULL
   AND (r.account_id IS NULL OR c.account_id IS NULL OR a.account_id IS NULL OR x.account_id IS NULL)""")
SUMMARY_KEY_GUARD = _q("""
SELECT 'remits' AS table_name, account_id, batch_id, count(*) AS rows FROM stg_remits
 GROUP BY account_id, batch_id HAVING count(*) >= 2
UNION ALL
SELECT 'cust_charges', account_id, batch_id, count(*) FROM stg_cust_charges
 GROUP BY account_id, batch_id HAVING count(*) >= 2
UNION ALL
SELECT 'adjustments', account_id, batch_id, count(*) FROM stg_adjustments
 GROUP BY account_id, batch_id HAVING count(*) >= 2
UNION ALL
SELECT 'export_rc', account_id, batch_id, count(*) FROM stg_export_rc
 GROUP BY account_id, batch_id HAVING count(*) >= 2""")

# ---- reports --------------------------------------------------------------------------
OUTCOME_CLASS = _r("SELECT * FROM classes")
LABEL_MIX = _r("SELECT batch_id, outcome_class, count(*) AS rows FROM classes GROUP BY batch_id, outcome_class")
FIND_EXAMPLE = _r("""
SELECT outcome_class, account_id, batch_id FROM classes WHERE outcome_class IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY outcome_class ORDER BY batch_id DESC, account_id) = 1""")
CYCLE_KPIS = _r("SELECT * FROM kpis")
LATEST_CYCLE = _r("SELECT * FROM kpis WHERE batch_id = (SELECT max(batch_id) FROM kpis)")
MATCH_RATE_TREND = _r("SELECT batch_id, match_rate_pct FROM kpis ORDER BY batch_id")
CYCLE_DELTAS = _r("""
SELECT batch_id,
       accounts - lag(accounts) OVER w AS accounts_delta,
       match_rate_pct - lag(match_rate_pct) OVER w AS match_rate_delta_pp,
       green - lag(green) OVER w AS green_delta,
       red - lag(red) OVER w AS red_delta,
       manual_review - lag(manual_review) OVER w AS manual_review_delta,
       open_rc - lag(open_rc) OVER w AS open_rc_delta
  FROM kpis WINDOW w AS (ORDER BY batch_id)""")
FAILED_CHECK_COUNTS = _r("""
SELECT b.batch_id, c.check_name,
       count(e.recon_id) FILTER (WHERE (c.check_name = 'payment' AND NOT e.payment_check_passed)
                                    OR (c.check_name = 'charge' AND NOT e.charge_check_passed)
                                    OR (c.check_name = 'adjustment' AND NOT e.adjustment_check_passed)
                                    OR (c.check_name = 'rc' AND NOT e.rc_check_passed)) AS failed_accounts
  FROM (SELECT DISTINCT batch_id FROM recon_export) b
  JOIN (VALUES ('payment'), ('charge'), ('adjustment'), ('rc')) c(check_name) ON true
  JOIN recon_export e ON e.batch_id = b.batch_id
 GROUP BY b.batch_id, c.check_name""")
OPEN_DIFFERENCES = _r("SELECT * FROM open_diffs")
TOP_OPEN_DIFFERENCES = _r("""
SELECT batch_id, rank, account_id, computed_rc_difference, direction FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY abs(computed_rc_difference) DESC, account_id)
         AS rank FROM open_diffs) WHERE rank <= 12""")
EXPORT_ORDER = _r(f"""
SELECT {_EXPORT_COLS},
       row_number() OVER (PARTITION BY batch_id ORDER BY status DESC, account_id, recon_id,
                          remit_amount NULLS FIRST, cust_charge_amount NULLS FIRST,
                          adjustments_amount NULLS FIRST, reported_rc_difference NULLS FIRST) AS position
  FROM recon_export ORDER BY batch_id, position""")
CYCLE_EXPORT = _r("SELECT * FROM recon_export WHERE batch_id = (SELECT max(batch_id) FROM stg_remits)")
CYCLE_ROSTER = _r("""
SELECT account_id, customer_name, status FROM recon_export
 WHERE batch_id = (SELECT max(batch_id) FROM stg_remits) ORDER BY account_id""")
QUEUE_MATCHED = _r("SELECT * FROM recon_export WHERE status = 'GREEN'")
QUEUE_UNMATCHED = _r("SELECT * FROM recon_export WHERE status = 'RED'")
QUEUE_MANUAL_REVIEW = _r("SELECT * FROM recon_export WHERE needs_manual_review")
QUEUE_APPROVAL = _r("SELECT * FROM recon_export WHERE sox_adjustment_note IS NOT NULL")
_BUSIEST = """
(SELECT account_id, batch_id FROM zeroed
  WHERE account_id IS NOT NULL AND batch_id = (SELECT max(batch_id) FROM stg_remits)
  GROUP BY account_id, batch_id ORDER BY count(*) DESC, account_id LIMIT 1)"""
ACCOUNT_VERDICT = _r(f"SELECT v.* FROM reconciliation v JOIN {_BUSIEST} k USING (account_id, batch_id)")
ACCOUNT_DETAIL = _r(f"""
SELECT source, record_id, record_date, category, original_amount, adjusted_amount, is_duplicate, is_zeroed,
       row_number() OVER (PARTITION BY source ORDER BY record_id, is_duplicate, is_zeroed DESC) AS position
  FROM (SELECT z.check_name AS source, z.* EXCLUDE (check_name) FROM zeroed z
          JOIN {_BUSIEST} k USING (account_id, batch_id))""")
FRESHNESS = _q("SELECT max(CAST(generated_at AS TIMESTAMPTZ)) AS latest_loaded_at FROM payments")


def _per_feed(select: str) -> str:
    feeds = (
        ("accounts", "account_id"), ("payments", "payment_id"), ("remits", "remit_id"),
        ("utility_charges", "charge_id"), ("cust_charges", "cust_charge_id"),
        ("adjustment_amts", "adjustment_id"), ("adjustments", "adjustments_id"), ("export_rc", "export_id"),
    )
    return "\nUNION ALL\n".join(select.format(table=t, id=i) for t, i in feeds)


TABLE_ROW_COUNTS = _q(_per_feed("SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"))
ID_HIGH_WATER = _q(
    "SELECT h.*, (SELECT 'B' || lpad(CAST(max(CAST(substr(batch_id, 2) AS BIGINT)) + 1 AS VARCHAR), 4, '0')"
    " FROM remits) AS next_batch_id FROM ("
    + _per_feed(
        "SELECT '{table}' AS table_name, arg_max(split_part({id}, '-', 1), CAST(split_part({id}, '-', 2) AS BIGINT))"
        " AS id_prefix, max(CAST(split_part({id}, '-', 2) AS BIGINT)) AS max_id_number FROM {table}"
    )
    + ") h"
)

# ---- quality rules ---------------------------------------------------------------------------
_STAGED_IDS = (
    ("stg_accounts", "account_id"), ("stg_payments", "payment_id"), ("stg_remits", "remit_id"),
    ("stg_utility_charges", "charge_id"), ("stg_cust_charges", "cust_charge_id"),
    ("stg_adjustment_amts", "adjustment_id"), ("stg_adjustments", "adjustments_id"),
    ("stg_export_rc", "export_id"),
)
_MART_IDS = (
    ("dim_account", "account_id"), ("fct_payments", "payment_id"), ("fct_utility_charges", "charge_id"),
    ("fct_adjustments", "adjustment_id"), ("fct_reconciliation", "recon_id"), ("recon_export", "recon_id"),
)
_MART_SOURCES = {
    "dim_account": "stg_accounts",
    "fct_payments": "(SELECT record_id AS payment_id, account_id FROM zeroed WHERE check_name = 'payment')",
    "fct_utility_charges": "(SELECT record_id AS charge_id, account_id FROM zeroed WHERE check_name = 'charge')",
    "fct_adjustments": "(SELECT record_id AS adjustment_id, account_id FROM zeroed WHERE check_name = 'adjustment')",
    "fct_reconciliation": "reconciliation",
    "recon_export": "recon_export",
}


def _source(model: str) -> str:
    return _MART_SOURCES.get(model, model)


def _violations() -> list[tuple[str, str, str]]:
    out = []
    first_cols = dict(_STAGED_IDS + _MART_IDS)
    for model, col in _STAGED_IDS + _MART_IDS:
        src = _source(model)
        out.append((f"unique_{model}_{col}", "unique",
                    f"SELECT CAST({col} AS VARCHAR) AS violation FROM {src} WHERE {col} IS NOT NULL "
                    f"GROUP BY {col} HAVING count(*) > 1"))
        out.append((f"not_null_{model}_{col}", "not_null",
                    f"SELECT CAST({col} AS VARCHAR) AS violation FROM {src} WHERE {col} IS NULL"))
    for model in ("stg_payments", "stg_remits", "stg_utility_charges", "fct_payments", "fct_utility_charges",
                  "fct_adjustments", "fct_reconciliation"):
        out.append((f"not_null_{model}_account_id", "not_null",
                    f"SELECT CAST({first_cols[model]} AS VARCHAR) AS violation FROM {_source(model)} "
                    f"WHERE account_id IS NULL"))
    out.append(("not_null_fct_reconciliation_status", "not_null",
                "SELECT recon_id AS violation FROM reconciliation WHERE status IS NULL"))
    for model, _ in _MART_IDS[1:5]:
        out.append((f"relationships_{model}_account_id", "relationships",
                    f"SELECT c.account_id AS violation FROM {_source(model)} c WHERE c.account_id IS NOT NULL "
                    f"AND c.account_id NOT IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL)"))
    out.append(("accepted_values_fct_reconciliation_status", "accepted_values",
                "SELECT status AS violation FROM reconciliation WHERE status IS NOT NULL "
                "AND status NOT IN ('GREEN', 'RED') GROUP BY status"))
    out.append(("assert_only_duplicates_zeroed", "invariant",
                "SELECT record_id AS violation FROM zeroed WHERE coalesce(is_zeroed AND NOT is_duplicate, false) "
                "OR coalesce(adjusted_amount <> 0 AND adjusted_amount <> original_amount, false)"))
    out.append(("assert_zero_out_reconciles_or_flags", "invariant",
                "SELECT account_id || '|' || batch_id AS violation FROM rollup "
                "WHERE check_passed AND residual_after_dedupe > 0.01 "
                "UNION ALL SELECT account_id || '|' || batch_id FROM reconciliation "
                "WHERE NOT (payment_check_passed AND charge_check_passed AND adjustment_check_passed) "
                "AND NOT needs_manual_review"))
    for model, _ in _STAGED_IDS[1:]:
        if model in ("stg_remits", "stg_cust_charges", "stg_adjustments", "stg_export_rc"):
            out.append((f"unique_key_{model}", "key",
                        f"SELECT account_id || '|' || batch_id AS violation FROM {model} "
                        f"GROUP BY account_id, batch_id HAVING count(*) >= 2"))
    return out


_RULES = _violations()
_STACKED = "\nUNION ALL\n".join(f"SELECT '{name}' AS rule_name, violation FROM ({sql})" for name, _, sql in _RULES)
_CATALOGUE = ", ".join(f"('{name}', '{kind}')" for name, kind, _ in _RULES)

STACK_VIOLATIONS = _r(_STACKED)
QUALITY_REPORT = _r(f"""
SELECT c.rule_name, c.kind, CASE WHEN count(v.rule_name) > 0 THEN 'fail' ELSE 'pass' END AS status,
       count(v.rule_name) AS failures
  FROM (VALUES {_CATALOGUE}) c(rule_name, kind)
  LEFT JOIN ({_STACKED}) v ON v.rule_name = c.rule_name
 GROUP BY c.rule_name, c.kind
 ORDER BY status, kind, rule_name""")
CHECK_UNIQUE = _q(_per_feed(
    "SELECT '{table}' AS table_name, {id} AS id_value, count(*) AS occurrences FROM {table} "
    "WHERE {id} IS NOT NULL GROUP BY {id} HAVING count(*) > 1"))
CHECK_NOT_NULL = _q(
    _per_feed("SELECT '{table}' AS table_name, '{id}' AS column_name, {id} AS row_id FROM {table} WHERE {id} IS NULL")
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}', 'account_id', {i} FROM {t} WHERE account_id IS NULL"
        for t, i in (("payments", "payment_id"), ("remits", "remit_id"), ("utility_charges", "charge_id")))
)
CHECK_RELATIONSHIP = _r("\nUNION ALL\n".join(
    f"SELECT '{model.replace('fct_reconciliation', 'reconciliation')}' AS child, CAST({col} AS VARCHAR) AS row_id, account_id FROM {_source(model)} "
    f"WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM stg_accounts "
    f"WHERE account_id IS NOT NULL)"
    for model, col in _MART_IDS[1:5]))
CHECK_ACCEPTED_VALUES = _r("""
SELECT status AS value, count(*) AS occurrences FROM reconciliation
 WHERE status IS NOT NULL AND status NOT IN ('GREEN', 'RED') GROUP BY status""")
CHECK_ONLY_DUPLICATES_ZEROED = _r("""
SELECT check_name, record_id, account_id, batch_id, original_amount, adjusted_amount, is_duplicate, is_zeroed
  FROM zeroed WHERE coalesce(is_zeroed AND NOT is_duplicate, false)
     OR coalesce(adjusted_amount <> 0 AND adjusted_amount <> original_amount, false)""")
CHECK_RECONCILES_OR_FLAGS = _r("""
SELECT account_id, batch_id, check_name, 'marked passed but residual exceeds tolerance' AS problem
  FROM rollup WHERE check_passed AND residual_after_dedupe > 0.01
UNION ALL
SELECT account_id, batch_id, 'any', 'detail check failed but not flagged for manual review'
  FROM reconciliation
 WHERE NOT (payment_check_passed AND charge_check_passed AND adjustment_check_passed) AND NOT needs_manual_review""")
FULL_REFRESH = QUALITY_REPORT

# ---- loads and sinks (what is read back equals what the feeds hold) ------------------
_COLUMN_COUNTS = {
    "accounts": 6, "payments": 7, "remits": 6, "utility_charges": 7, "cust_charges": 5,
    "adjustment_amts": 7, "adjustments": 5, "export_rc": 6,
}
PARQUET_LOAD = _q(_per_feed(
    "SELECT '{table}' AS table_name, count(*) AS row_count, "
    "CAST(" + "CASE '{table}' " + " ".join(f"WHEN '{t}' THEN {n}" for t, n in _COLUMN_COUNTS.items())
    + " END AS BIGINT) AS column_count FROM {table}"))
TABLE_SINK = _q(_per_feed(
    "SELECT '{table}' AS table_name, 'csv' AS format, count(*) AS rows_read_back FROM {table} "
    "UNION ALL SELECT '{table}', 'parquet', count(*) FROM {table}"))
MATERIALIZE_MARTS = _r("""
SELECT 'dim_account' AS mart_name, count(*) AS row_count FROM stg_accounts
UNION ALL SELECT 'fct_payments', count(*) FROM stg_payments
UNION ALL SELECT 'fct_utility_charges', count(*) FROM stg_utility_charges
UNION ALL SELECT 'fct_adjustments', count(*) FROM stg_adjustment_amts
UNION ALL SELECT 'fct_reconciliation', count(*) FROM reconciliation
UNION ALL SELECT 'recon_export', count(*) FROM recon_export""")
EXPORT_CSV = _r("SELECT batch_id, count(*) AS data_rows FROM recon_export GROUP BY batch_id")


def _violations_by_cycle() -> list[tuple[str, str, str]]:
    """Each rule's violations with the cycle they concern (``batch_id``);
    NULL for rules on the account dimension, which concern every cycle."""
    out = []
    first_cols = dict(_STAGED_IDS + _MART_IDS)
    for model, col in _STAGED_IDS + _MART_IDS:
        src = _source(model)
        if model in ("stg_accounts", "dim_account"):
            out.append((f"unique_{model}_{col}", "unique",
                        f"SELECT CAST({col} AS VARCHAR) AS violation, CAST(NULL AS VARCHAR) AS batch_id FROM {src} "
                        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"))
            out.append((f"not_null_{model}_{col}", "not_null",
                        f"SELECT CAST({col} AS VARCHAR) AS violation, CAST(NULL AS VARCHAR) AS batch_id FROM {src} "
                        f"WHERE {col} IS NULL"))
            continue
        src_b = src if not src.startswith("(SELECT record_id") else src.replace(
            ", account_id FROM zeroed", ", account_id, batch_id FROM zeroed")
        out.append((f"unique_{model}_{col}", "unique",
                    f"SELECT DISTINCT CAST(s.{col} AS VARCHAR) AS violation, s.batch_id FROM {src_b} s "
                    f"JOIN (SELECT {col} FROM {src_b} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1) d "
                    f"ON d.{col} = s.{col}"))
        out.append((f"not_null_{model}_{col}", "not_null",
                    f"SELECT CAST({col} AS VARCHAR) AS violation, batch_id FROM {src_b} WHERE {col} IS NULL"))
    for model in ("stg_payments", "stg_remits", "stg_utility_charges", "fct_payments", "fct_utility_charges",
                  "fct_adjustments", "fct_reconciliation"):
        src_b = _source(model).replace(", account_id FROM zeroed", ", account_id, batch_id FROM zeroed")
        out.append((f"not_null_{model}_account_id", "not_null",
                    f"SELECT CAST({first_cols[model]} AS VARCHAR) AS violation, batch_id FROM {src_b} "
                    f"WHERE account_id IS NULL"))
    out.append(("not_null_fct_reconciliation_status", "not_null",
                "SELECT recon_id AS violation, batch_id FROM reconciliation WHERE status IS NULL"))
    for model, _ in _MART_IDS[1:5]:
        src_b = _source(model).replace(", account_id FROM zeroed", ", account_id, batch_id FROM zeroed")
        out.append((f"relationships_{model}_account_id", "relationships",
                    f"SELECT c.account_id AS violation, c.batch_id FROM {src_b} c WHERE c.account_id IS NOT NULL "
                    f"AND c.account_id NOT IN (SELECT account_id FROM stg_accounts WHERE account_id IS NOT NULL)"))
    out.append(("accepted_values_fct_reconciliation_status", "accepted_values",
                "SELECT DISTINCT status AS violation, batch_id FROM reconciliation WHERE status IS NOT NULL "
                "AND status NOT IN ('GREEN', 'RED')"))
    out.append(("assert_only_duplicates_zeroed", "invariant",
                "SELECT record_id AS violation, batch_id FROM zeroed WHERE coalesce(is_zeroed AND NOT is_duplicate, false) "
                "OR coalesce(adjusted_amount <> 0 AND adjusted_amount <> original_amount, false)"))
    out.append(("assert_zero_out_reconciles_or_flags", "invariant",
                "SELECT account_id || '|' || batch_id AS violation, batch_id FROM rollup "
                "WHERE check_passed AND residual_after_dedupe > 0.01 "
                "UNION ALL SELECT account_id || '|' || batch_id, batch_id FROM reconciliation "
                "WHERE NOT (payment_check_passed AND charge_check_passed AND adjustment_check_passed) "
                "AND NOT needs_manual_review"))
    for model in ("stg_remits", "stg_cust_charges", "stg_adjustments", "stg_export_rc"):
        out.append((f"unique_key_{model}", "key",
                    f"SELECT account_id || '|' || batch_id AS violation, batch_id FROM {model} "
                    f"GROUP BY account_id, batch_id HAVING count(*) >= 2"))
    return out


_BY_CYCLE = _violations_by_cycle()
_BY_CYCLE_STACKED = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule_name, violation, batch_id FROM ({sql})" for name, _, sql in _BY_CYCLE)
QUALITY_REPORT_BY_CYCLE = _r(f"""
SELECT g.batch_id, g.rule_name, g.kind,
       CASE WHEN count(v.rule_name) > 0 THEN 'fail' ELSE 'pass' END AS status,
       count(v.rule_name) AS failures
  FROM (SELECT c.batch_id, r.rule_name, r.kind
          FROM (SELECT DISTINCT batch_id FROM stg_remits) c
          JOIN (VALUES {", ".join(f"('{n}', '{k}')" for n, k, _ in _BY_CYCLE)}) r(rule_name, kind) ON true) g
  LEFT JOIN ({_BY_CYCLE_STACKED}) v
    ON v.rule_name = g.rule_name AND (v.batch_id = g.batch_id OR v.batch_id IS NULL)
 GROUP BY g.batch_id, g.rule_name, g.kind""")
