"""Properties of the zero-out, with Hypothesis generating whole batches of groups.

Each example is one batch of small account-cycles, so one Spark job checks
many groups: the result equals the brute force, every row is kept, first
occurrences are untouched, raw minus zeroed equals adjusted, and the gap to
the target never grows or changes sign.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import ledger_frame, money
from tests.test_zero_out import brute_force
from tieout.operators.dedupe import zero_out

AMOUNT = st.one_of(st.none(), st.sampled_from([0, 5, 10, 25, -5, -10, 0.01]), st.integers(-30, 60))
GROUP = st.tuples(
    st.lists(AMOUNT, min_size=1, max_size=8),
    st.one_of(st.none(), st.just("absent"), st.integers(-40, 150)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(GROUP, min_size=1, max_size=40))
def test_zero_out_properties(spark, batch):
    groups = {f"H{i:03d}": g for i, g in enumerate(batch)}
    detail, targets = ledger_frame(spark, groups)
    rows = zero_out(detail, targets, hot_group_rows=None).orderBy("account_id", "record_id").collect()
    assert len(rows) == sum(len(a) for a, _ in batch)
    by_group: dict = {}
    for r in rows:
        by_group.setdefault(r["account_id"], []).append(r)
    for name, (amounts, target) in groups.items():
        got = by_group[name]
        dups, zeroed = brute_force(amounts, target)
        assert [r["is_duplicate"] for r in got] == dups
        assert [r["is_zeroed"] for r in got] == zeroed
        assert not any(r["is_zeroed"] and not r["is_duplicate"] for r in got)
        raw = sum((r["original_amount"] for r in got if r["original_amount"] is not None), Decimal(0))
        cut = sum((r["original_amount"] for r in got if r["is_zeroed"]), Decimal(0))
        adj = sum((r["adjusted_amount"] for r in got if r["adjusted_amount"] is not None), Decimal(0))
        assert raw - cut == adj
        t = Decimal(0) if target in (None, "absent") else money(target)
        before, after = raw - t, adj - t
        assert abs(after) <= abs(before)
        assert after == 0 or (after > 0) == (before > 0)
