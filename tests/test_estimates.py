"""Jobs whose output is an estimate, a sample, a clustering or synthetic data,
checked against exact answers or stated properties (sf0.01)."""

from __future__ import annotations

import bisect
import math
import uuid

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import reports, reports_sql, sketches
from tillroll.plans.cleaning import CleanTables
from tillroll.session import shared_dir
from tillroll.sources.raw import read_raw
from tillroll.sources.store import TableStore


def test_distinct_customers_by_month_within_five_percent(spark, small_dir, duck):
    got = {r.month_start: r for r in jobs.approx_distinct_customers_by_month(spark, small_dir).collect()}
    exact = duck.execute(reports_sql.EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL).fetchall()
    assert len(got) == len(exact)
    for month, n, customers in exact:
        assert got[month].n_transactions == n
        assert abs(got[month].approx_customers - customers) <= 0.05 * customers


def test_amount_quantiles_within_one_percent_of_rank(spark, small_dir, duck):
    amounts = {}
    for category, amount in duck.execute(reports_sql.CATEGORY_AMOUNTS_SQL).fetchall():
        amounts.setdefault(category, []).append(amount)
    got = {r.category: r for r in jobs.approx_amount_quantiles_by_category(spark, small_dir).collect()}
    assert set(got) == set(amounts)
    for category, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[category]
        assert row.n_transactions == n
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)]:
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_are_complete_and_close(spark, small_dir, duck):
    counts = dict(duck.execute(reports_sql.EXACT_CUSTOMER_COUNTS_SQL).fetchall())
    n = sum(counts.values())
    got = {r.customer_id: r for r in jobs.approx_heavy_hitter_customers(spark, small_dir).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in got
    for cid, r in got.items():
        assert counts[cid] >= 0.009 * n
        assert abs(r.est_transactions - counts[cid]) <= 0.001 * n
        assert math.isclose(r.share, r.est_transactions / n)


def test_distinct_counts_within_five_percent(spark, small_dir, duck):
    for r in jobs.approx_distinct_counts(spark, small_dir).collect():
        exact, nulls, rows = duck.execute(
            f'SELECT count(DISTINCT "{r.column_name}"), count(*) - count("{r.column_name}"), count(*) FROM {r.table_name}'
        ).fetchone()
        assert (r.n_rows, r.n_nulls) == (rows, nulls)
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_audit_sample_is_reproducible_and_sized(spark, small_dir):
    loaded = CleanTables.from_raw(
        *[read_raw(spark, small_dir, n) for n in ("raw_customers", "raw_products", "raw_transactions")]
    ).loaded_out()
    one = sorted(reports.audit_sample(loaded.coalesce(1), seed=5).collect())
    many = sorted(reports.audit_sample(loaded.repartition(9), seed=5).collect())
    assert one == many
    other = sorted(reports.audit_sample(loaded, seed=6).collect())
    assert other != one
    n = loaded.count()
    assert abs(len(one) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert set(one) <= set(loaded.collect())


def test_segments_cover_every_clean_customer(spark, small_dir):
    seg = jobs.customer_rfm_segments(spark, small_dir)
    rows = seg.collect()
    assert len(rows) == jobs.clean_customers(spark, small_dir).count()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {0, 1, 2, 3, 4}
    assert all((r.segment == 0) == (r.frequency == 0) for r in rows)


def test_revenue_balances(spark, small_dir):
    row = jobs.revenue_balance_check(spark, small_dir).first()
    assert row.status == "PASS"
    assert math.isclose(row.loaded_amount, row.revenue_amount, rel_tol=1e-9)


def test_a_new_day_leaves_old_days_unread(spark):
    store = TableStore(spark, f"{shared_dir(spark)}/sketches-{uuid.uuid4().hex[:8]}")
    rows = spark.range(20_000).select((F.col("id") % 7000).alias("v"), F.when(F.col("id") % 4 > 0, "x").alias("w"), F.date_add(F.lit("2024-01-01"), (F.col("id") / 5000).cast("int")).alias("day"))
    first = rows.where("day < '2024-01-03'")
    assert sketches.add_days(store, "t", first, F.col("day")) == 10_000
    # The old day now has other rows, which would show if it were read again.
    changed = rows.where("day >= '2024-01-03'").unionByName(first.withColumn("v", F.lit(-1)))
    assert sketches.add_days(store, "t", changed, F.col("day")) == 10_000
    assert sketches.add_days(store, "t", changed, F.col("day")) == 0
    found = {r.column_name: r for r in sketches.estimates(store, "t").collect()}
    assert abs(found["v"].approx_distinct - 7000) < 350 and found["w"].approx_distinct == 1
    assert (found["w"].n_rows, found["w"].n_nulls) == (20_000, 5000)
