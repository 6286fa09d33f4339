"""Approximate jobs stay within their stated error against exact DuckDB results."""

from __future__ import annotations

import math

from segmint.plans import classify, members
from support import data_dir, duck


def test_active_members_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.mall_code, r.month): r for r in members.approx_active_members(spark, folder).collect()}
    exact = duck(folder).sql("""
        SELECT mall_code, date_trunc('month', event_time AT TIME ZONE 'UTC')::DATE AS month,
               count(DISTINCT change_id) AS n_changes, count(DISTINCT shopper_id) AS n_members
        FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) AS _rn
              FROM profile_changes) WHERE _rn = 1) GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for mall, month, n_changes, n_members in exact:
        g = got[(mall, month)]
        assert g.n_changes == n_changes
        assert abs(g.n_members_est - n_members) <= 0.05 * n_members


def test_income_quantiles_within_one_percent_rank(spark):
    folder = data_dir("sf0.01")
    got = {r.segment_name: r for r in members.approx_cluster_quantiles(spark, folder).collect()}
    con = duck(folder)
    from segmint.plans import common as C
    rows = con.sql(C.MEMBER_BASE_SQL + ",\n" + C.PROTOTYPES_SQL + """,
        d AS (SELECT p.shopper_id, p.annual_income_k, c.segment_name, c.profile_id,
          (p.age - c.age) * (p.age - c.age) + (p.annual_income_k - c.annual_income_k) * (p.annual_income_k - c.annual_income_k)
          + (p.spending_score - c.spending_score) * (p.spending_score - c.spending_score) AS d2
          FROM points p CROSS JOIN protos c),
        a AS (SELECT shopper_id, any_value(annual_income_k) AS v, arg_min(segment_name, (d2, profile_id)) AS seg
          FROM d GROUP BY shopper_id)
        SELECT seg, list(v ORDER BY v) FROM a GROUP BY seg""").fetchall()
    assert len(rows) == len(got)
    for seg, values in rows:
        g = got[seg]
        n = len(values)
        assert g.n == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(g, name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{name} is not a value of the segment"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approximate_scoring_agrees_with_exact(spark):
    folder = data_dir("sf0.01")
    approx = {r.request_id: r for r in classify.approx_knn_predict(spark, folder).collect()}
    exact = {r.request_id: r for r in classify.knn_score_requests(spark, folder).collect()}
    assert set(approx) == set(exact)
    same = sum(approx[k].predicted == exact[k].predicted for k in exact)
    assert same >= 0.95 * len(exact)
    assert all(approx[k].nearest_distance >= exact[k].nearest_distance - 1e-9 for k in exact)
