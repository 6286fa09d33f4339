"""Physical plans: the shapes the jobs are designed to have."""

from __future__ import annotations

from segmint.operators import kmeans as KM
from segmint.operators import knn as N
from segmint.plans import classify, segments
from segmint.sources.tables import FEATURES
from support import data_dir


def plan_of(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_assignment_is_a_projection(spark):
    pts = spark.range(0, 100).selectExpr("id", "cast(id % 7 as int) as age", "cast(id % 11 as int) as annual_income_k",
                                         "cast(id % 13 as int) as spending_score")
    plan = plan_of(KM.assign(pts, [(0, (1, 2, 3)), (1, (4, 5, 6))], FEATURES))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_label_join_is_broadcast(spark):
    plan = plan_of(segments.label_points(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_knn_ranks_with_a_group_limit(spark):
    train, query = classify._sides(spark, data_dir("sf0.001"))
    df = N.knn_join(query, train, 3, FEATURES, "shopper_id", "shopper_id", "label")
    assert "WindowGroupLimit" in plan_of(df)


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = classify.scoring_queries(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(age)" in plan
    assert "ReadSchema: struct<request_id:bigint,age:int,annual_income_k:int,spending_score:int>" in plan


def test_fit_does_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    pts = segments.C.points(spark, folder)
    init = KM.centers_from_df(KM.sample_centers(pts, 5, 35, "shopper_id", FEATURES), FEATURES)
    a = KM.fit(pts.repartition(7), init, FEATURES)
    b = KM.fit(pts.coalesce(1), init, FEATURES)
    assert a.centers == b.centers and a.passes == b.passes and a.sizes == b.sizes
    assert sum(a.sizes.values()) == pts.count()
