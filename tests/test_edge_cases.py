"""Small hand-checkable inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from segmint.operators import kmeans as KM
from segmint.operators import knn as N
from segmint.operators import labels as L
from segmint.operators import metrics as MT
from support import data_dir

XYZ = ["x", "y", "z"]


def lines(spark, values):
    return spark.createDataFrame([(i, f"f{i % 2}.csv", i + 1, v) for i, v in enumerate(values)],
                                 "line_id bigint, file_name string, line_no int, value string")


def test_distance_is_euclidean_not_squared(spark):
    pts = spark.createDataFrame([(1, 3, 4, 12)], "id bigint, x int, y int, z int")
    got = KM.assign(pts, [(0, (0, 0, 0))], XYZ).collect()[0]
    assert got.distance == 13.0 and got.d2 == 169


def test_centre_tie_goes_to_lower_id(spark):
    pts = spark.createDataFrame([(1, 1, 0, 0)], "id bigint, x int, y int, z int")
    assert KM.assign(pts, [(0, (0, 0, 0)), (1, (2, 0, 0))], XYZ).collect()[0].cluster_id == 0


def test_single_member_cluster_has_no_silhouette(spark):
    from segmint.operators.pairwise import squared_silhouette

    pts = spark.createDataFrame([(0, 0, 0, 0, 2), (1, 9, 0, 0, 1)], "cluster_id int, x int, y int, z int, w bigint")
    got = {r.cluster_id: (r["size"], r.silhouette) for r in squared_silhouette(pts, XYZ, "w").collect()}
    assert got == {0: (2, 1.0), 1: (1, 0.0), None: (3, pytest.approx(2 / 3))}


def test_silhouette_of_sums_near_the_int_limit(spark):
    from segmint.operators.pairwise import squared_silhouette

    pts = spark.createDataFrame([(0, 50, 0, 0, 10_000_000), (1, 60, 0, 0, 10_000_000)], "cluster_id int, x int, y int, z int, w bigint")
    got = {r.cluster_id: r.silhouette for r in squared_silhouette(pts, XYZ, "w").collect()}
    assert got == {0: 1.0, 1: 1.0, None: 1.0}


def test_joins_on_member_ids_are_not_broadcast(spark):
    """Spark would broadcast tables this small, and large ones that it takes for small."""
    from segmint.operators.changes import later_changes
    from segmint.operators.sequence import next_value, previous_value, salted_join

    rows = spark.createDataFrame([(1, 5), (1, 7), (2, 6)], "shopper_id bigint, t int") \
        .withColumn("event_time", F.timestamp_seconds("t"))
    current = spark.createDataFrame([(1, 5)], "shopper_id bigint, s int").withColumn("updated_at", F.timestamp_seconds("s"))
    later = later_changes(rows, current)
    assert sorted(r.t for r in later.collect()) == [6, 7]
    salted = salted_join(rows, current, ["shopper_id"], F.col("t"), 4)
    assert sorted(r.t for r in salted.collect()) == [5, 7]
    before = previous_value(rows, "shopper_id", F.col("t") % 2, ["t"], F.col("t"), "v")
    after = next_value(rows, "shopper_id", F.col("t") % 2, ["t"], F.col("t"), "v")
    for df in (later, salted, before, after):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_neighbour_joins_are_not_broadcast(spark):
    train = spark.createDataFrame([(i, i, i, i, "A") for i in range(9)], "train_id bigint, x int, y int, z int, label string")
    query = spark.createDataFrame([(1, 4, 4, 4)], "query_id bigint, x int, y int, z int")
    found = N.predict(query, train, 3, XYZ, "query_id", "train_id")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.predicted, r.nearest_distance) for r in found.collect()] == [("A", 0.0)]


def test_far_queries_find_their_neighbours_in_coarse_cells(spark):
    rng = random.Random(5)
    train = spark.createDataFrame([(i, *(rng.randrange(40) for _ in XYZ), "AB"[i % 2]) for i in range(400)],
                                  "train_id bigint, x int, y int, z int, label string")
    query = spark.createDataFrame([(i, *(rng.randrange(0, 900, 90) for _ in XYZ)) for i in range(60)],
                                  "query_id bigint, x int, y int, z int")
    got = {(r.query_id, r["rank"], r.train_id) for r in N.knn_join(query, train, 3, XYZ).collect()}
    assert got == {(r.query_id, r["rank"], r.train_id) for r in N.brute_force_neighbors(query, train, 3, XYZ).collect()}


def test_neighbour_tie_goes_to_lower_id(spark):
    train = spark.createDataFrame([(i, 5, 5, 5, "A") for i in (4, 2, 3, 1)],
                                  "train_id bigint, x int, y int, z int, label string")
    query = spark.createDataFrame([(100, 5, 6, 5)], "query_id bigint, x int, y int, z int")
    got = N.knn_join(query, train, 3, XYZ).orderBy("rank").collect()
    assert [r.train_id for r in got] == [1, 2, 3]


def test_short_training_set_gives_fewer_neighbours(spark):
    train = spark.createDataFrame([(1, 0, 0, 0, "A"), (2, 9, 9, 9, "B")],
                                  "train_id bigint, x int, y int, z int, label string")
    query = spark.createDataFrame([(100, 1, 1, 1)], "query_id bigint, x int, y int, z int")
    assert N.knn_join(query, train, 3, XYZ).count() == 2


def test_no_training_rows_is_an_error(spark):
    train = spark.createDataFrame([], "train_id bigint, x int, y int, z int, label string")
    query = spark.createDataFrame([(100, 1, 1, 1)], "query_id bigint, x int, y int, z int")
    with pytest.raises(ValueError):
        N.knn_join(query, train, 3, XYZ).collect()


def test_truncated_mean_and_large_sums():
    sums = {0: ([3, -3, 0], 2)}
    assert KM.update_from_sums([(0, (9, 9, 9))], sums, "truncate") == [(0, (1, -1, 0))]
    big = {0: ([2 * 2147483647, 0, 0], 2)}
    assert KM.update_from_sums([(0, (0, 0, 0))], big, "truncate") == [(0, (2147483647, 0, 0))]


def test_large_sum_does_not_wrap(spark):
    pts = spark.createDataFrame([(1, 2147483647, 0, 0), (2, 2147483647, 0, 0)], "id bigint, x int, y int, z int")
    res = KM.fit(pts, [(0, (0, 0, 0))], XYZ)
    assert res.centers == [(0, (2147483647, 0, 0))]


def test_empty_cluster_keeps_its_centre(spark):
    pts = spark.createDataFrame([(1, 0, 0, 0), (2, 2, 0, 0)], "id bigint, x int, y int, z int")
    res = KM.fit(pts, [(0, (1, 0, 0)), (1, (100, 0, 0))], XYZ)
    assert res.centers == [(0, (1, 0, 0)), (1, (100, 0, 0))]
    assert res.history[0].shift == 0 and res.converged and res.passes == 1


def test_too_few_distinct_points_is_an_error(spark):
    pts = spark.createDataFrame([(1, 0, 0, 0), (2, 0, 0, 0), (3, 1, 0, 0)], "id bigint, x int, y int, z int")
    with pytest.raises(KM.TooFewPointsError):
        KM.sample_centers(pts, 3, 35, "id", XYZ)


def test_unknown_centre_in_lookup_is_an_error(spark):
    centers = spark.createDataFrame([(0, 1, 2, 3), (1, 4, 5, 6)], "cluster_id int, x bigint, y bigint, z bigint")
    lookup = spark.createDataFrame([(1, 2, 3, "ONE")], "x int, y int, z int, label string")
    with pytest.raises(Exception):
        L.label_clusters(centers, XYZ, lookup).collect()


def _votes(spark, labels):
    nb = spark.createDataFrame([(1, lab) for lab in labels], "query_id bigint, label string")
    return N.votes(nb)


@pytest.mark.parametrize("labels,majority,max_label", [(["A", "A", "B"], "A", "B"), (["A", "B", "C"], "C", "C")])
def test_vote_rules(spark, labels, majority, max_label):
    v = _votes(spark, labels)
    assert N.predict_from_votes(v, rule="majority").collect()[0].predicted == majority
    assert N.predict_from_votes(v, rule="max_label").collect()[0].predicted == max_label


def _equal_points(spark):
    return spark.createDataFrame(
        [(1, 1, 1, 1, "A", "A"), (2, 1, 1, 1, "A", "A"), (3, 5, 5, 5, "B", "A")],
        "id bigint, x int, y int, z int, actual string, predicted string")


def test_equal_points_matched_by_id(spark):
    m = _equal_points(spark).withColumn("correct", F.col("actual") == F.col("predicted"))
    acc = MT.accuracy(m).collect()[0]
    assert math.isclose(acc.accuracy, 2 / 3)
    pr = {r.label: r for r in MT.precision_recall(m).collect()}
    assert math.isclose(pr["A"].precision, 2 / 3) and pr["A"].recall == 1.0
    assert pr["B"].precision is None and pr["B"].recall == 0.0


def test_equal_points_matched_by_features(spark):
    q = _equal_points(spark)
    rows = MT.feature_match_rows(q, XYZ)
    assert rows.count() == 5
    acc = MT.feature_match_accuracy(q, XYZ).collect()[0]
    assert math.isclose(acc.accuracy, 4 / 5)
    per = {r.label: r for r in MT.feature_match_per_class(q, XYZ).collect()}
    assert math.isclose(per["A"].n_correct / per["A"].n_predicted, 4 / 3)
    assert per["A"].n_correct / per["A"].n_actual == 2


def test_no_queries_gives_null_accuracy(spark):
    m = spark.createDataFrame([], "id bigint, actual string, predicted string, correct boolean")
    assert MT.accuracy(m).collect()[0].accuracy is None


def test_grid_knn_equals_brute_force_on_skewed_points(spark):
    # Made-up points: a third of the training rows share one tuple, the rest spread out.
    rnd = random.Random(7)
    train = [(i, 40, 60, 50, rnd.choice("ABC")) for i in range(60)]
    train += [(100 + i, rnd.randint(1, 120), rnd.randint(1, 300), rnd.randint(1, 100), rnd.choice("ABC"))
              for i in range(120)]
    query = [(1000 + i, rnd.randint(1, 120), rnd.randint(1, 300), rnd.randint(1, 100)) for i in range(80)]
    query += [(5000 + i, 40, 60, 50) for i in range(20)]
    t = spark.createDataFrame(train, "train_id bigint, x int, y int, z int, label string").repartition(3)
    q = spark.createDataFrame(query, "query_id bigint, x int, y int, z int").repartition(5)
    for k in (1, 3, 7):
        got = sorted((r.query_id, r.rank, r.train_id) for r in N.knn_join(q, t, k, XYZ).collect())
        want = sorted((r.query_id, r.rank, r.train_id) for r in N.brute_force_neighbors(q, t, k, XYZ).collect())
        assert got == want


def test_split_does_not_depend_on_partitioning(spark):
    from segmint.operators.split import train_query_split
    df = spark.range(0, 2000).withColumnRenamed("id", "shopper_id")
    a = {r.shopper_id: r.split for r in train_query_split(df.repartition(7), "shopper_id").collect()}
    b = {r.shopper_id: r.split for r in train_query_split(df.coalesce(1), "shopper_id").collect()}
    assert a == b and set(a.values()) == {"train", "query"}


def test_order_table_segments_have_the_known_sizes(spark):
    from segmint.plans import rfm
    got = {r.cluster_id: r.size for r in rfm.rfm_segment_report(spark, data_dir("sf0.001")).collect()}
    assert got == {0: 28, 1: 24, 2: 33, 3: 42, 4: 23}


def test_matches_of_a_large_group_are_written_in_chunks(spark):
    """A group of 3 * 10^9 matches is only numbered; a small one is written out and compared."""
    rows = spark.createDataFrame([(1, "a", "b")] * 5 + [(1, "b", "b")] * 2 + [(2, "a", "a")], "f int, actual string, predicted string")
    got = MT.feature_match_rows(rows, ["f"], chunk=3)
    expected = [(1, "a", "b")] * 35 + [(1, "b", "b")] * 14 + [(2, "a", "a")]
    assert sorted((r.f, r.actual, r.predicted) for r in got.collect()) == sorted(expected)
    many = spark.range(60_000).selectExpr("1 as f", "'a' as actual", "'a' as predicted")
    assert MT.feature_match_rows(many, ["f"]).limit(5).count() == 5
