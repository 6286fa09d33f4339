"""The member store after broken-off runs, deletions and redeliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from segmint.operators import kmeans as KM
from segmint.plans.incremental import SegmentScorer
from segmint.session import work_dir
from segmint.sources.tables import CHANGE_COLUMNS, SHOPPER_COLUMNS

DAY = dt.datetime(2025, 1, 1)
PROTOS = [(1, "Low", (20, 20, 20)), (2, "High", (60, 60, 60))]


def member(i, value):
    return i, "F", value, value, value, "ML-001", DAY.date(), DAY


def change(i, member_id, op, value, day):
    at = DAY + dt.timedelta(days=day)
    return i, member_id, op, "F", value, value, value, "ML-001", "app", at, at


@pytest.fixture
def scorer(spark):
    types = dict(shopper_id="long", gender="string", age="int", annual_income_k="int", spending_score="int",
                 mall_code="string", joined_on="date", updated_at="timestamp", change_id="long", op="string",
                 channel="string", event_time="timestamp", ingest_time="timestamp")
    made = SegmentScorer(spark, work_dir(spark, "rescoring"), PROTOS)
    made.initialise(spark.createDataFrame([member(1, 20), member(2, 20)], ", ".join(f"{c} {types[c]}" for c in SHOPPER_COLUMNS)))
    made.changes = spark.createDataFrame(
        [change(10, 1, "upsert", 60, 1), change(11, 2, "delete", None, 2), change(10, 1, "upsert", 60, 1)],
        ", ".join(f"{c} {types[c]}" for c in CHANGE_COLUMNS))
    return made


def names(scorer):
    return {r.shopper_id: r.segment_name for r in scorer.scores().collect()}


def test_a_run_broken_off_after_the_merge_is_repeated(scorer):
    assert names(scorer) == {1: "Low", 2: "Low"}
    scorer.store.merge(scorer.changes, "broken")
    assert scorer.last_processed() is None
    scorer.run(scorer.changes, DAY + dt.timedelta(days=9))
    assert names(scorer) == {1: "High"}


def test_a_failed_merge_loses_no_change(scorer, monkeypatch):
    def fail(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as m:
        m.setattr("segmint.streaming.store.overwrite_partitions", fail)
        with pytest.raises(OSError):
            scorer.run(scorer.changes, DAY + dt.timedelta(days=1))
    scorer.run(scorer.changes, DAY + dt.timedelta(days=9))
    assert names(scorer) == {1: "High"}


def test_buckets_lost_while_they_were_replaced_come_back(scorer, monkeypatch):
    from segmint.streaming import store

    def lose(df, path, partition):
        # Stands in for a commit that broke off after the old files were gone.
        df.where("false").write.mode("overwrite").partitionBy(partition).parquet(path)
        raise OSError("disk lost")

    with monkeypatch.context() as m:
        m.setattr(store, "overwrite_partitions", lose)
        with pytest.raises(OSError):
            scorer.run(scorer.changes, DAY + dt.timedelta(days=9))
    scorer.initialise(None)
    assert names(scorer) == {1: "High"}


def test_the_next_call_takes_only_new_changes(scorer, monkeypatch):
    scorer.catch_up(scorer.changes, 3)
    assert names(scorer) == {1: "High"}
    taken, merge = [], scorer.store.merge
    monkeypatch.setattr(scorer.store, "merge", lambda rows, tag: (taken.extend(r.change_id for r in rows.collect()), merge(rows, tag)))
    scorer.catch_up(scorer.changes, 3)
    assert taken == []
    later = scorer.changes.sparkSession.createDataFrame([change(12, 1, "upsert", 20, 5)], scorer.changes.schema)
    scorer.catch_up(scorer.changes.unionByName(later), 3)
    assert taken == [12] and names(scorer) == {1: "Low"}


def test_dense_assignment_does_not_depend_on_the_batch():
    import numpy as np

    rng = np.random.default_rng(1)
    points, centers = 1e6 + rng.random((900, 3)), 1e6 + rng.random((50, 3))
    whole = KM._dense_nearest(points, centers)[0]
    assert (whole == np.concatenate([KM._dense_nearest(p, centers)[0] for p in np.split(points, 9)])).all()
    assert (whole == ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)).all()
