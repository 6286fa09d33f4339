"""Readers for the retail tables, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SHOPPER_COLUMNS = [
    "shopper_id", "gender", "age", "annual_income_k", "spending_score",
    "mall_code", "joined_on", "updated_at",
]
CHANGE_COLUMNS = [
    "change_id", "shopper_id", "op", "gender", "age", "annual_income_k",
    "spending_score", "mall_code", "channel", "event_time", "ingest_time",
]
FEATURES = ["age", "annual_income_k", "spending_score"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes unused columns."""
    return spark.read.parquet(table_path(folder, name))
