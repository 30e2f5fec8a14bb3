"""Readers for the stored tables of a data folder.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``:
``tx_messages`` (raw topic capture), ``tx_events`` (landed events), ``metric_log``
(window-statistics change log) and ``anomaly_log`` (flagged events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("tx_messages", "tx_events", "metric_log", "anomaly_log")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_messages")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_events")


def metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_log")


def anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anomaly_log")
