"""Landed inputs.

Raw deliveries are kept as Parquet tables in one folder, one table per feed:
``instruments``, ``prices``, ``trades`` (CSV lines with their file name and
line number, trades also with their landing time), ``fx_payloads`` (raw
responses of the exchange-rate service) and ``prefixes``.  Reads select the
needed columns so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("instruments", "prices", "trades", "fx_payloads", "prefixes")


def landed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    if name not in LANDED_TABLES:
        raise ValueError(f"unknown landed table {name!r}")
    return spark.read.parquet(landed_path(source_dir, name))
