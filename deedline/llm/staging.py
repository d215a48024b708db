"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Stage:
    """Tables of one run, written once and read back.

    A written table cuts the lineage: when an executor is lost, later steps
    read the files again instead of recomputing what led to them. The folder
    lies under `spark.checkpoint.dir`, which has to name one that all executors share.
    """

    def __init__(self, spark: SparkSession, task: str):
        self.spark = spark
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        self.root = f"{base.rstrip('/')}/corpus/{task}-{uuid.uuid4().hex[:12]}"
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new table of this run and return it as read from there."""
        self._count += 1
        path = f"{self.root}/t{self._count:04d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
