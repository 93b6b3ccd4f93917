"""Finished stages of a long job, so that a stopped run goes on where it ended."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENTRY = "stage string, made_from string, path string, schema string, at bigint"


@dataclass(frozen=True)
class StageResult:
    """Where the rows of a finished stage lie. The path is new for every result,
    so it also names the result in what later stages are made from."""

    path: str
    rows: DataFrame


class StageLog:
    """The stages that have finished under `folder`, and what each was made from.

    A stage writes its rows to a new folder and is noted down once they are
    complete. Asked again for the same stage made from the same things, the log
    returns those rows and builds nothing. Rows of a write that stopped half-way
    are never read. Results stay for later runs; the log removes none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def result(self, stage: str, made_from: list, build: Callable[[], DataFrame]) -> StageResult:
        """The rows of `stage`, built now unless they exist. `made_from` lists
        everything its rows depend on, as plain values."""
        source = hashlib.sha256(json.dumps(made_from).encode()).hexdigest()
        found = self._finished(stage, source)
        if found is None:
            rows = build()
            path = f"{self.folder}/{stage}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            found = (path, rows.schema.json())
            entry = self.spark.createDataFrame([(stage, source, *found, time.time_ns())], _ENTRY)
            entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/_stages")
        path, schema = found
        return StageResult(path, self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path))

    def _finished(self, stage: str, source: str) -> tuple[str, str] | None:
        try:
            log = self.spark.read.schema(_ENTRY).parquet(f"{self.folder}/_stages")
        except AnalysisException:  # no stage has finished yet
            return None
        same = log.where((F.col("stage") == stage) & (F.col("made_from") == source))
        last = same.orderBy(F.desc("at")).select("path", "schema").first()
        return tuple(last) if last else None
