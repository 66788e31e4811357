"""Tables that a job writes once and reads again, in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vitrine.session import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A fresh path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/text/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh shared folder and read it back, which ends its lineage."""
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
