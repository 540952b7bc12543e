"""Intermediate results on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.plans.tables import storage_root


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared storage root and read it back.

    The rows survive the loss of an executor and later steps read them without
    repeating the work. Every call writes a new folder; nothing is overwritten.
    """
    path = f"{storage_root(df.sparkSession)}/strata-corpus/{name}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
