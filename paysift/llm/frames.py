"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from paysift.session import checkpoint_root, materialize, scratch_dir
from paysift.sources.tables import read_table

__all__ = ["checkpoint_root", "materialize", "pack", "read_table", "scratch_dir", "shuffle_partitions", "unpack"]


def pack(columns: dict[str, pa.Array]) -> bytes:
    """Columns as one compressed Arrow message."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch(list(columns.values()), names=list(columns))
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(message: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(message).read_next_batch()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


