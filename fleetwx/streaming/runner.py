"""Starting a file-source stream and running it to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest files first, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(stream_writer, checkpoint: str, name: str) -> None:
    """Process everything landed so far in as many micro-batches as needed, then stop."""
    query = (
        stream_writer.option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")


def each_batch(df: DataFrame, apply: Callable[[DataFrame, int], None], output_mode: str = "append"):
    """A writer that hands every micro-batch to ``apply(batch, epoch_id)``."""
    return df.writeStream.outputMode(output_mode).foreachBatch(apply)
