"""Stream sources, runners and batch-idempotent table sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loanlens.sources.lake import Lake


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 64) -> DataFrame:
    """Parquet files of ``landing_dir`` as a stream, oldest first, a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def run_available(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything landed so far, then stop; progress stays in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(lake: Lake, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
    """Store one micro-batch; one that is already stored whole, and is only replayed after a stop, stays as it is."""
    place = f"{name}/batch_id={batch_id}"
    if not lake.builds(layer, place):
        lake.build(df, layer, place)


def last_stored_batch(lake: Lake, layer: str, name: str) -> int:
    """The latest micro-batch stored by :func:`write_batch`, or -1; reads no rows."""
    folders = lake.builds(layer, f"{name}/batch_id=*")
    return max((int(folder.split("/batch_id=")[-1].split("/")[0]) for folder in folders), default=-1)


def read_batches(lake: Lake, layer: str, name: str, schema: StructType) -> DataFrame:
    """All stored micro-batches of a table written by :func:`write_batch`, with their ``batch_id``; maybe none."""
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    folders = lake.builds(layer, f"{name}/batch_id=*")
    if not folders:
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.schema(schema).option("basePath", lake.path(layer, name)).parquet(*folders)


def last_batch(df: DataFrame) -> int:
    """The latest micro-batch in a table with ``batch_id``, or -1."""
    return df.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
