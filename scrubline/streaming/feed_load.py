"""Loading a raw feed incrementally into an aligned staging table.

The feed folder is read as a file stream; each new file's rows are converted
row by row (count retyped, columns aligned) and appended to a Parquet file
sink.  The sink's commit log and the query checkpoint together record which
files were consumed, so a stopped load resumes where it left off and never
appends a file twice.  Nothing is dropped for arriving late: the conversion is
stateless, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.plans.layoffs.pipeline import align_feed, retype_counts
from scrubline.sources.tables import FEED_B_SCHEMA, stream_path


def aligned_feed_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the newer feed's files, aligned to the older feed's columns."""
    reader = spark.readStream.schema(FEED_B_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    retyped, _errors = retype_counts(reader.parquet(source_dir))
    return align_feed(retyped)


def run_feed_load(
    spark: SparkSession,
    source_dir: str,
    base: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every file available now into ``base/table``; return the table.

    Safe to call again after a stop or when new files arrive: the checkpoint in
    ``base/checkpoint`` makes each call continue from the last committed batch.
    """
    query = (
        aligned_feed_stream(spark, source_dir, glob, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{base}/table")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def stream_aligned_feed(spark: SparkSession, data_dir: str, table: str, base: str) -> DataFrame:
    """Stream table ``table`` of ``data_dir`` into an aligned staging table."""
    return run_feed_load(spark, stream_path(data_dir, table), base, glob="*")
