"""Helpers for streaming from a landing directory and replaying stored rows through a streaming job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickloom.schemas import TIMESTAMP
from clickloom.session import DAY_FOLDER_SETTINGS, tuned
from clickloom.sources.readers import read_input
from clickloom.sources.scratch import scratch_scope
from clickloom.sources.tables import Output

StreamJob = Callable[[DataFrame, Output], DataStreamWriter]

# Prevents a backlog from being processed in a single micro-batch.
FILES_PER_BATCH = 5_000
# By default, Spark skips files whose modification time is over a week older than the newest file's.
UNLIMITED_FILE_AGE = "36500d"
REPLAY_DELIVERIES = 3


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": UNLIMITED_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    job: StreamJob,
) -> Output:
    """Replay the given columns of an input table through a job in several batches, restarting between them."""
    return replay(read_input(spark, data_dir, table).select(*columns), job)


def replay(df: DataFrame, job: StreamJob, by: str | None = None) -> Output:
    """Replay `df` through a job as several file deliveries, split by column `by` or else by timestamp hash.

    With the hash split, most rows arrive out of order, which is the worst case for a stream. The job runs
    after each delivery, in batches of FILES_PER_BATCH, and resumes from its checkpoint after the first run.
    """
    spark = df.sparkSession
    output = Output(spark)
    delivery_key = col(by) if by else pmod(xxhash64(TIMESTAMP), lit(REPLAY_DELIVERIES))
    with scratch_scope(spark) as scratch_dir:
        staging_dir = scratch_dir / "staged"
        landing_dir = scratch_dir / "landing"
        with tuned(spark, DAY_FOLDER_SETTINGS):
            df.withColumn("delivery", delivery_key).write.partitionBy(
                "delivery"
            ).parquet(staging_dir.path)
        if not staging_dir.names():
            df.write.parquet((staging_dir / "empty").path)
        for name in staging_dir.names():
            (staging_dir / name).move_to(landing_dir / name)
            run_available_now(
                job(read_landing(spark, f"{landing_dir.path}/*", df.schema), output)
            )
    return output
