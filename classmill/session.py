"""Spark session setup and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Settings that can only be applied at session startup.
_STARTUP_SETTINGS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each image row is 6 KB, so Spark's default batch sizes use over 100 MB per core.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The JVM does not JIT-compile larger generated methods, and interpreting them is much slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs.

    Explicitly configured SQL settings take precedence. The jobs also run in any other session.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)
    spark = builder.config(map=settings or {}).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism.

    The core count alone can be too low while the cluster is scaling up.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    Only local sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not directory:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="classmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/classmill-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and compute an integer aggregate in the same pass (0 for empty input)."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, agg_expr.alias("figure")))
    return checkpointed_df, observation.get["figure"] or 0
