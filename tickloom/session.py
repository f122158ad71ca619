"""Spark session setup for the CLI and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Favour GC throughput over short pauses, and reserve enough code cache for Spark's generated code.
_BATCH_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:ReservedCodeCacheSize=512m -XX:+ExitOnOutOfMemoryError"
)

# Without its native library, Hadoop forks a process for every local file it creates. Checksum files and
# _SUCCESS markers would double the file count; Parquet has its own checksums, and commit files mark success.
_LOCAL_FILE_SYSTEM_CONF = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """A session on this machine. On a cluster, bring your own and set ``spark.checkpoint.dir``."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tickloom")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", _BATCH_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "4m")
        .config(map=_LOCAL_FILE_SYSTEM_CONF)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 4096)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
