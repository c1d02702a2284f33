"""Readers for a data directory, which stores each standard table under ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wordtrail import schemas
from wordtrail.functions.times import Period, utc_day
from wordtrail.sources.folders import Folder
from wordtrail.sources.keyed import check_table, result_table
from wordtrail.sources.snapshots import Snapshots

KEYED_TABLES = {"word_checks": check_table, "sentence_results": result_table}
DAY = "day"
UNKNOWN_DAY = "unknown"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from a data directory."""
    return read_standard_table(spark, table_path(data_dir, table_name), table_name)


def read_standard_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` using the declared schema of the named standard table.

    The path may hold plain Parquet or a job's snapshots, of which only the latest is read.
    Checks and results may also be stored as keyed tables updated by streaming jobs.
    """
    if table_name in KEYED_TABLES:
        table = KEYED_TABLES[table_name](spark, path)
        if table.exists():
            return table.read()
    reader = spark.read.schema(schemas.TABLES[table_name])
    return reader.parquet(_resolve_data_path(spark, path), recursiveFileLookup=True)


def read_checks(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Read the checks within ``period``, with partition pruning if they are partitioned by day."""
    data_path = _resolve_data_path(spark, path)
    if any(name.startswith(f"{DAY}=") for name in Folder(spark, data_path).names()):
        schema = StructType([*schemas.CHECK, StructField(DAY, schemas.STRING)])
        partition_filter = F.col(DAY).between(
            day_partition(F.lit(period.start)), day_partition(F.lit(period.end))
        )
        checks_df = (
            spark.read.schema(schema)
            .parquet(data_path)
            .filter(partition_filter)
            .drop(DAY)
        )
    else:
        checks_df = read_standard_table(spark, data_path, "word_checks")
    return checks_df.filter(period.contains(F.col("ts")))


def day_partition(timestamp: Column) -> Column:
    """Return the ``day`` partition value for a timestamp: its UTC date, or ``unknown`` if null."""
    return F.coalesce(utc_day(timestamp).cast("string"), F.lit(UNKNOWN_DAY))


def _resolve_data_path(spark: SparkSession, path: str) -> str:
    snapshots = Snapshots(spark, path)
    return snapshots.latest() if snapshots.exist() else str(path)
