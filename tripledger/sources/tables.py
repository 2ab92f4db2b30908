"""Reader for the input tables, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
