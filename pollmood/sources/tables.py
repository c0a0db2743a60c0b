"""Read and write path-based Parquet tables. Input tables are stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollmood.schemas import TABLES
from pollmood.sources.filesystem import Folder, literal_path


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(literal_path(path))


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(spark, get_table_path(folder, name), TABLES[name])


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output, and read it back."""
    Folder(df.sparkSession, path).refuse_foreign_files()
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)
