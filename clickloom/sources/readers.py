"""Parquet input readers with schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.schemas import INPUT_TABLES, check_schema, in_order
from clickloom.sources.files import Folder


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory with `schema`, failing fast with SchemaError if it is incompatible.

    Only one file's footer is validated. A type mismatch in any other file fails at scan time.
    """
    df = spark.read.schema(schema).parquet(path)
    if sample_file := Folder(spark, path).any_file():
        data_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in sample_file]
        )
        check_schema(spark.read.parquet(sample_file).schema, data_schema)
    return in_order(df, schema.names)


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return read_validated(
        spark, input_path(data_dir, table_name), INPUT_TABLES[table_name]
    )
