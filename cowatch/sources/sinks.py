"""Writing results so that they read back unchanged, and idempotent table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_parquet_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    The declared ``schema`` also reads a table whose writes held no row so
    far, which has no file to infer one from.  Any other fault, such as a
    damaged folder, is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; quotes doubled inside quoted fields, nulls distinct from ''.

    Fields holding commas, quotes or line breaks are quoted; leading and
    trailing spaces are kept; a null is written as an unquoted empty field
    and an empty string as ``""``.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("emptyValue", '""').option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a folder written by :func:`export_csv` with the declared types."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
                 .option("multiLine", True).option("emptyValue", "").option("nullValue", None)
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                 .option("enforceSchema", False).csv(path))


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines; nulls are kept as explicit ``null`` fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_exported_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in ``df``; a rerun rewrites the same rows."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def export_results(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write pairs or rules to ``path`` as ``csv`` (with a header) or ``json`` lines."""
    if fmt == "csv":
        export_csv(df, path)
    elif fmt == "json":
        export_json(df, path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use 'csv' or 'json'")
