"""File sources and sinks: CSV with explicit schemas, file manifests, and the
submission and class-probability writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, free_text: bool = False) -> DataFrame:
    """Read a CSV with a header and a declared schema.

    ``free_text`` turns on quoted multi-line fields with '"' as the escape
    character, as needed for question texts with embedded newlines."""
    reader = spark.read.option("header", True).schema(schema).option("mode", "FAILFAST")
    if free_text:
        reader = reader.option("multiLine", True).option("quote", '"').option("escape", '"')
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None, single_file: bool = False) -> None:
    """Write a CSV with a header, replacing the folder.

    ``single_file`` coalesces to one task; use it only for small outputs."""
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_submission(df: DataFrame, path: str, id_col: str, value_col: str) -> None:
    """Submission file with header ``<id_col>,<value_col>``."""
    write_csv(df.select(id_col, value_col), path)


def write_class_probabilities(df: DataFrame, path: str, id_col: str = "t_id",
                              class_cols: Sequence[str] = ("p0", "p1")) -> None:
    """One column per class named by its index (0, 1, ...), then the id."""
    cols = [F.col(c).alias(str(i)) for i, c in enumerate(class_cols)] + [F.col(id_col)]
    write_csv(df.select(*cols), path)


def file_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Paths under ``root`` matching ``glob`` (recursively), without reading
    file contents: only the ``path`` column of the binary-file source is kept."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path")
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
