"""CSV extracts: write and read with a declared schema, quoting and NULL rules.

Writing quotes fields holding commas, quotes or line breaks (quotes doubled), writes NULL as
an empty unquoted field and keeps leading and trailing spaces. Reading uses the declared
schema (no inference pass), reads quoted line breaks and returns empty fields as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> None:
    (
        df.write.options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_with_rejects(spark: SparkSession, path: str, schema: T.StructType, bad_line: str = "bad_line") -> DataFrame:
    """Rows as ``read_csv`` returns them, but a line with more or fewer fields than columns doesn't stop the import.

    Such a line has its whole text in ``bad_line`` and NULL in all other columns; good lines have NULL there.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", bad_line)
        .schema(T.StructType([*schema.fields, T.StructField(bad_line, T.StringType())]))
        .csv(path)
    )
    values = {f.name: F.when(F.col(bad_line).isNull(), F.col(f.name)) for f in schema.fields}
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns({c: F.when(v != "", v) if c in strings else v for c, v in values.items()})
