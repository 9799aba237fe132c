"""Read and write CSV files with a header, in the RFC 4180 dialect used by spreadsheets and pandas.

Strings round-trip unchanged, except that empty strings are read back as null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from basketlab.schemas import require_columns, build_schema
from basketlab.sources.paths import StoragePath

# Formats that may be inferred as numeric. A leading zero indicates a code, such as '0042'.
_INTEGER_PATTERN = r"\A(?:0|-?[1-9][0-9]*)\z"
_STRICT_FLOAT_PATTERN = (
    r"\A(?:NaN|-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\z"
)
# Formats accepted in declared floating-point columns. A plain cast would also parse '7d' as 7.
_LENIENT_FLOAT_PATTERN = (
    r"(?i)\A *[-+]?(?:(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?|inf(?:inity)?) *\z"
)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files, overwriting previous output. Nulls become empty fields."""
    StoragePath(rows.sparkSession, path).require_replaceable()
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_text(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read all columns as strings. The read fails if the files have mismatched headers.

    Files with multiline records are not splittable. Unless ``single_line`` is set, a quick parallel
    scan checks for such records, so that only tables containing them are read with one task per
    file.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    if single_line or not _has_multiline_records(spark, path):
        return reader.csv(path)
    # With line ending auto-detection, the parser would also rewrite CRLF inside quoted fields.
    # Setting lineSep to LF avoids that, but leaves a trailing CR on every unquoted last field
    # and turns each blank line into a lone CR.
    raw_df = reader.csv(path, multiLine=True, lineSep="\n", comment="\r")
    last_column = raw_df.columns[-1]
    if not _has_crlf_header(spark, path):
        return raw_df
    trimmed_df = raw_df.withColumn(
        last_column, F.regexp_replace(_quoted_column(last_column), r"\r\z", "")
    )
    return trimmed_df.withColumnRenamed(last_column, last_column.removesuffix("\r"))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and cast the schema's columns, matching them by name rather than position."""
    all_numeric = all(isinstance(field.dataType, NumericType) for field in schema)
    return cast_to_schema(
        read_csv_text(spark, path, single_line=all_numeric), schema, path
    )


def read_csv_inferred(
    spark: SparkSession, path: str, declared: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Read each column as its ``declared`` type, or else infer BIGINT, DOUBLE or STRING.

    Unlike ``inferSchema``, this never infers zero-padded or overlong codes as numeric.
    """
    raw_df = read_csv_text(spark, path)
    inferred_types = {field.name: field.dataType for field in infer_schema(raw_df)}
    return cast_to_schema(
        raw_df, build_schema(**{**inferred_types, **(declared or {})}), path
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest of BIGINT, DOUBLE and STRING that fits all values of each column."""
    count_exprs = [
        _count_type_mismatches(_quoted_column(name)) for name in raw_df.columns
    ]
    mismatch_counts = raw_df.agg(*count_exprs).first() if count_exprs else []
    return build_schema(
        **{
            name: _pick_narrowest_type(*counts)
            for name, counts in zip(raw_df.columns, mismatch_counts)
        }
    )


def cast_to_schema(
    raw_df: DataFrame, schema: StructType, source_name: str
) -> DataFrame:
    """Cast string columns to the schema's types. NaN becomes null; malformed values raise."""
    require_columns(raw_df, schema.names, source_name)
    return raw_df.select(
        [_cast_or_raise(field, source_name).alias(field.name) for field in schema]
    )


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field."""
    quote_count = F.regexp_count("value", F.lit('"'))
    quoted_lines_df = spark.read.text(path).where(F.col("value").contains('"'))
    return quoted_lines_df.where(quote_count % 2 == 1).count() > 0


def _has_crlf_header(spark: SparkSession, path: str) -> bool:
    lines_df = spark.read.text(path, lineSep="\n")
    return (
        lines_df.where(F.col("_metadata.file_block_start") == 0)
        .first()
        .value.endswith("\r")
    )


def _cast_or_raise(field: StructField, source_name: str) -> Column:
    raw_value = F.nullif(_quoted_column(field.name), F.lit(""))
    if isinstance(field.dataType, StringType):
        return raw_value
    error_prefix = F.lit(
        f"{source_name}: {field.name} must be {field.dataType.simpleString()}, but holds "
    )
    cast_error = F.when(
        F.lower(raw_value) != "nan", F.raise_error(F.concat(error_prefix, raw_value))
    )
    if isinstance(field.dataType, (FloatType, DoubleType)):
        raw_value = F.when(raw_value.rlike(_LENIENT_FLOAT_PATTERN), raw_value)
    return F.coalesce(raw_value.try_cast(field.dataType), cast_error)


def _count_type_mismatches(column: Column) -> Column:
    """Return an aggregate expression that counts non-integer and non-float values."""
    is_missing = column.isNull() | (column == "")
    is_integer = column.rlike(_INTEGER_PATTERN) & column.try_cast("long").isNotNull()
    return F.array(
        F.count_if(~is_missing & ~is_integer),
        F.count_if(~is_missing & ~column.rlike(_STRICT_FLOAT_PATTERN)),
    )


def _pick_narrowest_type(non_integer_count: int, non_float_count: int) -> DataType:
    if non_integer_count == 0:
        return LongType()
    return DoubleType() if non_float_count == 0 else StringType()


def _quoted_column(name: str) -> Column:
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")
