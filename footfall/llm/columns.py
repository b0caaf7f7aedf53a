"""Column helpers for text datasets."""

from collections.abc import Callable
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def utf8(text: ColumnOrName) -> Column:
    """Return text as bytes, empty for null. Python's `bytes.split` tokenizes them like `words`."""
    return or_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def apply_arrow_udf(
    func: Callable[[Any], Any], column: Column, result_type: str
) -> Column:
    """Apply `func` to each value via an Arrow UDF, converting values to Python one at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([func(item.as_py()) for item in values], arrow_type)

    return F.arrow_udf(apply, spark_type)(column)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column per field of `struct`.

    Wrapping it in a generator (`explode`) prevents Spark from re-evaluating it for a later filter.
    """
    temp_col = temp_column_name()
    exploded = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )
