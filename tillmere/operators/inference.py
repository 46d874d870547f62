"""Lossless numeric type inference for string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.functions.names import column
from tillmere.functions.numbers import has_leading_zero, type_name, type_width


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest of int, bigint and double that fits all its values, if any does.

    All types are inferred in a single pass over all rows. Unlike Spark's schema inference, this keeps columns with
    zero-padded codes such as 00501 as strings.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_cols:
        return df
    inferred_types = df.agg(
        *[_infer_narrowest_type(column(name)) for name in string_cols]
    ).first()
    return df.withColumns(
        {
            name: column(name).cast(dtype)
            for name, dtype in zip(string_cols, inferred_types)
        }
    )


def _infer_narrowest_type(col: Column) -> Column:
    max_width = F.max(F.when(col.isNotNull(), type_width(col)))
    return F.when(F.bool_or(has_leading_zero(col)), "string").otherwise(
        type_name(max_width)
    )
