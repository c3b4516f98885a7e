"""Single values computed from data, used as constants in later expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _literal(value, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.struct(*[_literal(None if value is None else value[f.name], f.dataType).alias(f.name)
                          for f in data_type.fields])
    return F.lit(value).cast(data_type)


def value_of(one_value: DataFrame) -> Column:
    """The value of a one-row, one-column frame (an aggregate such as the latest date) as a typed literal.

    The aggregate runs once, as its own small job, and the result enters the
    plan as a constant.  A lazy scalar subquery would instead be re-planned
    and re-run at every place the value is used, each time recomputing the
    frame it was taken from.
    """
    field = one_value.schema.fields[0]
    row = one_value.first()
    return _literal(None if row is None else row[0], field.dataType)
