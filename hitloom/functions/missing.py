"""Missing value handling. Null counts as missing, as does NaN in floating-point columns."""

from pyspark.sql.types import DoubleType, FloatType, StructField

from hitloom.functions.sql import quoted


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def missing_to_null(field: StructField) -> str:
    """Return an expression for the column with all missing values normalized to null."""
    column = quoted(field.name)
    return f"IF(isnan({column}), NULL, {column})" if is_floating(field) else column
