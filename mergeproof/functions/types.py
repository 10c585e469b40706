"""Type coercion helpers for comparing tables whose column types differ."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_FLOATING_TYPES = (FloatType, DoubleType)
_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)
_NESTED_TYPES = (ArrayType, MapType, StructType)
_LONG_PRECISION = 19
_MAX_DECIMAL_PRECISION = 38


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a type that both inputs can be cast to without error.

    Numeric pairs widen to a numeric type and temporal pairs to a timestamp. Other combinations are
    compared as strings, because parsing strings can fail and would make ``007`` equal to ``7``.
    """
    dtypes = (left, right)
    if left.simpleString() == right.simpleString():
        return left
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in dtypes):
        if any(isinstance(dtype, _FLOATING_TYPES) for dtype in dtypes):
            return DoubleType()
        return _common_decimal_type(left, right)
    if all(isinstance(dtype, _TEMPORAL_TYPES) for dtype in dtypes):
        return TimestampNTZType()
    return StringType()


def _common_decimal_type(*dtypes: DataType) -> DataType:
    decimal_types = [
        dtype if isinstance(dtype, DecimalType) else DecimalType(_LONG_PRECISION, 0)
        for dtype in dtypes
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = scale + max(dtype.precision - dtype.scale for dtype in decimal_types)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_PRECISION
        else StringType()
    )


def cast_sql(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build SQL that casts ``expr`` from ``source_type`` to ``target_type`` if they differ."""
    if source_type.simpleString() == target_type.simpleString():
        return expr
    return f"CAST({expr} AS {target_type.simpleString()})"


def canonical_string_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that serializes ``expr`` so strings match if and only if the values are equal."""
    if isinstance(dtype, _FLOATING_TYPES):
        return f"IF({expr} = 0, '0.0', CAST({expr} AS STRING))"
    if isinstance(dtype, _NESTED_TYPES):
        return f"to_json({expr})"
    if isinstance(dtype, BinaryType):
        return f"hex({expr})"
    return cast_sql(expr, dtype, StringType())


def checksum_sql(expr_types: Mapping[str, DataType]) -> str:
    """Build SQL for a 64-bit checksum, given a mapping of SQL expressions to their data types."""
    # Spark's hash skips nulls, including nested ones, so null positions are hashed explicitly.
    hash_args = [
        f"{canonical_string_sql(expr, dtype) if isinstance(dtype, _NESTED_TYPES) else expr}, {expr} IS NULL"
        for expr, dtype in expr_types.items()
    ]
    return f"xxhash64({', '.join(hash_args) or 0})"
