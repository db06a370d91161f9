"""Tests on JSON text that hold without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructField, StructType, VariantType

NUMBER_KINDS = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (false for arrays, scalars,
    truncated or empty text and null).

    ``json_object_keys`` is null for anything but an object, but stops reading at
    its end; put inside an array and a field, the text must be all there is.
    """
    inside_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside_field = F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & inside_array & inside_field, F.lit(False))


def only_text(value: Column) -> Column:
    """The text of a variant that is a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def only_number(value: Column) -> Column:
    """The double of a variant that is a JSON number; null for any other type ("NaN" is a text)."""
    return F.when(F.schema_of_variant(value).rlike(NUMBER_KINDS), F.variant_get(value, "$", "double"))


def untyped(dtype: DataType) -> DataType:
    """The type to parse with: variants stand for texts and doubles, which the JSON
    reader would also fill from values of other types.  ``typed`` restores them."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, untyped(f.dataType)) for f in dtype])
    if isinstance(dtype, ArrayType):
        return ArrayType(untyped(dtype.elementType))
    return VariantType() if isinstance(dtype, (StringType, DoubleType)) else dtype


def typed(value: Column, dtype: DataType) -> Column:
    """A value parsed under ``untyped(dtype)`` as ``dtype``: at any depth, texts and
    numbers of another JSON type are null."""
    if isinstance(dtype, StructType):
        fields = [typed(value.getField(f.name), f.dataType).alias(f.name) for f in dtype]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        if untyped(dtype) == dtype:
            return value
        return F.transform(value, lambda x: typed(x, dtype.elementType))
    if isinstance(dtype, StringType):
        return only_text(value)
    return only_number(value) if isinstance(dtype, DoubleType) else value


def has_top_level(text: Column, field: str) -> Column:
    """True when a JSON object text has a non-null top-level ``field``."""
    return F.coalesce(F.get_json_object(text, f"$.{field}").isNotNull(), F.lit(False))
