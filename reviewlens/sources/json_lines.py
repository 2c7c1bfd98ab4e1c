"""Strict parsing of JSON lines against a declared schema, for batch and streaming DataFrames."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline_outer,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_line"


def _strings_as_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve the original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _strings_as_variants(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_valid_string_types(value: Column, data_type: DataType) -> Column:
    """Check that every field or element declared as a string in ``value`` is missing, null or a JSON string."""
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _has_valid_string_types(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value,
            lambda element: _has_valid_string_types(element, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
    return lit(True)


def parse_json_lines(
    lines: DataFrame, schema: StructType, *, line: str = "line"
) -> DataFrame:
    """Parse JSON lines, adding ``is_readable`` and the fields of ``schema``, which are null for malformed lines.

    A line is readable if it is exactly one JSON object whose known fields are missing, null or of the
    declared type. Unknown fields are ignored. Integers are accepted as doubles.

    ``from_json`` alone is too permissive: it coerces any value to a string and ignores content after the
    first object. Strings are therefore read as variants so their types can be validated. To detect trailing
    content, the line is wrapped in an array whose second element must be a sentinel holding the line's hash.
    """
    line_hash = xxhash64(line)
    item_schema = _strings_as_variants(schema).add(_END_MARKER, StringType())
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("_fault", StringType())
    )
    wrapped_json = concat(
        lit('{"items":['), line, lit(f',{{"{_END_MARKER}":'), line_hash, lit("}]}")
    )
    parsed = from_json(
        wrapped_json,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_fault"},
    )

    record = get("_items", 0)
    sentinel = get("_items", 1)
    is_single_object = col("_fault").isNull() & (
        sentinel[_END_MARKER] == line_hash.cast("string")
    )
    is_readable = coalesce(
        is_single_object & record.isNotNull() & _has_valid_string_types(record, schema),
        lit(False),
    )
    # Use a generator so each line is parsed only once, regardless of downstream filters.
    validated_df = lines.select(
        "*", inline_outer(array(parsed)).alias("_items", "_fault")
    ).withColumn("is_readable", is_readable)
    field_columns = [
        when(col("is_readable"), record[f.name].cast(f.dataType)).alias(f.name)
        for f in schema
    ]
    return validated_df.select(*lines.columns, "is_readable", *field_columns)
