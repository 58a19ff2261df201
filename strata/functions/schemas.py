"""Table layouts written as ``name type, ...`` text, usable before a session exists."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "variant": VariantType(),
}


def layout(text: str) -> StructType:
    """Parse ``"a bigint, b decimal(9,4), c string"`` into a StructType of nullable fields."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", text.strip()):
        name, type_text = part.strip().split(None, 1)
        type_text = type_text.strip().lower()
        match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_text)
        data_type = DecimalType(int(match.group(1)), int(match.group(2))) if match else _SIMPLE[type_text]
        fields.append(StructField(name, data_type, True))
    return StructType(fields)
