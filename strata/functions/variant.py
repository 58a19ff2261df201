"""Semi-structured VARIANT values for the raw stage layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_object(*fields: str) -> Column:
    """One VARIANT object per row mapping each field name to its text.

    Fields that are NULL are left out of the object, so an absent field stays
    absent; an empty string is kept.
    """
    entries = F.create_map(*[part for name in fields for part in (F.lit(name), F.col(name))])
    return F.to_variant_object(F.map_filter(entries, lambda _, text: text.isNotNull()))


def scalar_text(text: Column) -> Column:
    """Wrap text as a scalar VARIANT string without parsing it."""
    return text.cast("variant")


def object_field(value: Column, key: str) -> Column:
    """Text of the top-level field ``key`` of a VARIANT object; NULL when absent."""
    return F.variant_get(value, f"$.{key}", "string")


def scalar_value(value: Column) -> Column:
    """Text of a scalar VARIANT string."""
    return F.variant_get(value, "$", "string")
