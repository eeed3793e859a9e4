"""Declared schemas of the plant's tables.

Timestamps are in plant local time, without a time zone. Only the mill registry is expected to be
clean: all other tables may contain nulls and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millgain.functions.sql import identifier

TIME = TimestampNTZType()
DATE = DateType()
TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    base_fields = base.fields if base else []
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS = build_schema(ts=TIME, tag=TEXT, value=DOUBLE)
LATE_READINGS = build_schema(READINGS, received_at=TIME)
CATALOG = build_schema(tag=TEXT, tagll=TEXT, taghl=TEXT, related_equipment=INT)
MILLS = build_schema(n_molino=LONG, label=TEXT, tag=TEXT)
RUNS = build_schema(created_at=TIME)
ACTIONS = build_schema(
    id=LONG,
    created_at=TIME,
    updated_at=TIME,
    n_molino=LONG,
    entre_limites=FLAG,
    val_actual=DOUBLE,
    description=TEXT,
)

# When each mill first acted on a slot's selected run.
ANCHORS = build_schema(slot=TIME, n_molino=LONG, run_at=TIME, action_at=TIME)


def report_schema(measures: Iterable[str]) -> StructType:
    """Build the wide report schema: the slot start time and one column per measure."""
    return build_schema(slot=TIME, **dict.fromkeys(measures, DOUBLE))


def merge_schemas(
    stored: StructType, declared: StructType, table_name: str
) -> StructType:
    """Merge schemas, preserving stored column order and inserting each new column after its declared predecessor.

    Raises:
        SchemaError: If a column's declared type differs from its stored type.
    """
    fields, index = list(stored), 0
    for field in declared:
        names = [existing.name.lower() for existing in fields]
        if field.name.lower() not in names:
            fields.insert(index, field)
        elif (
            fields[index := names.index(field.name.lower())].dataType != field.dataType
        ):
            raise SchemaError(
                f"{table_name}: column {field.name} is stored as {fields[index].dataType.simpleString()}"
            )
        index += 1
    return StructType(fields)


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the declared columns from ``df`` in schema order, matching names case-insensitively.

    Raises:
        SchemaError: If a column is missing or has the wrong type. Columns are never cast, because a
            silent cast could, for example, shift zoned timestamps by the session's UTC offset.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    errors = []
    for field in schema:
        actual = fields_by_name.get(field.name.lower())
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif actual.dataType != field.dataType:
            errors.append(
                f"column {field.name} is {actual.dataType.simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    if df.columns == schema.names:
        return df
    return df.select(
        [identifier(fields_by_name[name.lower()].name) for name in schema.names]
    ).toDF(*schema.names)
