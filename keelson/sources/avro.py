"""Avro record schemas for tables with nested columns."""

from __future__ import annotations

import json

from pyspark.sql.types import ArrayType, DataType, StructType

PRIMITIVES = {
    "string": "string",
    "int": "int",
    "bigint": "long",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp": {"type": "long", "logicalType": "timestamp-micros"},
}


def _avro_type(kind: DataType, name: str) -> dict | str:
    if isinstance(kind, StructType):
        fields = [
            {"name": f.name, "type": ["null", _avro_type(f.dataType, f"{name}_{f.name}")], "default": None} for f in kind
        ]
        return {"type": "record", "name": name, "fields": fields}
    if isinstance(kind, ArrayType):
        return {"type": "array", "items": ["null", _avro_type(kind.elementType, f"{name}_item")]}
    return PRIMITIVES[kind.simpleString()]


def record_schema(columns: StructType, name: str) -> str:
    """Avro schema of one row. Every field, inside structs and lists too, is a nullable union,
    so a null struct or list stays apart from one that holds only nulls or nothing."""
    return json.dumps(_avro_type(columns, name))
