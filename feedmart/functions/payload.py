"""Decoding of raw API response bodies with Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; invalid text becomes null.
Its shape decides how it yields records:

* ``array``     - a non-empty JSON array whose elements are all objects, one
  record per element;
* ``empty``     - ``[]``, no records;
* ``columnar``  - an object whose values are all arrays of one common length,
  one record per index; ``{}`` holds none;
* ``object``    - any other object, one record;
* ``other``     - valid JSON of any other kind (scalars, arrays of scalars);
* ``unparsable``- text that is not JSON.

Records are ``map<string, variant>`` values.  A JSON key fills the column
whose name equals the key lower-cased with underscores deleted, so
``userId``, ``user_id`` and ``userid`` all fill ``user_id``.  Values are
converted to a column type only when their JSON type fits; a digit string
counts as an integer.  Everything here is a built-in expression, so decoding
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.text import json_column_name, normalized_name

USABLE_SHAPES = ("array", "empty", "columnar", "object")

_RECORD = "map<string,variant>"

#: Numbers in text: no type suffixes and no names such as NaN, which a cast alone accepts.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def parse_listed(body: Column | str) -> tuple[Column, Column]:
    """The first step of :func:`parse_payload`: the parsed list, and the hash it must end in."""
    c = F.col(body) if isinstance(body, str) else body
    proof = F.xxhash64(c)
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), proof.cast("string"), F.lit("]"))), proof


def parse_payload(body: Column | str) -> Column:
    """Body text as a VARIANT, null when it is not valid JSON.

    The parser ignores what follows a complete value, so the body is parsed as the first entry
    of a list whose second entry is the body's own hash.  Only a body that is one value leaves
    the hash in its place, and no text can hold the hash of itself.
    """
    return listed_payload(*parse_listed(body))


def listed_payload(listed: Column, proof: Column) -> Column:
    """The second step of :func:`parse_payload`: the body's own value."""
    return F.when(F.try_variant_get(listed, "$[1]", "long") == proof, F.try_variant_get(listed, "$[0]", "variant"))


def json_type(value: Column) -> Column:
    """JSON type name of a variant: array, boolean, number, object, string or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def _as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", _RECORD)


def _is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def _columns_of(obj: Column) -> Column:
    """Values of an object read as arrays (null where a value is not an array)."""
    return F.transform(F.map_values(obj), _as_array)


def payload_shape(payload: Column) -> Column:
    """Shape of a parsed body; see the module documentation."""
    arr = _as_array(payload)
    obj = _as_object(payload)
    lengths = F.transform(_columns_of(obj), F.size)
    columnar = (
        F.forall(_columns_of(obj), lambda a: a.isNotNull())
        & (F.size(F.array_distinct(lengths)) <= 1)
    )
    return (
        F.when(payload.isNull(), F.lit("unparsable"))
        .when(
            arr.isNotNull(),
            F.when(F.size(arr) == 0, F.lit("empty"))
            .when(F.forall(arr, _is_object), F.lit("array"))
            .otherwise(F.lit("other")),
        )
        .when(obj.isNotNull(), F.when(columnar, F.lit("columnar")).otherwise(F.lit("object")))
        .otherwise(F.lit("other"))
    )


def payload_records(payload: Column, shape: Column) -> Column:
    """``array<map<string,variant>>`` of the records a body yields."""
    arr = _as_array(payload)
    obj = _as_object(payload)
    keys = F.map_keys(obj)
    columns = _columns_of(obj)
    n = F.size(F.get(columns, 0))
    by_index = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.map_from_arrays(keys, F.transform(columns, lambda a: F.get(a, i))),
    )
    empty = F.array().cast(f"array<{_RECORD}>")
    return (
        F.when(shape == "array", F.transform(arr, _as_object))
        .when(shape == "columnar", F.when(n > 0, by_index).otherwise(empty))
        .when(shape == "object", F.array(obj))
        .otherwise(empty)
    )


def record_count(payload: Column, shape: Column) -> Column:
    """Number of records a body yields without materialising them."""
    arr = _as_array(payload)
    obj = _as_object(payload)
    return (
        F.when(shape == "array", F.size(arr))
        .when(shape == "columnar", F.greatest(F.size(F.get(_columns_of(obj), 0)), F.lit(0)))
        .when(shape == "object", F.lit(1))
        .otherwise(F.lit(0))
    ).cast("long")


def record_field(record: Column, column: str) -> Column:
    """Variant value of the key that fills ``column`` (null when absent)."""
    target = normalized_name(column)
    matching = F.map_filter(record, lambda k, v: json_column_name(k) == F.lit(target))
    return F.get(F.map_values(matching), 0)


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """Convert a variant to ``dtype`` when its JSON type fits, else null.

    Integers accept JSON integers and digit strings; strings accept only JSON
    strings (text kept exactly); booleans only JSON booleans; doubles accept
    numbers and numeric strings; structs accept objects, matching their fields
    by normalized key like top-level columns.
    """
    kind = F.schema_of_variant(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        text = F.try_variant_get(value, "$", "string")
        return (
            F.when(kind == "BIGINT", F.try_variant_get(value, "$", dtype.simpleString()))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast(dtype))
        )
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if isinstance(dtype, T.DoubleType):
        return (
            F.when(
                (kind == "STRING") & F.try_variant_get(value, "$", "string").rlike(DECIMAL_PATTERN),
                F.try_variant_get(value, "$", "string").try_cast("double"),
            )
            .when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"),
                  F.try_variant_get(value, "$", "double"))
        )
    if isinstance(dtype, T.StructType):
        obj = _as_object(value)
        fields = [typed_value(record_field(obj, f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(obj.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.VariantType):
        return value
    raise TypeError(f"unsupported column type {dtype.simpleString()}")


def record_entries(record: Column) -> Column:
    """The normalized keys of a record and its values, as two arrays in the record's order."""
    return F.struct(F.transform(F.map_keys(record), json_column_name).alias("names"), F.map_values(record).alias("values"))


def entry_field(names: Column, values: Column, column: str) -> Column:
    """What :func:`record_field` returns, from a record's :func:`record_entries`."""
    return F.get(values, F.array_position(names, F.lit(normalized_name(column))).cast("int") - 1)


def record_columns(record: Column, schema: T.StructType) -> list[Column]:
    """Typed columns of a record for every field of ``schema``."""
    return [typed_value(record_field(record, f.name), f.dataType).alias(f.name) for f in schema.fields]
