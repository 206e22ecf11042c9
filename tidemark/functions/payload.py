"""JSON payload checks and the typed ``value`` field.

A payload counts as an object when it parses as a JSON object.  The
top-level key ``value`` is present even when its value is JSON null.  When
the key repeats, the last value wins.  A number is a JSON number, or a
string holding one, that fits ``DECIMAL(28,9)``.
"""

from pyspark.sql import Column, functions as F, types as T

VALUE_KEY = "value"
VALUE_TYPE = T.DecimalType(28, 9)
NUMBER_TEXT = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"  # a JSON number


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "\u0001"  # the key of an object that follows the text


def _elements(p: Column, kind: str) -> Column:
    """The text read as the first element of an array that ends with a known object.

    Whatever stands behind the first value breaks the array or moves its end, so only a text that is one whole
    value gives an array of two.
    """
    closed = F.concat(F.lit("["), p, F.lit(f',{{"\\u{ord(_END):04x}":""}}]'))
    return F.from_json(closed, f"array<{kind}>", _STRICT)


def payload_keys(p: Column) -> Column:
    """Top-level keys of a JSON object, repeats included; NULL for arrays, scalars and invalid JSON."""
    parts = _elements(p, "map<string,string>")
    whole = (F.size(parts) == 2) & F.map_contains_key(F.get(parts, 1), F.lit(_END))
    return F.when(whole, F.map_keys(F.get(parts, 0)))


def payload_is_object(keys: Column) -> Column:
    return keys.isNotNull()


def payload_has_key(keys: Column, key: str = VALUE_KEY) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def payload_value(p: Column) -> Column:
    """The last top-level ``value`` of a JSON object as a VARIANT; NULL when it is absent or ``p`` is no object.

    A JSON null is a variant of its own, so a value that is present is never NULL.
    """
    parts = _elements(p, f"struct<{VALUE_KEY}: variant, `{_END}`: string>")
    whole = (F.size(parts) == 2) & F.get(parts, 1)[_END].isNotNull()
    return F.when(whole, F.get(parts, 0)[VALUE_KEY])


def value_json_type(v: Column) -> Column:
    """JSON type of a variant: null, number, string, boolean, object or array."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def payload_fields(p: Column) -> Column:
    """The top-level keys of a JSON object with the types of their values, as ``array<struct<field, json_type>>``.

    A key that repeats counts once, with its last value.  Any other payload gives one entry with a NULL field:
    its own type, or ``invalid`` when it is NULL or no single JSON value.
    """
    parts = _elements(p, "variant")
    last = F.get(parts, 1).try_cast("map<string,string>")
    whole = (F.size(parts) == 2) & F.map_contains_key(last, F.lit(_END))
    value = F.get(parts, 0)
    entry = lambda field, kind: F.struct(field.cast("string").alias("field"), kind.alias("json_type"))
    keys = F.transform(F.map_entries(value.try_cast("map<string,variant>")), lambda e: entry(e["key"], value_json_type(e["value"])))
    kind = value_json_type(value)
    return (
        F.when(F.coalesce(~whole, F.lit(True)), F.array(entry(F.lit(None), F.lit("invalid"))))
        .when(kind == "object", keys)
        .otherwise(F.array(entry(F.lit(None), kind)))
    )


def value_decimal(p: Column, v: Column) -> Column:
    """The value ``v`` of payload ``p`` as DECIMAL(28,9), rounding half up; NULL when it is not a number.

    A variant keeps exponent numbers as doubles, so those are read again from the payload's own text.
    """
    jt = value_json_type(v)
    as_text = F.try_variant_get(v, "$", "string")
    exact = F.from_json(p, f"{VALUE_KEY} {VALUE_TYPE.simpleString()}")[VALUE_KEY]
    return (
        F.when(F.schema_of_variant(v).isin("DOUBLE", "FLOAT"), exact)
        .when(jt == "number", F.try_variant_get(v, "$", "decimal(28,9)"))
        .when(as_text.rlike(NUMBER_TEXT) & (jt == "string"), as_text.try_cast(VALUE_TYPE))
    )


def value_is_number(p: Column, v: Column) -> Column:
    """True when the value is JSON null, or a number that fits DECIMAL(28,9)."""
    return F.when(v.isNotNull(), F.is_variant_null(v) | value_decimal(p, v).isNotNull())
