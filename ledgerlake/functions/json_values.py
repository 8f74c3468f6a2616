"""Typing of raw JSON feed values without leaving the JVM.

A response body is parsed once into ``array<map<string,variant>>``: one map per array
element, field name to the JSON value as a ``VARIANT``.  The variant keeps the JSON type of
every value, so a string where a number belongs (``"quantity": "x"``) can be told apart
from a number, a field that is absent from one that holds JSON ``null``, and one bad
element can be tagged without spoiling the rest of the array.  A body that is empty,
truncated, not an array, or an array holding something other than objects parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import SALE_FIELDS

ELEMENTS_TYPE = "array<map<string,variant>>"

# Standard JSON only: Spark's parser otherwise also accepts single quotes, NaN and
# Infinity, leading zeros and unescaped control characters.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# The JSON type each sale field must have: integral numbers for ids and quantity, any
# number for the price, strings for the rest.  JSON null is allowed for every field.
FIELD_KINDS = {
    "seller_id": "integer",
    "product_id": "integer",
    "category": "string",
    "quantity": "integer",
    "price": "number",
    "status": "string",
    "date": "string",
    "time": "string",
}

# Spark type each field is read into once its JSON type is known to be right.
FIELD_SQL_TYPES = {
    "seller_id": "bigint",
    "product_id": "bigint",
    "category": "string",
    "quantity": "bigint",
    "price": "double",
    "status": "string",
    "date": "string",
    "time": "string",
}


# The Spark types of each kind of JSON value.
KIND_TYPES = {"integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)", "string": "STRING"}

END_MARKER = "end of the response body"


def parse_elements(body="body") -> Column:
    """Parse a body into an array of field maps; null unless it is a JSON array of objects.

    The parser stops at the end of the first complete value, so the body is also parsed as
    the first element of an outer array that ends in a marker.  The outer array has exactly
    these two elements only if the body is one complete value.
    """
    b = F.col(body) if isinstance(body, str) else body
    outer = F.from_json(F.concat(F.lit("["), b, F.lit(f',"{END_MARKER}"]')), "array<variant>", STRICT_JSON)
    # Named once: Spark would parse the body again for each condition.
    whole = F.exists(F.array(outer), lambda o: (F.size(o) == 2) & (F.try_variant_get(F.get(o, F.lit(1)), "$", "string") == END_MARKER))
    return F.when(b.rlike(r"\]\s*\z") & whole, F.from_json(b, ELEMENTS_TYPE, STRICT_JSON))


def field_value(element: Column, field: str) -> Column:
    """The raw variant of ``field`` in an element map; null when the field is absent."""
    return F.try_element_at(element, F.lit(field))


def value_kind(value: Column) -> Column:
    """The JSON type of a variant as Spark names it: BIGINT, DECIMAL(p,s), DOUBLE, STRING..."""
    return F.schema_of_variant(value)


def has_kind(value: Column, kind: str) -> Column:
    """True when a non-null variant has the JSON type ``kind``."""
    k = value_kind(value)
    if kind == "integer":
        return k == F.lit("BIGINT")
    if kind == "number":
        return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return k == F.lit("STRING")


def is_json_null(value: Column) -> Column:
    """True for an absent field or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def element_field_ok(element: Column, field: str) -> Column:
    """True when the field is absent, JSON null, or of its declared JSON type."""
    v = field_value(element, field)
    return is_json_null(v) | has_kind(v, FIELD_KINDS[field])


def elements_well_typed(elements: Column) -> Column:
    """True when every element's sale fields have their declared JSON types.

    ``[]`` is well typed, a null element is not; a null array (a body that did not parse)
    gives null.  A field's values are judged together: the type of an array of them is that of
    one only if it is that of all, absent ones and JSON nulls aside.
    """

    def ok(field: str) -> Column:
        values = F.to_variant_object(F.transform(elements, lambda e: field_value(e, field)))
        return F.schema_of_variant(values).rlike(rf"^ARRAY<(VOID|{KIND_TYPES[FIELD_KINDS[field]]})>$")

    out = ~F.exists(elements, lambda e: e.isNull())
    for field in SALE_FIELDS:
        out = out & ok(field)
    return out


def typed_field(element: Column, field: str) -> Column:
    """The field read into its Spark type; null when absent or JSON null."""
    v = field_value(element, field)
    return F.when(~is_json_null(v), F.try_variant_get(v, "$", FIELD_SQL_TYPES[field]))


def typed_sale(element: Column) -> list:
    """The eight sale fields of an element as typed, named columns, in feed order."""
    return [typed_field(element, f).alias(f) for f in SALE_FIELDS]


def canonical_element(element: Column) -> Column:
    """An order-free, spelling-free key of an element for comparing elements as maps.

    Field order and white space do not matter, numbers compare by value (``20`` equals
    ``20.0``), strings compare exactly and a string never equals a number.
    """

    def canon(v: Column) -> Column:
        return (
            F.when(F.is_variant_null(v), F.lit("null"))
            .when(has_kind(v, "number"), F.concat(F.lit("n:"), F.variant_get(v, "$", "double").cast("string")))
            .otherwise(F.concat(F.lit("j:"), F.to_json(v)))
        )

    entries = F.transform(F.map_entries(element), lambda x: F.struct(x["key"].alias("k"), canon(x["value"]).alias("v")))
    return F.array_sort(entries)
