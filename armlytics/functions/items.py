"""Parsing the JSON item lists carried by each order.

Items arrive as text. A list may be NULL, empty, cut off mid-record, or a JSON
string that itself holds the array (double-encoded by some exporters). One
level of string decoding is applied, then the array is parsed with every leaf
read as text so that quoted numbers are accepted, and numeric leaves are cast
with ``try_cast``. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armlytics import schemas


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_items_text(items="items") -> Column:
    """The item text with one level of JSON string encoding removed, if it has one."""
    raw = _col(items)
    is_string = F.regexp_like(raw, F.lit(r'^\s*"'))
    unwrapped = F.get_json_object(F.concat(F.lit('{"v":'), raw, F.lit("}")), "$.v")
    return F.when(is_string, unwrapped).otherwise(raw)


def parse_items(items="items") -> Column:
    """Parsed ``array<struct>`` of items, or NULL when the text is not a JSON array.

    Element fields: name, quantity, unit_price, discount, external_id,
    garnish_items (array of name, quantity, unit_price) and customer_note;
    missing fields are NULL, and an element that is not an object has all
    fields NULL.
    """
    text = decoded_items_text(items)
    # Elements are parsed one by one from their own JSON text, so an element
    # that is not an object gives NULL fields instead of voiding the list.
    elements = F.from_json(text, T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"})
    raw = F.transform(elements, lambda e: F.from_json(e, schemas.RAW_ITEM, {"mode": "PERMISSIVE"}))
    is_array = items_parse(items)

    def garnish(g):
        return F.struct(
            g["name"].alias("name"),
            g["quantity"].try_cast("double").alias("quantity"),
            g["unit_price"].try_cast("double").alias("unit_price"),
        )

    def item(e):
        return F.struct(
            e["name"].alias("name"),
            e["quantity"].try_cast("double").alias("quantity"),
            e["unit_price"].try_cast("double").alias("unit_price"),
            e["discount"].try_cast("double").alias("discount"),
            e["external_id"].alias("external_id"),
            F.transform(e["garnish_items"], garnish).alias("garnish_items"),
            e["customer_note"].alias("customer_note"),
        )

    # transform() of a NULL (unparseable) array is NULL, so the JSON is parsed once.
    return F.when(is_array, F.transform(raw, item))


def items_parse(items="items") -> Column:
    """True when the item text is a JSON array (possibly empty), after one level of string decoding.

    Any well-formed array counts, whatever its elements; text after the
    closing bracket does not. Cheaper than testing :func:`parse_items` for
    NULL: no item structs are built.
    """
    text = decoded_items_text(items)
    whole_array = F.regexp_like(text, F.lit(r"(?s)^\s*\[.*\]\s*$"))
    # Text behind the first array makes one of these unreadable, or a second element.
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v array<string>")["v"]
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.coalesce(whole_array & field.isNotNull() & (F.size(element) == 1), F.lit(False))


def garnish_count(item: Column) -> Column:
    """Number of garnish entries of one parsed item; 0 when the list is missing."""
    return F.when(item["garnish_items"].isNull(), 0).otherwise(F.size(item["garnish_items"])).cast("int")


def garnish_amount(item: Column) -> Column:
    """Sum of quantity x unit price over one item's garnish, skipping entries with a NULL factor."""
    return F.aggregate(
        F.coalesce(item["garnish_items"], F.array().cast(T.ArrayType(schemas.GARNISH))),
        F.lit(0.0),
        lambda acc, g: acc + F.coalesce(g["quantity"] * g["unit_price"], F.lit(0.0)),
    )


def items_value(parsed: Column) -> Column:
    """Value of a parsed item list: quantity x unit price - discount over items with a price,
    plus quantity x garnish quantity x garnish price over all items (NULL factors as 0)."""
    def one(acc, e):
        base = F.when(
            e["unit_price"].isNotNull(),
            F.coalesce(e["quantity"], F.lit(0.0)) * e["unit_price"] - F.coalesce(e["discount"], F.lit(0.0)),
        ).otherwise(F.lit(0.0))
        garn = F.aggregate(
            F.coalesce(e["garnish_items"], F.array().cast(T.ArrayType(schemas.GARNISH))),
            F.lit(0.0),
            lambda a2, g: a2 + F.coalesce(e["quantity"], F.lit(0.0))
            * F.coalesce(g["quantity"], F.lit(0.0)) * F.coalesce(g["unit_price"], F.lit(0.0)),
        )
        return acc + base + garn

    return F.aggregate(parsed, F.lit(0.0), one)
