"""JSON expressions over Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``; unparseable text gives NULL
instead of failing the task. Unlike ``from_json`` with a fixed schema, a variant
keeps "absent", "null", "string" and "number" apart, which validation needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text that counts as a number: a JSON number as written, or a string holding only a decimal number.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def path(*keys: str) -> str:
    """A variant path addressing object keys exactly, e.g. ``$['inputs']['AMT_CREDIT']``."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def parse(body: Column) -> Column:
    """Parse text to VARIANT; NULL when it is not exactly one valid JSON value.

    The parser stops after the first value and would accept whatever follows it.
    So the body is parsed as the first of two array elements, of which the second
    is a checksum that no body can hold of itself. A repeated key is valid; its
    last value counts.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(body)
    pair = as_array(F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]"))))
    return F.when((F.size(pair) == 2) & (F.try_variant_get(pair[1], "$", "long") == mark), pair[0])


def as_array(v: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """``map<string,variant>`` when the value is a JSON object, else NULL."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def get(v: Column, keys: Sequence[str], type_: str) -> Column:
    return F.try_variant_get(v, path(*keys), type_)


def has_keys(obj: Column, keys: Sequence[str]) -> Column:
    """True when a ``map<string,variant>`` holds every key (a present JSON null counts)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.map_contains_key(obj, F.lit(k))
    return cond
