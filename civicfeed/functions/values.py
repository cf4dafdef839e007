"""Typed values from loosely typed JSON fields (VARIANT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicfeed.functions.text import strip_ws

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _v(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(c) -> Column:
    """A JSON text as VARIANT; null unless the whole text is one JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows. Wrapping the text in a list shows text
    after it or a second value; wrapping it in an object shows brackets that would close the list early.
    """
    c = _v(c)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))), "$", "array<variant>")
    within = F.try_parse_json(F.concat(F.lit('{"x":'), c, F.lit("}")))
    return F.when((F.size(items) == 1) & within.isNotNull(), F.try_variant_get(within, "$.x", "variant"))


def vtype(v) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID`` ...)."""
    return F.schema_of_variant(_v(v))


def is_text(v) -> Column:
    return vtype(v) == "STRING"


def is_number(v) -> Column:
    t = vtype(v)
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def as_text(v) -> Column:
    """The value as text: strings as given, numbers and booleans spelled out, null for null."""
    return F.try_variant_get(_v(v), "$", "string")


def raw_id_text(v) -> Column:
    """Source id as text: a string as given, a number as its integer digits, 0 or missing as empty."""
    v = _v(v)
    exact = F.try_variant_get(v, "$", "decimal(38,10)")
    num = F.coalesce((exact - exact % 1).cast("decimal(38,0)"), F.try_variant_get(v, "$", "decimal(38,0)"))
    return (F.when(is_text(v), as_text(v))
            .when(is_number(v) & (num != 0), num.cast("string"))
            .otherwise(F.lit("")))


def as_long(v) -> Column:
    """A whole JSON number, or text that spells one, as a 64-bit integer; null for anything else, booleans included."""
    v = _v(v)
    number = F.try_variant_get(v, "$", "decimal(38,10)")
    text = strip_ws(as_text(v))
    return (F.when(is_number(v) & (number % 1 == 0), number.try_cast("bigint"))
            .when(is_text(v) & text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint")))


def as_int(v) -> Column:
    """Like :func:`as_long`, for 32-bit integers."""
    return as_long(v).try_cast("int")


def nonzero_number(v) -> Column:
    """A JSON number other than 0, or numeric text, as double; missing, empty or number 0 give null."""
    v = _v(v)
    d = F.try_variant_get(v, "$", "double")
    text = F.nullif(F.trim(as_text(v)), F.lit("")).try_cast("double")
    return F.when(is_text(v), text).when(is_number(v) & (d != 0), d)
