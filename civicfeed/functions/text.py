"""Text clean-up and identity functions for feed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as the loaders see it: Unicode whitespace plus the separators 0x1C-0x1F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = rf"(?U){WS_CLASS}+"
_EDGE_WS = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (Unicode aware; ``trim`` only drops spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_ws(c) -> Column:
    """Collapse every whitespace run to one space and strip the ends."""
    return strip_ws(F.regexp_replace(_col(c), _WS_RUN, " "))


def normalize_text(c) -> Column:
    """Loader normal form of a bulletin field, used before hashing.

    Null becomes empty; upper-case (full Unicode mapping); the exact markup texts ``<BR>``,
    ``<BR/>`` and ``&NBSP;`` become spaces; whitespace runs collapse to one space; ends are
    stripped. The spaced tag ``<BR />`` is left as it is.
    """
    s = F.upper(F.coalesce(_col(c), F.lit("")))
    s = F.replace(F.replace(F.replace(s, F.lit("<BR>"), F.lit(" ")), F.lit("<BR/>"), F.lit(" ")),
                  F.lit("&NBSP;"), F.lit(" "))
    return collapse_ws(s)


def content_id(site_id, name, time, charge, location) -> Column:
    """Lower-case MD5 hex of the trimmed source id and the normal forms of four fields.

    The parts are joined by underscores; a record whose fields are all missing hashes ``____``.
    """
    parts = [F.coalesce(_col(site_id), F.lit(""))] + [normalize_text(x) for x in (name, time, charge, location)]
    return F.md5(F.concat_ws("_", *parts))


def normalize_bond(c) -> Column:
    """Bond text: ``NO BOND`` or ``N/A`` (any case) gives ``0.00``; empty gives null."""
    c = _col(c)
    up = F.upper(c)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
            .when(up.contains("NO BOND") | up.contains("N/A"), F.lit("0.00"))
            .otherwise(c))


def encode_blob(c) -> Column:
    """Base64 text of a binary payload with no line breaks; null stays null."""
    return F.regexp_replace(F.base64(_col(c)), r"[\r\n]", "")


def url_join(base: str, link) -> Column:
    """A link made absolute: kept when it starts with ``http``, else prefixed by ``base``."""
    link = _col(link)
    return F.when(link.startswith("http"), link).otherwise(F.concat(F.lit(base), link))
