"""Date and time parsing for feed text, matching the loaders' format lists.

Formats are written in Spark pattern letters. Each letter group is matched the way the
loaders' ``strptime`` matches it -- one or two digits for month, day, hour, minute and
second, four digits for the year, ``AM``/``PM`` in any case -- and the whole text must match. Matching is one regular expression
per format; the fields are then assembled with ``try_make_timestamp_ntz``, so impossible
dates (``2/30/2025``) give null and no time-zone rule can shift a wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicfeed.functions.text import strip_ws

# Regular expressions for one field each, as the loaders' strptime accepts them.
_FIELD_RE = {
    "yyyy": ("year", r"(\d\d\d\d)"),
    "MM": ("month", r"(1[0-2]|0[1-9]|[1-9])"),
    "M": ("month", r"(1[0-2]|0[1-9]|[1-9])"),
    "dd": ("day", r"(3[01]|[12]\d|0[1-9]|[1-9])"),
    "d": ("day", r"(3[01]|[12]\d|0[1-9]|[1-9])"),
    "H": ("hour", r"(2[0-3]|[0-1]\d|\d)"),
    "h": ("hour12", r"(1[0-2]|0[1-9]|[1-9])"),
    "m": ("minute", r"([0-5]\d|\d)"),
    "s": ("second", r"([0-5]\d|\d)"),
    "a": ("ampm", r"(AM|PM)"),
}

# Loader format list for list and detail date fields.
RECORD_DATE_FORMATS = ("M/d/yyyy h:m:s a", "M/d/yyyy", "yyyyMMdd", "yyyy-M-d")

# Format list for times pulled out of arrest narratives.
NARRATIVE_FORMATS = ("H:m, M/d/yyyy", "M/d/yyyy h:m:s a", "M/d/yyyy h:m a", "M/d/yyyy H:m", "M/d/yyyy")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _compile(fmt: str) -> tuple[str, list[str]]:
    """Regex and field roles for one format in pattern letters."""
    out, roles, i = [], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch.isalpha():
            j = i
            while j < len(fmt) and fmt[j] == ch:
                j += 1
            token = fmt[i:j]
            role, rx = _FIELD_RE[token]
            out.append(rx)
            roles.append(role)
            i = j
        elif ch.isspace():
            out.append(ch)
            i += 1
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
            i += 1
    return "(?iU)^" + "".join(out) + r"\z", roles


def _fields_of(parts: Column, roles: list[str]) -> Column:
    """Timestamp from the split fields of one matched format."""
    field = {role: F.get(parts, i) for i, role in enumerate(roles)}
    num = {k: F.trim(v).try_cast("int") for k, v in field.items() if k != "ampm"}
    hour = num.get("hour", F.lit(0))
    if "hour12" in num:
        hour = num["hour12"] % 12 + F.when(F.upper(field["ampm"]) == "PM", 12).otherwise(0)
    return F.try_make_timestamp_ntz(
        num["year"], num["month"], num["day"], hour,
        num.get("minute", F.lit(0)), num.get("second", F.lit(0)).cast("decimal(8,6)"),
    )


def _split_fields(c: Column, fmt: str) -> tuple[Column, list[str]]:
    """One regex pass: the fields of a wholly matching text as an array, else null."""
    rx, roles = _compile(fmt)
    packed = F.regexp_replace(c, rx, "|".join(f"${i + 1}" for i in range(len(roles))))
    return F.when(c.rlike(rx), F.split(packed, r"\|")), roles


def _sql_fields(arr: str, roles: list[str]) -> str:
    """SQL assembling a timestamp from the split fields (array column ``arr``) of one format."""
    def num(role):
        return f"try_cast(trim(get(`{arr}`, {roles.index(role)})) AS INT)" if role in roles else "0"
    hour = num("hour")
    if "hour12" in roles:
        hour = (f"({num('hour12')} % 12 + CASE WHEN upper(get(`{arr}`, {roles.index('ampm')})) = 'PM' "
                f"THEN 12 ELSE 0 END)")
    return (f"try_make_timestamp_ntz({num('year')}, {num('month')}, {num('day')}, {hour}, {num('minute')}, "
            f"CAST({num('second')} AS DECIMAL(8,6)))")


def _sql_split(src: str, fmt: str) -> tuple[str, list[str]]:
    """SQL matching one format in one regex pass: the fields as an array, or null."""
    rx, roles = _compile(fmt)
    repl = "|".join(f"${i + 1}" for i in range(len(roles)))
    return (f"CASE WHEN `{src}` RLIKE r'{rx}' THEN split(regexp_replace(`{src}`, r'{rx}', r'{repl}'), r'\\|') END",
            roles)


def _staged_parse(df: DataFrame, srcs: list[str], outs: list[str], formats) -> DataFrame:
    """Parse several text columns at once: one projection matches every format on every column,
    a second assembles the timestamps. Each regex runs once per row and value, and the plan
    grows by two projections however many columns and formats there are."""
    arrays, plan = {}, []
    for src, out in zip(srcs, outs):
        names = []
        for i, fmt in enumerate(formats):
            sql, roles = _sql_split(src, fmt)
            name = f"__{out}_f{i}"
            arrays[name] = F.expr(sql)
            names.append((name, roles))
        plan.append((out, names))
    staged = df.withColumns(arrays)
    values = {out: F.expr("coalesce(" + ", ".join(_sql_fields(n, r) for n, r in names) + ")") for out, names in plan}
    return staged.withColumns(values).drop(*arrays)


def with_parsed_formats(df: DataFrame, src: str, out: str, formats=RECORD_DATE_FORMATS) -> DataFrame:
    """Add ``out``: ``src`` parsed by the first wholly matching format, else null.

    Each format's match is projected once into its own column before the fields are
    assembled, so every regular expression runs once per row and the plan stays inside
    whole-stage code generation.
    """
    return _staged_parse(df, [src], [out], formats)


_ISO_ZONED = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,6}))?)?"
              r"(?:([+-])(\d{2}):?(\d{2}))$")


def parse_iso_zoned(c) -> Column:
    """ISO 8601 date-time with a ``Z`` or numeric offset, as UTC wall time."""
    c = F.replace(_col(c), F.lit("Z"), F.lit("+00:00"))
    g = [F.regexp_extract(c, _ISO_ZONED, i) for i in range(11)]
    frac = F.when(g[7] != "", F.concat(F.lit("0."), g[7]).cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))
    sec = F.coalesce((F.nullif(g[6], F.lit(""))).try_cast("int"), F.lit(0)).cast("decimal(8,6)") + frac
    local = F.try_make_timestamp_ntz(g[1].cast("int"), g[2].cast("int"), g[3].cast("int"),
                                     g[4].cast("int"), g[5].cast("int"), sec.cast("decimal(8,6)"))
    offset_min = (g[9].cast("int") * 60 + g[10].cast("int")) * F.when(g[8] == "-", -1).otherwise(1)
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min, F.lit(0))
    return F.when(c.rlike(_ISO_ZONED), utc)


def with_record_dates(df: DataFrame, pairs: list[tuple[str, str]], formats=RECORD_DATE_FORMATS) -> DataFrame:
    """Add, for each (src, out), ``out``: the loader date parse of text column ``src``.

    Null or empty gives null. Text containing ``Z`` is first tried as a zoned ISO date-time and
    converted to UTC wall time; then the formats are tried in order on the untrimmed text.
    """
    zoned = {f"__{out}_z": F.when(F.col(src).contains("Z"), parse_iso_zoned(src)) for src, out in pairs}
    df = df.withColumns(zoned)
    df = _staged_parse(df, [s for s, _ in pairs], [f"__{o}_p" for _, o in pairs], formats)
    values = {out: F.when(F.col(src).isNotNull() & (F.col(src) != ""),
                          F.coalesce(F.col(f"__{out}_z"), F.col(f"__{out}_p"))) for src, out in pairs}
    return df.withColumns(values).drop(*zoned, *[f"__{o}_p" for _, o in pairs])


def with_record_date(df: DataFrame, src: str, out: str, formats=RECORD_DATE_FORMATS) -> DataFrame:
    """Add ``out``: the loader date parse of text column ``src`` (see ``with_record_dates``)."""
    return with_record_dates(df, [(src, out)], formats)


# Capture rules for narratives, in order: (regex, group count). Each looks only at its first match.
NARRATIVE_RULES = (
    (r"(?dU)Reported:\s*(.+?)\.", 1),
    (r"(?dU)and\s+(.+?)\.", 1),
    (r"(?dU)on\s+(.+?)\.", 1),
    (r"(?dUi)On\s+(.+?)\s+at\s+(.+?)(?:\.|$)", 2),
)


def with_narrative_time(df: DataFrame, src: str, out: str, formats=NARRATIVE_FORMATS) -> DataFrame:
    """Add ``out``: the event time pulled out of free-text narrative column ``src``.

    Four capture rules run in order; each uses its first match only, trimmed, and when that
    does not parse the next rule runs. The last rule joins its date and time parts with one
    space. A bare timestamp with no keyword gives null.
    """
    c = F.col(src)
    cands = {}
    for i, (rx, n) in enumerate(NARRATIVE_RULES):
        if n == 1:
            cand = strip_ws(F.regexp_extract(c, rx, 1))
        else:
            cand = F.concat_ws(" ", strip_ws(F.regexp_extract(c, rx, 1)), strip_ws(F.regexp_extract(c, rx, 2)))
        cands[f"__{out}_c{i}"] = F.when(c.rlike(rx), cand)
    df = df.withColumns(cands)
    parsed = [name + "_t" for name in cands]
    df = _staged_parse(df, list(cands), parsed, formats)
    return df.withColumn(out, F.coalesce(*[F.col(p) for p in parsed])).drop(*cands, *parsed)


SENTINEL_TIME = "1900-01-01 00:00:00"


def sentinel_time() -> Column:
    """The stored marker for a narrative that could not be parsed."""
    return F.lit(SENTINEL_TIME).cast("timestamp_ntz")


def utc_wall_time(c) -> Column:
    """An instant as UTC wall-clock time (TIMESTAMP_NTZ), whatever the session time zone."""
    secs = (F.unix_micros(_col(c).cast("timestamp")) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
