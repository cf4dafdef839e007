"""Address clean-up, coordinate extraction and gazetteer lookup candidates.

Every rule is a native Spark expression applied in successive projections (each step sees
the output of the one before), so the plan stays small and inside generated code.
Local data -- default city, state, outlying towns, literal replacements, street suffixes,
the service-area box -- comes in an :class:`AddressRules` value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicfeed.functions.text import collapse_ws, strip_ws
from civicfeed.operators.joins import bounded_broadcast

# Street suffixes that mark the text after "AT" as an address.
STREET_SUFFIXES = (" ST", " AVE", " RD", " DR", " LN", " CT", " PKWY", " CIR", " PL", " HWY")
# Markers of an unknown street, plain and HTML-escaped.
UNKNOWN_STREET = ("<UNKNOWN STREET>", "&LT;UNKNOWN STREET&GT;")
# Cleaned texts containing these never geocode.
BAD_ADDRESS_TOKENS = ("PBX", "UNKNOWN")


@dataclass(frozen=True)
class AddressRules:
    """Local data for address clean-up and geocoding."""

    default_city: str = "CITY"
    state: str = "IA"
    towns: tuple[str, ...] = ()
    replacements: tuple[tuple[str, str], ...] = ()
    suffixes: tuple[str, ...] = STREET_SUFFIXES
    arterials: tuple[tuple[str, str], ...] = ()
    lat_range: tuple[float, float] = (40.0, 44.0)
    lon_range: tuple[float, float] = (-97.0, -89.0)
    bad_tokens: tuple[str, ...] = field(default=BAD_ADDRESS_TOKENS)

    @property
    def city_suffix(self) -> str:
        return f", {self.default_city}, {self.state}"


_RX_AT = r"(?dU)(?:^|\s+)AT\s+(.+?)(?:$|\.|,)"
_RX_ON_AT = r"(?dU)(?:^|\s+)ON\s+(.+?)\s+AT\s+(.+?)(?:$|\.|,)"
_RX_ON = r"(?dU)(?:^|\s+)ON\s+(.+?)(?:$|\.|,)"


def _c(name: str) -> Column:
    return F.col(name)


def clean_address(df: DataFrame, src: str, out: str, rules: AddressRules, places: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the canonical lookup form of the raw address in ``src``.

    ``places`` (name, address) maps exact place names to street addresses; a matched place
    skips the narrative rules and only gets its city and state completed.
    """
    w = f"__{out}"
    df = df.withColumn(w, strip_ws(F.upper(_c(src))))
    for old, new in rules.replacements:
        df = df.withColumn(w, F.replace(_c(w), F.lit(old), F.lit(new)))
    place = f"__{out}_place"
    if places is not None:
        # Names that become equal here count once, so that no address is doubled.
        p = places.groupBy(strip_ws(F.upper("name")).alias(w)).agg(F.min("address").alias(place))
        df = df.join(bounded_broadcast(p), w, "left")
    else:
        df = df.withColumn(place, F.lit(None).cast("string"))
    for marker in UNKNOWN_STREET:
        df = df.withColumn(w, F.replace(_c(w), F.lit(marker), F.lit("")))
    town = f"__{out}_town"
    town_expr = F.lit(None).cast("string")
    for t in reversed(rules.towns):
        town_expr = F.when(_c(w).contains(t), F.lit(t)).otherwise(town_expr)
    df = df.withColumn(town, town_expr)
    # "AT x": keep x when it starts with a digit or names a street suffix.
    pot = f"__{out}_pot"
    df = df.withColumn(pot, F.when(_c(w).rlike(_RX_AT), strip_ws(F.regexp_extract(_c(w), _RX_AT, 1))))
    street_like = F.lit(False)
    for s in rules.suffixes:
        street_like = street_like | _c(pot).contains(s)
    df = df.withColumn(w, F.when((F.length(_c(pot)) > 0) & (_c(pot).rlike(r"(?U)^\d") | street_like), _c(pot))
                       .otherwise(_c(w)))
    # "ON a AT b" -> "a & b".
    a, b = f"__{out}_a", f"__{out}_b"
    df = df.withColumn(a, F.when(_c(w).rlike(_RX_ON_AT), strip_ws(F.regexp_extract(_c(w), _RX_ON_AT, 1))))
    df = df.withColumn(b, F.when(_c(w).rlike(_RX_ON_AT), strip_ws(F.regexp_extract(_c(w), _RX_ON_AT, 2))))
    df = df.withColumn(w, F.when((F.length(_c(a)) > 0) & (F.length(_c(b)) > 0), F.concat_ws(" & ", _c(a), _c(b)))
                       .otherwise(_c(w)))
    # "ON a" -> "a" unless the text already names an intersection.
    df = df.withColumn(pot, F.when(_c(w).rlike(_RX_ON) & ~_c(w).contains(" & "),
                                   strip_ws(F.regexp_extract(_c(w), _RX_ON, 1))))
    df = df.withColumn(w, F.when(F.length(_c(pot)) > 0, _c(pot)).otherwise(_c(w)))
    # Block numbers.
    df = df.withColumn(w, F.regexp_replace(_c(w), r"(\d+)-BLK", "$1"))
    # Intersections written with a slash.
    first = f"__{out}_first"
    df = df.withColumn(first, strip_ws(F.split_part(_c(w), F.lit("/"), F.lit(1))))
    slashed = F.when(_c(first).rlike(r"(?U)^\d"), _c(first)).otherwise(
        F.replace(F.replace(_c(w), F.lit("/"), F.lit(" & ")), F.lit(" AND "), F.lit(" & ")))
    df = df.withColumn(w, F.when(_c(w).contains("/"), slashed).otherwise(_c(w)))
    # Entrance noise.
    df = df.withColumn(w, F.regexp_replace(F.replace(_c(w), F.lit("EXIT/ENT"), F.lit("")), r"(?U)\bENT\b", ""))
    # A matched place replaces everything so far.
    df = df.withColumn(w, F.coalesce(_c(place), _c(w)))
    # City and state.
    town_gone = _c(town).isNotNull() & ~F.coalesce(F.instr(_c(w), _c(town)) > 0, F.lit(False))
    with_town = F.concat(F.split_part(_c(w), F.lit(","), F.lit(1)), F.lit(", "), _c(town), F.lit(f", {rules.state}"))
    with_city = (F.when(~_c(w).contains(","), F.concat(_c(w), F.lit(rules.city_suffix)))
                 .when(_c(w).endswith(","), F.concat(_c(w), F.lit(f" {rules.default_city}, {rules.state}")))
                 .otherwise(_c(w)))
    df = df.withColumn(w, F.when(town_gone, with_town).otherwise(with_city))
    has_state = _c(w).endswith(f" {rules.state}") | _c(w).endswith(" IOWA") if rules.state == "IA" else _c(w).endswith(
        f" {rules.state}")
    df = df.withColumn(w, F.when(has_state, _c(w)).otherwise(F.concat(_c(w), F.lit(f", {rules.state}"))))
    df = df.withColumn(w, F.regexp_replace(collapse_ws(_c(w)), r"^,+|,+$", ""))
    result = F.when(_c(src).isNull() | (_c(src) == ""), F.lit("")).otherwise(_c(w))
    return df.withColumn(out, result).drop(w, place, town, pot, a, b, first)


def extract_coordinates(c, rules: AddressRules = AddressRules()) -> Column:
    """(lat, lon) struct from the first two decimals of the text when inside the service box.

    The two numbers may come in either order; the bounds are strict; later decimals are ignored.
    """
    c = F.col(c) if isinstance(c, str) else c
    nums = F.regexp_extract_all(c, F.lit(r"-?\d+\.\d+"), F.lit(0))
    a = F.get(nums, 0).try_cast("double")
    b = F.get(nums, 1).try_cast("double")
    (la0, la1), (lo0, lo1) = rules.lat_range, rules.lon_range

    def inside(lat, lon):
        return (lat > la0) & (lat < la1) & (lon > lo0) & (lon < lo1)

    lat = F.when(inside(a, b), a).when(inside(b, a), b)
    lon = F.when(inside(a, b), b).when(inside(b, a), a)
    return F.when(lat.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


def flag_bad_address(c, rules: AddressRules = AddressRules()) -> Column:
    """True when the upper-cased text contains a marker that stops geocoding (null/empty: false)."""
    c = F.col(c) if isinstance(c, str) else c
    up = F.upper(c)
    hit = F.lit(False)
    for t in rules.bad_tokens:
        hit = hit | up.contains(t)
    return F.coalesce(F.when(c != "", hit), F.lit(False))


def address_candidates(df: DataFrame, cleaned: str, rules: AddressRules) -> DataFrame:
    """Explode each cleaned address into ranked lookup strings: (tier, part, query).

    Tier 1 is the cleaned text; tier 2 each street of an intersection (with the last part's
    city, or the default one); tier 3 the text without its house number; tier 4 the text before
    the first comma without a leading number; tier 5 the names under which arterial roads are listed; tier 6 the county
    form of the default city. Lower tiers win; tier 2 averages the streets found.
    """
    c = _c(cleaned)
    parts = F.split(c, " & ")
    last = F.element_at(parts, -1)
    # The last street's city part (from its first comma), else the default city and state.
    city_suffix = F.when(last.contains(","), F.substr(last, F.instr(last, ","))).otherwise(F.lit(rules.city_suffix))
    street_q = F.transform(
        F.filter(F.transform(parts, lambda p: strip_ws(p)), lambda p: F.length(p) > 0),
        lambda p: F.when(p.contains(","), p).otherwise(F.concat(p, city_suffix)))
    tier2 = F.when(c.contains(" & "), F.transform(street_q, lambda q, i: F.struct(
        F.lit(2).alias("tier"), i.alias("part"), q.alias("query"))))
    after_first_space = F.when(F.instr(c, " ") > 0, F.substr(c, F.instr(c, " ") + 1))
    tier3 = F.when(c.rlike(r"(?U)^\d") & after_first_space.isNotNull(), after_first_space)
    bare = strip_ws(F.split_part(c, F.lit(","), F.lit(1)))
    bare_rest = F.substr(bare, F.instr(bare, " ") + 1)
    tier4 = F.when(F.length(bare) > 0, F.when(bare.rlike(r"(?U)^\d") & bare.contains(" "), bare_rest).otherwise(bare))
    singles = [F.struct(F.lit(1).alias("tier"), F.lit(0).alias("part"), c.alias("query")),
               F.struct(F.lit(3).alias("tier"), F.lit(0).alias("part"), tier3.alias("query")),
               F.struct(F.lit(4).alias("tier"), F.lit(0).alias("part"), tier4.alias("query"))]
    for k, (road, query) in enumerate(rules.arterials):
        singles.append(F.struct(F.lit(5).alias("tier"), F.lit(k).alias("part"), F.when(c.contains(road), F.lit(query)).alias("query")))
    county = F.when(c.contains(rules.default_city),
                    F.replace(c, F.lit(rules.default_city), F.lit(f"{rules.default_city} COUNTY")))
    singles.append(F.struct(F.lit(6).alias("tier"), F.lit(0).alias("part"), county.alias("query")))
    cands = F.concat(F.array(*singles), F.coalesce(tier2, F.array().cast(
        "array<struct<tier:int,part:int,query:string>>")))
    return df.select("*", F.inline(F.filter(cands, lambda x: x["query"].isNotNull())))
