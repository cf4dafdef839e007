"""Column functions against hand-traced cases: dates, narratives, normal forms, ids, addresses."""

import datetime as dt

from pyspark.sql import functions as F

from civicfeed.functions.address import AddressRules, clean_address, extract_coordinates
from civicfeed.functions.dates import with_narrative_time, with_record_date
from civicfeed.functions.text import content_id, normalize_text
from civicfeed.plans.geocode import geocode


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_record_dates(spark):
    cases = {
        "9/20/2025 12:00:00 AM": dt.datetime(2025, 9, 20), "9/20/2025": dt.datetime(2025, 9, 20),
        "20250920": dt.datetime(2025, 9, 20), "2025-09-20": dt.datetime(2025, 9, 20),
        "2025-09-20T10:00:00Z": dt.datetime(2025, 9, 20, 10), "2025-09-20T12:30:00+02:00": None,
        "2025-09-20T12:30:00.5Z": dt.datetime(2025, 9, 20, 12, 30, 0, 500000),
        "9/20/2025 2:57:03 pm": dt.datetime(2025, 9, 20, 14, 57, 3), "12/1/2025 12:05:00 PM": dt.datetime(2025, 12, 1, 12, 5),
        "2025-09-20T10:00:00": None, "9/20/2025 2:57 PM": None, "2/30/2025": None, "9/20/25": None, "": None,
        None: None, " 9/20/2025": None, "13/1/2025": None,
    }
    got = dict(with_record_date(_one_col(spark, list(cases)), "s", "v").collect())
    assert got == cases


def test_narrative_times(spark):
    cases = {
        "between 10:00, 11/19/2025 and 12:00, 11/19/2025. Reported: 14:30, 11/20/2025.": dt.datetime(2025, 11, 20, 14, 30),
        "between 10:00, 11/19/2025 and 12:00, 11/19/2025.": dt.datetime(2025, 11, 19, 12, 0),
        "on 11/20/2025 2:57:00 PM.": dt.datetime(2025, 11, 20, 14, 57),
        "Reported: later. on 11/23/2025.": dt.datetime(2025, 11, 23),
        "On 11/15/2025 at 11:00": dt.datetime(2025, 11, 15, 11, 0),
        "on 11/15/2025 at 2:57 PM.": dt.datetime(2025, 11, 15, 14, 57),
        "On 11/23/2025.": None, "11/22/2025 23:42": None, "12:00": None, None: None,
    }
    got = dict(with_narrative_time(_one_col(spark, list(cases)), "s", "t").collect())
    assert got == cases


def test_normal_form_and_content_id(spark):
    df = spark.createDataFrame([(" 77 ", "Doe,&nbsp;Pat", "On 11/15/2025 at 11:00", "Theft<br>5th", "100-BLK Main St"),
                                (None, None, None, None, None)], "i string, n string, t string, c string, l string")
    ids = [r[0] for r in df.select(content_id(F.trim("i"), "n", "t", "c", "l")).collect()]
    assert ids == ["d3084be6914d7af3079733d9c556eac1", "e79d9c876215da790f52573af51127c8"]
    vals = ["a<br />b", "  x  y\x1c ", "straße", None, "A<BR/>B&nbsp;C"]
    got = [r[0] for r in _one_col(spark, vals).select(normalize_text("s")).collect()]
    assert got == ["A<BR />B", "X Y", "STRASSE", "", "A B C"]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "s string").select(normalize_text("s")).collect()]
    assert again == got


# Invented service area used by the address cases below.
RULES = AddressRules(default_city="RIVERTON", state="IA", towns=("MILLBROOK", "OAKFORD"),
                     replacements=(("CRAL AVE", "CENTRAL AVE"), ("NW ARTERIAL", "NORTHWEST ARTERIAL"), ("52 S", "US HWY 52 S")),
                     arterials=(("NORTHWEST ARTERIAL", "NW ARTERIAL"),))


def test_clean_address(spark):
    places = spark.createDataFrame([("CITY JAIL", "770 IOWA ST")], "name string, address string")
    cases = {
        "100-blk main st": "100 MAIN ST, RIVERTON, IA", "city jail": "770 IOWA ST, RIVERTON, IA",
        "200 cral ave": "200 CENTRAL AVE, RIVERTON, IA", "main st/5th st": "MAIN ST & 5TH ST, RIVERTON, IA",
        "5th st/main st": "5TH ST, RIVERTON, IA", "on main at locust": "MAIN & LOCUST, RIVERTON, IA",
        "on main st at elm st": "ELM ST, RIVERTON, IA", "on elm st.": "ELM ST, RIVERTON, IA",
        "at 100 main st, millbrook": "100 MAIN ST, MILLBROOK, IA",
        "100 main st millbrook": "100 MAIN ST MILLBROOK, RIVERTON, IA",
        "1252 smith st": "12US HWY 52 SMITH ST, RIVERTON, IA", "dodge st exit/ent": "DODGE ST EXIT & , RIVERTON, IA",
        "<unknown street>": " RIVERTON, IA", None: "", "": "",
    }
    got = dict(clean_address(_one_col(spark, list(cases)), "s", "c", RULES, places).select("s", "c").collect())
    assert got == cases


def test_extract_coordinates(spark):
    cases = {"-90.66 42.50": (42.5, -90.66), "42.1, -91.2 and 1.5": (42.1, -91.2), "40.0 -90.5": None,
             "7 main st": None, "43.9": None}
    rows = _one_col(spark, list(cases)).select("s", extract_coordinates("s").alias("xy")).collect()
    got = {r["s"]: (None if r["xy"] is None else (r["xy"]["lat"], r["xy"]["lon"])) for r in rows}
    assert got == cases


def test_geocode_tiers(spark):
    gaz = spark.createDataFrame(
        [("100 MAIN ST, RIVERTON, IA", 42.125, -90.125), ("MAIN ST, RIVERTON, IA", 42.0, -90.0),
         ("ELM ST, RIVERTON, IA", 43.0, -91.0), ("OAK ST", 41.0, -92.0), ("NW ARTERIAL", 41.5, -92.5),
         ("9 FARM RD, RIVERTON COUNTY, IA", 42.25, -90.75)], "query string, lat double, lon double")
    cases = {"-90.66 42.50": (42.5, -90.66, 0), "100-blk main st": (42.125, -90.125, 1),
             "main st/elm st": (42.5, -90.5, 2), "main st/pine st": (42.0, -90.0, 2), "7 elm st": (43.0, -91.0, 3),
             "7 oak st": (41.0, -92.0, 4), "nw arterial": (41.5, -92.5, 5), "9 farm rd": (42.25, -90.75, 6),
             "pbx line": (0.0, 0.0, -1), "pine st": (0.0, 0.0, 99), "40.0 -90.5": (0.0, 0.0, 99),
             None: (None, None, None), "": (None, None, None)}
    rows = geocode(_one_col(spark, list(cases)), "s", gaz, RULES, None, keep_tier=True).collect()
    got = {r["s"]: (r["lat"], r["lon"], r["geo_tier"]) for r in rows}
    assert got == cases
