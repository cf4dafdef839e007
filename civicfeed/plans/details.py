"""Detail pages: jail roster and supervision extraction, their loads and the roster sync.

HTML is the one place Python runs on executors: a pandas UDF parses each page once (Arrow
batches) into a struct of plain strings plus its child rows as JSON text; typing, dates,
de-duplication, joins and the roster's snapshot logic are Spark expressions and shuffles.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicfeed.functions.dates import utc_wall_time, with_record_date
from civicfeed.functions.markup import cells, first, parse_html, table_rows
from civicfeed.functions.text import normalize_bond, strip_ws, url_join
from civicfeed.functions.values import as_int, as_text, is_number, is_text
from civicfeed.operators.dedup import keep_first, keep_latest
from civicfeed.operators.joins import bounded_broadcast
from civicfeed.operators.store import materialize
from civicfeed.sources.pages import jget, page_items
from civicfeed.sources.tables import read_table
from civicfeed.plans.sql_parts import PAGE_LISTS_SQL, strip_sql

# Photo size of the site's "no photo" placeholder image.
PLACEHOLDER_PHOTO_BYTES = (1981,)

# Supervision detail labels and the output column of each.
SUPERVISION_LABELS = (
    ("Location:", "Location"), ("Offense:", "Offense"), ("TDD/SDD *:", "TDD_SDD"),
    ("Commitment Date:", "CommitmentDate"), ("Recall Date:", "RecallDate"),
    ("Interview Date and Time (if being interviewd):", "InterviewDate"),
    ("Mandatory Minimum (if applicable):", "MandatoryMinimum"), ("Decision Type:", "DecisionType"),
    ("Decision:", "Decision"), ("Decision Date:", "DecisionDate"), ("Effective Date:", "EffectiveDate"),
)
SUPERVISION_DATES = ("TDD_SDD", "CommitmentDate", "RecallDate", "DecisionDate", "EffectiveDate")
CHARGE_HEADER = ("charge", "status", "bond amount")

ROSTER_SCHEMA = "name string, bond string, court string, photo_url string, charges string"
SUPERVISION_SCHEMA = ("has_label boolean, " + ", ".join(f"{c} string" for _, c in SUPERVISION_LABELS)
                      + ", charges string")
ROSTER_CHARGES = "array<struct<charge:string,status:string,docket:string,bond:string>>"
SUPERVISION_CHARGES_RAW = "array<struct<status:string,class:string,county:string,end_date:string>>"


def _id_ends(suffix: str):
    return lambda n: (n.attrs.get("id") or "").endswith(suffix)


def roster_fields(body: str | None) -> dict:
    """Name, bond, court date, photo link and charge rows of one jail detail page."""
    root = parse_html(body)
    out = {}
    for key, suffix in (("name", "lblName"), ("bond", "lblTotalBoundAmount"), ("court", "lblNextCourtDate")):
        n = first(root, "span", _id_ends(suffix))
        out[key] = n.text() if n is not None else None
    img = first(root, "img", _id_ends("imgPhoto"))
    out["photo_url"] = img.attrs.get("src") if img is not None else None
    charges = []
    for table in (n for n in root.iter() if n.tag == "table"):
        rows = table_rows(table)
        head_at = None
        for i, r in enumerate(rows):
            texts = [c.text().lower() for c in cells(r)]
            if all(h in texts for h in CHARGE_HEADER):
                head_at, header = i, [c.text() for c in cells(r)]
                break
        if head_at is None:
            continue
        for r in rows[head_at + 1:]:
            tds = cells(r, ("td",))
            if len(tds) != 4:
                continue
            vals = [c.text() for c in tds]
            if vals == header:
                continue
            charges.append(dict(zip(("charge", "status", "docket", "bond"), vals)))
        break
    out["charges"] = json.dumps(charges)
    return out


def supervision_fields(body: str | None) -> dict:
    """Labelled values and charge rows of one supervision detail page."""
    root = parse_html(body)
    labels = [n for n in root.iter() if n.tag == "div" and "label" in n.classes()]
    out = {"has_label": bool(labels)}
    for label, col in SUPERVISION_LABELS:
        value = None
        for n in labels:
            s = n.only_string()
            if s is not None and label in s:
                sib = next((x for x in n.next_element_sibling() if x.tag == "div" and "d-inline-flex" in x.classes()),
                           None)
                value = sib.text() if sib is not None else None
                break
        out[col] = value
    charges = []
    table = first(root, "table", lambda n: n.attrs.get("id") == "charges")
    if table is not None:
        body_node = first(table, "tbody")
        for r in table_rows(body_node) if body_node is not None else []:
            cs = cells(r, ("td",))
            if len(cs) < 5:
                continue
            vals = [c.text() or None for c in cs[1:5]]
            end = cs[4].attrs.get("data-sort")
            charges.append({"status": vals[0], "class": vals[1], "county": vals[2],
                            "end_date": end if end is not None else vals[3]})
    out["charges"] = json.dumps(charges)
    return out


def _roster_batch(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([roster_fields(b) for b in bodies], columns=["name", "bond", "court", "photo_url", "charges"])


def _supervision_batch(bodies: pd.Series) -> pd.DataFrame:
    cols = ["has_label"] + [c for _, c in SUPERVISION_LABELS] + ["charges"]
    return pd.DataFrame([supervision_fields(b) for b in bodies], columns=cols)


def parse_roster_pages(body: Column) -> Column:
    """Arrow-batched parse of jail detail pages into a struct (see ``roster_fields``)."""
    return F.pandas_udf(_roster_batch, ROSTER_SCHEMA)(body)


def parse_supervision_pages(body: Column) -> Column:
    """Arrow-batched parse of supervision detail pages into a struct (see ``supervision_fields``)."""
    return F.pandas_udf(_supervision_batch, SUPERVISION_SCHEMA)(body)


def record_date_expr(c: Column) -> Column:
    """Loader date parse of a text value as one expression (for use inside array lambdas)."""
    from civicfeed.functions.dates import RECORD_DATE_FORMATS, _fields_of, _split_fields, parse_iso_zoned
    parts = [_fields_of(arr, roles) for arr, roles in (_split_fields(c, f) for f in RECORD_DATE_FORMATS)]
    zoned = F.when(c.contains("Z"), parse_iso_zoned(c))
    return F.when(c.isNotNull() & (c != ""), F.coalesce(zoned, *parts))


def roster_details(details: DataFrame) -> DataFrame:
    """One row per status 200 jail detail page: name, bond, court date, photo and charges."""
    d = details.filter((F.col("feed") == "roster") & (F.col("status") == 200))
    p = d.select("entity_key", "fetched_at", "content", parse_roster_pages(F.col("body")).alias("h"))
    p = p.select("entity_key", "fetched_at", "content", "h.*")
    p = with_record_date(p, "court", "next_court_date")
    photo = F.when(~F.octet_length("content").isin(*PLACEHOLDER_PHOTO_BYTES), F.col("content"))
    return p.select("entity_key", "fetched_at", "name", normalize_bond("bond").alias("total_bond"),
                    "next_court_date", "photo_url", photo.alias("photo"),
                    F.from_json("charges", ROSTER_CHARGES).alias("charges"))


def latest_roster_details(details: DataFrame) -> DataFrame:
    """The latest status 200 detail page of each inmate, parsed; older versions of a page are never read."""
    d = details.filter((F.col("feed") == "roster") & (F.col("status") == 200))
    last = d.groupBy("entity_key").agg(F.max("fetched_at").alias("fetched_at"))
    return roster_details(d.join(last, ["entity_key", "fetched_at"]).dropDuplicates(["entity_key"]))


def supervision_details(details: DataFrame) -> DataFrame:
    """One row per accepted supervision detail page (pages without labels are rejected)."""
    d = details.filter((F.col("feed") == "supervision") & (F.col("status") == 200))
    p = d.select(F.col("entity_key").alias("OffenderNumber"), "fetched_at", parse_supervision_pages(F.col("body")).alias("h"))
    p = p.select("OffenderNumber", "fetched_at", "h.*").filter("has_label")
    for col in SUPERVISION_DATES:
        p = with_record_date(p, col, f"_{col}").withColumn(col, F.to_date(f"_{col}")).drop(f"_{col}")
    raw = F.from_json("charges", SUPERVISION_CHARGES_RAW)
    charges = F.transform(raw, lambda c: F.struct(
        c["status"].alias("SupervisionStatus"), c["class"].alias("OffenseClass"),
        c["county"].alias("CountyOfCommitment"), F.to_date(record_date_expr(c["end_date"])).alias("EndDate")))
    return p.select("OffenderNumber", *[c for _, c in SUPERVISION_LABELS], charges.alias("charges"), "fetched_at")


def child_counts(roster: DataFrame, supervision: DataFrame) -> DataFrame:
    def per(df, feed):
        return df.agg(F.count("*").alias("parents"), F.coalesce(F.sum(F.size("charges")), F.lit(0)).cast("bigint").alias("children"),
                      F.count_if(F.size("charges") == 0).alias("without_children")).select(F.lit(feed).alias("feed"), "*")
    return per(roster, "roster").unionByName(per(supervision, "supervision"))


def supervision_list(pages: DataFrame) -> DataFrame:
    """Supervision list items with a non-blank trimmed number, typed."""
    items = page_items(pages.filter(F.col("feed") == "supervision"))
    age = jget("item", "$.Age", "variant")
    age_val = (F.when(is_number(age), F.when(F.try_variant_get(age, "$", "double") != 0, as_int(age)))
               .when(is_text(age), strip_ws(as_text(age)).try_cast("int")))
    typed = items.select("capture_id", "fetched_at", "page", "pos",
                         strip_ws(jget("item", "$.OffenderNumber")).alias("OffenderNumber"),
                         strip_ws(jget("item", "$.Name")).alias("Name"),
                         strip_ws(jget("item", "$.Gender")).alias("Gender"), age_val.alias("Age"))
    return typed.filter(F.length("OffenderNumber") > 0)


def supervision_load(pages: DataFrame, details: DataFrame) -> DataFrame:
    """First list entry per offender, with whether a detail exists and its charge count."""
    first_items = keep_first(supervision_list(pages), ["OffenderNumber"], ["fetched_at", "page", "pos", "capture_id"])
    det = supervision_details(details).select("OffenderNumber", "fetched_at", F.size("charges").alias("n_charges"))
    latest = keep_latest(det, ["OffenderNumber"], ["fetched_at"]).select("OffenderNumber", "n_charges")
    j = first_items.join(latest, "OffenderNumber", "left")
    return j.select("OffenderNumber", "Name", "Gender", "Age", F.col("n_charges").isNotNull().alias("has_detail"),
                    F.coalesce("n_charges", F.lit(0)).cast("int").alias("n_charges"))


def supervision_charges(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Charge rows of the latest accepted detail page of every listed offender, by their place on the page."""
    listed = supervision_list(pages).select("OffenderNumber").distinct()
    latest = keep_latest(supervision_details(details).select("OffenderNumber", "fetched_at", "charges"), ["OffenderNumber"], ["fetched_at"])
    return latest.join(listed, "OffenderNumber", "left_semi").select("OffenderNumber", F.posexplode("charges").alias("pos", "c")).select(
        "OffenderNumber", "pos", "c.*")


def supervision_list_page(loaded: DataFrame, offset: int = 0, size: int = 25) -> DataFrame:
    """One page of the list in binary OffenderNumber order with 0-based positions."""
    top = loaded.orderBy("OffenderNumber").limit(offset + size)
    ranked = top.withColumn("row_no", F.row_number().over(Window.orderBy("OffenderNumber")) - 1)
    return ranked.filter(F.col("row_no") >= offset).select("OffenderNumber", "Name", "Gender", "Age",
                                                           F.col("row_no").cast("bigint"))


# ---- roster snapshots ---------------------------------------------------------------------------

ROSTER_LIST_TEXT = ("firstname", "lastname", "middlename", "disp_name", "sex", "race", "agency", "disp_agency")


def roster_snapshots(pages: DataFrame) -> DataFrame:
    """Items of complete roster snapshots (status 200 with a non-empty list), typed.

    Items without a book_id stay, with a null one: they name no inmate, but their snapshot still releases the absent.
    """
    items = page_items(pages.filter((F.col("feed") == "roster")), keep=("capture_id", "fetched_at", "page"))
    typed = items.select(
        "capture_id", "fetched_at", "page", "pos", F.nullif(jget("item", "$.book_id"), F.lit("")).alias("book_id"),
        jget("item", "$.invid").alias("invid"),
        *[jget("item", f"$.{f}").alias(f) for f in ROSTER_LIST_TEXT + ("chrgdesc", "disp_charge")],
        as_int(jget("item", "$.age", "variant")).alias("age"),
        *[F.when(is_text(jget("item", f"$.{f}", "variant")), jget("item", f"$.{f}")).alias(f"_{f}")
          for f in ("dob", "date_arr")])
    typed = with_record_date(typed, "_dob", "dob")
    typed = with_record_date(typed, "_date_arr", "arrest_date")
    return typed.drop("_dob", "_date_arr")


def numbered_snapshots(snapshot_items: DataFrame) -> DataFrame:
    """Complete snapshots in the order in which they apply: snap_no (from 1), capture_id, fetched_at. One row each."""
    snaps = snapshot_items.groupBy("capture_id").agg(F.min("fetched_at").alias("fetched_at"))
    return snaps.withColumn("snap_no", F.row_number().over(Window.orderBy("fetched_at", "capture_id")))


ROSTER_COLUMNS = ("book_id", "invid", "firstname", "lastname", "middlename", "disp_name", "age", "dob", "sex", "race",
                  "arrest_date", "agency", "disp_agency", "released_date", "photo_data", "total_bond_amount",
                  "next_court_date", "last_updated")
# Those that come from the snapshots' lists.
ROSTER_LISTED = ("invid", *ROSTER_LIST_TEXT, "age", "dob", "arrest_date")


def roster_sync(state: DataFrame, snapshot_items: DataFrame, parsed: DataFrame) -> DataFrame:
    """Final roster after applying every complete snapshot in fetch order to ``state``.

    ``parsed`` holds each inmate's latest detail page (:func:`latest_roster_details`).

    Applying snapshots one by one has a closed form, so all of them are applied in one plan:
    a listed inmate takes the list values of the last snapshot naming it (its first item there)
    and is released at the fetch time of the next snapshot, if any; an inmate stored but never
    listed is released at the first snapshot when still held. The per-inmate pick is a partial
    aggregate; the snapshot table (one row per snapshot) is small.
    """
    snapshot_items = materialize(snapshot_items)
    snaps = numbered_snapshots(snapshot_items).withColumn("released_at", utc_wall_time("fetched_at"))
    first_at = snaps.agg(F.min_by("released_at", "snap_no")).first()[0]
    items = snapshot_items.filter("book_id IS NOT NULL").join(bounded_broadcast(snaps.select("capture_id", "snap_no")), "capture_id")
    last = items.groupBy("book_id").agg(F.max(F.struct("snap_no", (-F.col("page")).alias("np"),
                                                       (-F.col("pos")).alias("npos"), *ROSTER_LISTED)).alias("l"))
    last = last.select("book_id", F.col("l.snap_no").alias("last_snap"), *[F.col(f"l.{f}").alias(f) for f in ROSTER_LISTED])
    nxt = snaps.select((F.col("snap_no") - 1).alias("last_snap"), F.col("released_at").alias("next_release"))
    return merged_roster(state, last.join(bounded_broadcast(nxt), "last_snap", "left"), first_at, parsed)


def merged_roster(state: DataFrame, listed: DataFrame, first_at: dt.datetime | None, parsed: DataFrame) -> DataFrame:
    """``state`` with every inmate of ``listed``: their last listing's values and ``next_release``, when it ended.

    Inmates who are only in ``state`` are released at the first snapshot, ``first_at``, when still held.
    """
    latest = parsed.select(
        F.col("entity_key").alias("book_id"), F.col("total_bond").alias("total_bond_amount"), "next_court_date",
        F.col("photo").alias("_photo"), F.col("fetched_at").alias("_detail_at"))
    listed = listed.join(latest, "book_id", "left").withColumn("_listed", F.lit(True))
    stored = state.select(*ROSTER_COLUMNS)
    both = stored.alias("s").join(listed.alias("n"), "book_id", "full_outer")
    is_listed = F.col("_listed").isNotNull()
    out = []
    for c in ROSTER_COLUMNS:
        if c == "book_id":
            out.append(F.col("book_id"))
        elif c in ROSTER_LISTED:
            out.append(F.when(is_listed, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c == "released_date":
            never = F.when(F.col("s.released_date").isNull(), F.lit(first_at)).otherwise(F.col("s.released_date"))
            out.append(F.when(is_listed, F.col("next_release").cast("timestamp_ntz")).otherwise(
                F.coalesce(never.cast("timestamp_ntz"), F.col("s.released_date"))).alias(c))
        elif c in ("total_bond_amount", "next_court_date"):
            out.append(F.when(is_listed, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        elif c == "photo_data":
            out.append(F.when(is_listed, F.coalesce(F.col("_photo"), F.col("s.photo_data"))).otherwise(
                F.col("s.photo_data")).alias(c))
        elif c == "last_updated":
            out.append(F.when(is_listed, F.col("_detail_at").cast("timestamp_ntz")).otherwise(F.col("s.last_updated"))
                       .alias(c))
        else:
            out.append(F.col(f"s.{c}").alias(c))
    return both.select(*out)


def snapshot_changes(held: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    """What each complete snapshot changes, by ``snap_no``: a row for every inmate that it lists and every one it releases.

    ``held`` are the inmates held before the first of them. Released inmates keep the values of their last listing. Each
    snapshot is only compared with the one before it.
    """
    snaps = bounded_broadcast(numbered_snapshots(snapshot_items))
    items = snapshot_items.filter("book_id IS NOT NULL").join(snaps.select("capture_id", "snap_no"), "capture_id")
    before = held.select("book_id", F.lit(0).alias("snap_no"), F.lit(0).alias("page"), F.lit(0).alias("pos"), *ROSTER_LISTED)
    every = items.select(*before.columns).union(before).repartition("book_id")
    first = F.row_number().over(Window.partitionBy("book_id", "snap_no").orderBy("page", "pos"))
    following = F.lead("snap_no", 1, -1).over(Window.partitionBy("book_id").orderBy("snap_no"))
    listed = every.withColumn("n", first).filter("n = 1").withColumn("stays", following == F.col("snap_no") + 1)
    steps = listed.withColumn("gone", F.explode(F.when(F.col("stays"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))))
    return steps.withColumn("snap_no", F.col("snap_no") + F.col("gone")).join(snaps, "snap_no").select(
        "snap_no", "capture_id", "fetched_at", "book_id", *ROSTER_LISTED,
        F.when(F.col("gone") == 1, utc_wall_time("fetched_at")).alias("released_date"))


def listed_inmates(snapshot_items: DataFrame) -> DataFrame:
    """Each inmate once for every complete snapshot that lists them: snap_no, fetched_at, book_id."""
    numbers = bounded_broadcast(numbered_snapshots(snapshot_items))
    named = snapshot_items.filter("book_id IS NOT NULL").select("capture_id", "book_id").distinct()
    return named.join(numbers, "capture_id").select("snap_no", "fetched_at", "book_id")


def roster_changes(state: DataFrame, snapshot_items: DataFrame) -> DataFrame:
    """For each complete snapshot, by ``version``: inmates listed, and how many it inserts, updates, reopens and releases.

    After a snapshot exactly its inmates are held. So it releases those that the one before it lists and it doesn't (for
    the first one: those held in ``state``), and reopens those it lists that were known before, but not held.
    """
    snapshot_items = materialize(snapshot_items.select("capture_id", "fetched_at", "book_id"))
    snaps, listed = numbered_snapshots(snapshot_items), listed_inmates(snapshot_items).select("snap_no", "book_id")
    held = state.filter("released_date IS NULL").select(F.lit(0).alias("snap_no"), "book_id").distinct().union(listed)
    held = held.withColumn("snap_no", F.col("snap_no") + 1)
    released = held.join(listed, ["snap_no", "book_id"], "left_anti")
    inserted = listed.groupBy("book_id").agg(F.min("snap_no").alias("snap_no")).join(state, "book_id", "left_anti")
    returned = listed.join(held, ["snap_no", "book_id"], "left_anti")
    for name, rows in (("listed", listed), ("inserted", inserted), ("returned", returned), ("released", released)):
        snaps = snaps.join(rows.groupBy("snap_no").agg(F.count("*").alias(name)), "snap_no", "left").fillna(0, [name])
    return snaps.select(F.col("snap_no").alias("version"), "capture_id", "fetched_at", "listed", "inserted",
                        (F.col("listed") - F.col("inserted")).alias("updated"),
                        (F.col("returned") - F.col("inserted")).alias("reopened"), "released")


def roster_stays(snapshot_items: DataFrame) -> DataFrame:
    """Custody stays: each unbroken run of complete snapshots that list an inmate.

    released_at is the fetch time of the next complete snapshot after the run, null while the inmate is still held; days are
    whole days from first_seen to then.
    """
    snapshot_items = materialize(snapshot_items.select("capture_id", "fetched_at", "book_id"))
    in_order = Window.partitionBy("book_id").orderBy("snap_no")
    runs = listed_inmates(snapshot_items).withColumn("run", F.col("snap_no") - F.row_number().over(in_order)).groupBy(
        "book_id", "run").agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                              F.count("*").alias("snapshots"), F.max("snap_no").alias("last_no"))
    following = numbered_snapshots(snapshot_items).select((F.col("snap_no") - 1).alias("last_no"), F.col("fetched_at").alias("released_at"))
    stays = runs.join(bounded_broadcast(following), "last_no", "left")
    days = F.floor((F.unix_micros("released_at") - F.unix_micros("first_seen")) / F.lit(86_400_000_000)).cast("int")
    return stays.select("book_id", F.row_number().over(Window.partitionBy("book_id").orderBy("run")).alias("stay"),
                        "first_seen", "last_seen", "snapshots", "released_at", days.alias("days"))


def roster_charges(snapshot_items: DataFrame, parsed: DataFrame) -> DataFrame:
    """Charge rows of every listed inmate, keyed by book id and position.

    Charges come from the inmate's latest detail page, each carrying the list's display charge;
    an inmate whose page has no charges (or who has no page) gets one row from the list's charge
    description. Built from the last snapshot naming the inmate.
    """
    last = (snapshot_items.filter("book_id IS NOT NULL").groupBy("book_id")
            .agg(F.max(F.struct("fetched_at", (-F.col("pos")).alias("np"), "chrgdesc", "disp_charge")).alias("l"))
            .select("book_id", F.col("l.chrgdesc").alias("chrgdesc"), F.col("l.disp_charge").alias("disp_charge")))
    latest = parsed.select(F.col("entity_key").alias("book_id"), "charges")
    j = last.join(latest, "book_id", "left")
    fallback = F.array(F.struct(F.col("chrgdesc").alias("charge"), F.lit(None).cast("string").alias("status"),
                                F.lit(None).cast("string").alias("docket"), F.lit(None).cast("string").alias("bond")))
    charges = F.when(F.size(F.coalesce("charges", F.array())) > 0, F.col("charges")).otherwise(fallback)
    rows = j.select("book_id", "disp_charge", F.posexplode(charges).alias("pos", "c"))
    return rows.select("book_id", F.col("pos").cast("int"), F.col("c.charge").alias("charge_description"),
                       "disp_charge", F.col("c.status").alias("status"), F.col("c.docket").alias("docket_number"),
                       F.col("c.bond").alias("bond_amount"))


# ---- jobs over a folder of tables -------------------------------------------------------------

def _details(spark, base):
    return read_table(spark, base, "detail_pages")


def roster_details_query(spark: SparkSession, base: str) -> DataFrame:
    return roster_details(_details(spark, base))


def supervision_details_query(spark: SparkSession, base: str) -> DataFrame:
    return supervision_details(_details(spark, base))


def roster_photo_urls_query(spark: SparkSession, base: str, prefix: str = "https://roster.example.org/") -> DataFrame:
    r = roster_details(_details(spark, base)).filter(F.col("photo_url").isNotNull())
    return r.select("entity_key", "fetched_at", url_join(prefix, "photo_url").alias("url"))


def child_counts_query(spark: SparkSession, base: str) -> DataFrame:
    d = _details(spark, base)
    return child_counts(roster_details(d), supervision_details(d))


def missing_details_query(spark: SparkSession, base: str) -> DataFrame:
    listed = supervision_list(read_table(spark, base, "feed_pages")).select("OffenderNumber").distinct()
    detailed = supervision_details(_details(spark, base)).select("OffenderNumber").distinct()
    return listed.join(detailed, "OffenderNumber", "left_anti")


def supervision_load_query(spark: SparkSession, base: str) -> DataFrame:
    return supervision_load(read_table(spark, base, "feed_pages"), _details(spark, base))


def supervision_charges_query(spark: SparkSession, base: str) -> DataFrame:
    """The charges loaded with each supervision detail."""
    return supervision_charges(read_table(spark, base, "feed_pages"), _details(spark, base))


def supervision_list_page_query(spark: SparkSession, base: str, offset: int = 0, size: int = 25) -> DataFrame:
    return supervision_list_page(supervision_load_query(spark, base), offset, size)


def roster_charges_query(spark: SparkSession, base: str) -> DataFrame:
    return roster_charges(roster_snapshots(read_table(spark, base, "feed_pages")), latest_roster_details(_details(spark, base)))


def roster_stays_query(spark: SparkSession, base: str) -> DataFrame:
    """Every inmate's stays, with release time and length."""
    return roster_stays(roster_snapshots(read_table(spark, base, "feed_pages")))


def roster_sync_query(spark: SparkSession, base: str) -> DataFrame:
    snaps = roster_snapshots(read_table(spark, base, "feed_pages"))
    return roster_sync(read_table(spark, base, "roster_state"), snaps, latest_roster_details(_details(spark, base))).select(
        "book_id", "firstname", "lastname", "age", "dob", "arrest_date", "released_date", "total_bond_amount",
        "next_court_date", "photo_data", "last_updated")


# ---- statements of the results in DuckDB SQL, used to test the jobs above ------------------------

_AGE_SQL = ("CASE WHEN json_type(item, '$.Age') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN "
            "CASE WHEN CAST(json_extract(item, '$.Age') AS DOUBLE) <> 0 THEN CAST(trunc(CAST(json_extract(item, '$.Age') AS DOUBLE)) AS INTEGER) END "
            "WHEN json_type(item, '$.Age') = 'VARCHAR' AND regexp_full_match(" + strip_sql("json_extract_string(item, '$.Age')")
            + ", '[+-]?\\d+') THEN TRY_CAST(" + strip_sql("json_extract_string(item, '$.Age')") + " AS INTEGER) END")

# First list entry per trimmed, non-blank offender number.
SUPERVISION_LIST_SQL = f"""
WITH lists AS ({PAGE_LISTS_SQL}),
items AS (
  SELECT capture_id, fetched_at, page, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, unnest(arr) AS item
  FROM (SELECT *, json_extract(items, '$[*]') AS arr FROM lists WHERE feed = 'supervision' AND items IS NOT NULL)),
typed AS (
  SELECT capture_id, fetched_at, page, pos, {strip_sql("json_extract_string(item, '$.OffenderNumber')")} AS OffenderNumber,
         {strip_sql("json_extract_string(item, '$.Name')")} AS Name, {strip_sql("json_extract_string(item, '$.Gender')")} AS Gender,
         {_AGE_SQL} AS Age
  FROM items)
SELECT OffenderNumber, arg_min(Name, (fetched_at, page, pos, capture_id)) AS Name,
       arg_min(Gender, (fetched_at, page, pos, capture_id)) AS Gender, arg_min(Age, (fetched_at, page, pos, capture_id)) AS Age
FROM typed WHERE length(OffenderNumber) > 0 GROUP BY OffenderNumber
"""

SUPERVISION_LIST_PAGE_SQL = f"""
SELECT OffenderNumber, Name, Gender, Age, row_number() OVER (ORDER BY OffenderNumber COLLATE "binary") - 1 AS row_no
FROM ({SUPERVISION_LIST_SQL}) ORDER BY OffenderNumber COLLATE "binary" LIMIT 25
"""
