"""Landed list pages: unwrap JSON envelopes into one row per record.

A page body may be a bare JSON list or an object holding the list under ``rows``,
``data`` or ``records`` (the first of these that is a list). Bodies are parsed once into
Spark's VARIANT type, which keeps the difference between ``0`` and ``"0"`` and lets items
of any shape pass through; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicfeed.functions.values import as_long, is_number, parse_json

# Envelope fields that may hold the record list, in order of preference.
LIST_FIELDS = ("rows", "data", "records")


def jget(item, path: str, typ: str = "string") -> Column:
    """A field of a VARIANT item, cast leniently (null when absent or not castable)."""
    item = F.col(item) if isinstance(item, str) else item
    return F.try_variant_get(item, path, typ)


def keep_repeated_fields(df: DataFrame) -> None:
    """Let a record repeat a field name (the last value counts), as JSON readers do; else its whole page is lost."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_record_list(pages: DataFrame, fields=LIST_FIELDS) -> DataFrame:
    """Add ``items`` (array<variant>): the page's record list, or null when it has none.

    Only status 200 pages with a JSON body carry a list. Also adds ``doc`` (the parsed body).
    """
    keep_repeated_fields(pages)
    parsed = pages.withColumn("doc", F.when(F.col("status") == 200, parse_json("body")))
    bare = F.try_variant_get("doc", "$", "array<variant>")
    wrapped = [F.try_variant_get("doc", f"$.{f}", "array<variant>") for f in fields]
    return parsed.withColumn("items", F.coalesce(bare, *wrapped))


def page_items(pages: DataFrame, keep=("feed", "capture_id", "fetched_at", "feed_day", "page")) -> DataFrame:
    """One row per record of every page: page columns, ``pos`` (0-based) and ``item`` (VARIANT)."""
    listed = with_record_list(pages.select(*keep, "status", "body"))
    return listed.select(*keep, F.posexplode("items").alias("pos", "item"))


def page_records(pages: DataFrame) -> DataFrame:
    """Every landed list page unwrapped: feed, capture_id, page, pos and the record as JSON."""
    items = page_items(pages, keep=("feed", "capture_id", "page"))
    return items.select("feed", "capture_id", "page", "pos", F.to_json("item").alias("record"))


def page_endings(pages: DataFrame) -> DataFrame:
    """Pages with ``n_records`` and ``ends``: whether the page ends its capture's listing.

    A page ends the listing if it is not status 200, carries no record list, the list is
    empty, or -- for the registry -- no item has a non-blank ``registrant_id``.
    """
    listed = with_record_list(pages)
    no_ids = ~F.exists("items", lambda x: F.length(F.trim(jget(x, "$.registrant_id"))) > 0)
    ends = ((F.col("status") != 200) | F.col("items").isNull() | (F.size("items") == 0)
            | ((F.col("feed") == "registry") & no_ids))
    return listed.withColumn("n_records", F.size("items")).withColumn("ends", F.coalesce(ends, F.lit(True)))


def pages_until_empty(pages: DataFrame) -> DataFrame:
    """Keep, per capture, the pages numbered below its first ending page (all when none ends).

    The first ending page of each capture is a small partial aggregate joined back, so a
    capture with very many pages is never gathered into one task. It is a conditional ``min``
    rather than a filter on ``ends``: a filter would have the optimizer substitute the parsed
    list into the predicate once per reference, parsing each body several times.
    """
    marked = page_endings(pages)
    first_end = (marked.groupBy("capture_id")
                 .agg(F.min(F.when(F.col("ends"), F.col("page"))).alias("first_end")))
    kept = marked.join(first_end, "capture_id", "left").filter(
        F.col("first_end").isNull() | (F.col("page") < F.col("first_end")))
    return kept.drop("first_end", "ends")


def capture_pages_until_empty(pages: DataFrame) -> DataFrame:
    """Kept pages of the paged bulletin and registry captures, with their record counts."""
    paged = pages.filter(F.col("feed").isin("bulletin", "registry"))
    return pages_until_empty(paged).select("feed", "capture_id", "page", F.col("n_records").cast("int"))


def page_manifest(pages: DataFrame, size: int = 25, feed: str = "supervision") -> DataFrame:
    """Expected offsets and page numbers of each capture from its reported record total.

    The total is ``recordsFiltered`` of the capture's lowest-numbered status 200 page whose
    body is an object holding it. ``present`` tells whether that page number was fetched
    with status 200.
    """
    p = pages.filter(F.col("feed") == feed).select("capture_id", "page", "status", "body")
    keep_repeated_fields(pages)
    doc = p.withColumn("doc", F.when(F.col("status") == 200, parse_json("body")))
    reported = F.try_variant_get("doc", "$.recordsFiltered", "variant")
    total = F.when(is_number(reported), as_long(reported))
    totals = (doc.withColumn("total", total).filter(F.col("total").isNotNull())
              .groupBy("capture_id").agg(F.min_by("total", "page").alias("total")))
    offsets = (totals.filter(F.col("total") > 0)
               .withColumn("offset", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1,
                                                           F.lit(size).cast("bigint"))))
               .withColumn("page", (F.col("offset") / size).cast("int") + 1))
    fetched = p.filter(F.col("status") == 200).select("capture_id", "page").distinct().withColumn("present", F.lit(True))
    return (offsets.join(fetched, ["capture_id", "page"], "left")
            .select("capture_id", "total", "offset", "page", F.coalesce("present", F.lit(False)).alias("present")))
