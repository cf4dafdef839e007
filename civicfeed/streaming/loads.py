"""Streaming loads of the bulletin and calls feeds, late-record split, log appends,
endpoint health with keyed state, and roster snapshots applied as they land.

Every job appends each micro-batch's output as one part named by the batch id
(:func:`civicfeed.operators.store.append_once`), so a replayed batch writes nothing twice,
and keeps its progress in a checkpoint below the folder it is given.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicfeed.functions.dates import utc_wall_time
from civicfeed.functions.text import strip_ws
from civicfeed.operators.dedup import keep_first, keep_latest
from civicfeed.operators.merge import stored_keys
from civicfeed.operators.store import _fs, append_once, current_version, materialize, publish, read_current, read_parts
from civicfeed.plans import bulletin as B
from civicfeed.plans import calls as C
from civicfeed.plans import details as D
from civicfeed.plans import runs as R
from civicfeed.sources.pages import page_endings
from civicfeed.sources.tables import read_table, table_path
from civicfeed.streaming.common import run_available, stream_table


def releasable_pages(landed: DataFrame, wait: bool = True) -> DataFrame:
    """Pages of landed captures that may load: every earlier page of the capture has landed and
    none of them (nor the page itself) ends the listing.

    A page after a gap waits until the missing pages land, or, without ``wait``, no longer; a page after an
    ending page never loads. Per capture, the first ending page and the first missing page are small aggregates
    over page numbers (a missing page is one whose predecessor landed but it did not, or page 1),
    joined back to the pages, so no capture is gathered into one task.
    """
    marked = page_endings(landed).select("capture_id", "page", "ends", "fetched_at", "status", "body", "feed_day")
    numbers = marked.select("capture_id", "page", "ends")
    present = numbers.select("capture_id", "page").distinct()
    after = present.select("capture_id", (F.col("page") + 1).alias("page"))
    first = present.groupBy("capture_id").agg(F.min("page").alias("_lo")).filter(F.col("_lo") > 1).select(
        "capture_id", F.lit(1).alias("page"))
    gaps = after.join(present, ["capture_id", "page"], "left_anti").unionByName(first)
    first_gap = gaps.groupBy("capture_id").agg(F.min("page").alias("_gap"))
    first_end = numbers.groupBy("capture_id").agg(F.min(F.when(F.col("ends"), F.col("page"))).alias("_end"))
    limits = first_gap.join(first_end, "capture_id", "left")
    in_turn = F.col("page") < F.col("_gap") if wait else F.lit(True)
    ok = in_turn & (F.col("_end").isNull() | (F.col("page") < F.col("_end")))
    return marked.join(limits, "capture_id").filter(ok).drop("_gap", "_end", "ends")


# Folders that landed pages are spread over by capture, so that a batch reads only those of its own captures.
CAPTURE_FOLDERS = 64


def capture_folder() -> Column:
    return F.pmod(F.xxhash64("capture_id"), F.lit(CAPTURE_FOLDERS)).cast("int")


def earlier_than_written(new: DataFrame, written: DataFrame | None, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``new`` (one per key) whose key isn't in ``written`` or only with a record that was fetched later."""
    if written is None:
        return new
    best = written.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_best"))
    return new.join(best, keys, "left").filter(F.col("_best").isNull() | (F.struct(*order) < F.col("_best"))).drop("_best")


class BulletinStream:
    """Bulletin pages loaded as they land.

    Per batch: land the pages; find the pages of touched captures that became releasable and
    were not released before; type their records; keep the first per (id, key) not in the
    arrest log and either not written yet or earlier in fetch order than the record written for
    it before; parse event time and geocode only those; append them with their fetch order. The
    inserted rows are the first written record per key, so a repeat that lands late but was
    fetched earlier takes its key's place, as in the batch load, while every part stays
    append-only.

    Pages behind a missing one may turn out to lie behind the end of their capture. When all that has landed is processed,
    their records are kept apart, in a version that the next run replaces.

    Records whose capture lag is at least ``late_days`` are loaded like all others and listed as well.
    """

    def __init__(self, spark: SparkSession, base: str, work: str, geocoder=None, late_days: int = 7):
        self.spark, self.base, self.work = spark, base, work.rstrip("/")
        self.geocoder, self.late_days = geocoder, late_days
        self.target = read_table(spark, base, "arrest_log", "id", "key")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pages = batch.filter(F.col("feed") == "bulletin").withColumn("folder", capture_folder())
        append_once(pages, f"{self.work}/landed", str(batch_id), ["folder"])
        # At most one row for each folder.
        folders = [r.folder for r in pages.select("folder").distinct().collect()]
        landed = self.spark.read.parquet(f"{self.work}/landed").filter(F.col("folder").isin(folders)).drop("batch", "folder")
        touched = batch.select("capture_id").distinct()
        fresh = self._unreleased(releasable_pages(landed.join(touched, "capture_id", "left_semi"))).cache()
        late, rows = self._records(fresh)
        append_once(late, f"{self.work}/late", str(batch_id))
        append_once(rows, f"{self.work}/inserted", str(batch_id))
        append_once(fresh.select("capture_id", "page"), f"{self.work}/released", str(batch_id))
        fresh.unpersist()

    def hold_waiting(self) -> None:
        """Publish what the pages hold that still wait for a missing one; replaces what was published before."""
        landed = read_parts(self.spark, f"{self.work}/landed")
        if landed is not None:
            waiting = materialize(self._unreleased(releasable_pages(landed.drop("batch", "folder"), wait=False)))
            if waiting.isEmpty():
                late, rows = (read_parts(self.spark, f"{self.work}/{t}").drop("batch").limit(0) for t in ("late", "inserted"))
            else:
                late, rows = self._records(waiting)
            publish(late, f"{self.work}/waiting_late")
            publish(rows, f"{self.work}/waiting")

    def _unreleased(self, pages: DataFrame) -> DataFrame:
        released = read_parts(self.spark, f"{self.work}/released")
        return pages if released is None else pages.join(
            released.select("capture_id", "page"), ["capture_id", "page"], "left_anti")

    def _records(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Late records of ``pages``, and the rows that they add to the arrest log, with their fetch order."""
        items = materialize(B.bulletin_items(pages.withColumn("feed", F.lit("bulletin"))))
        lag = F.datediff(F.to_date(utc_wall_time("fetched_at")), F.col("feed_day"))
        late = items.withColumn("lag", lag.cast("int")).filter(F.col("lag") >= self.late_days).select(
            "capture_id", "page", "pos", "id", "key", "feed_day", "lag")
        ok = items.filter(F.col("key").isNotNull() & F.col("invid").isNotNull())
        first = keep_first(ok, B.KEY, B.ORDER)
        new = first.join(stored_keys(self.target, B.KEY), B.KEY, "left_anti")
        new = earlier_than_written(new, read_parts(self.spark, f"{self.work}/inserted"), B.KEY, B.ORDER)
        timed = B.enrich_event_time(new)
        placed = self.geocoder(timed, "location") if self.geocoder else timed.withColumns(
            {"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
        return late, placed.select(*B.ARREST_COLUMNS, *B.ORDER)

    def run(self, max_files: int | None = None) -> None:
        src = stream_table(self.spark, table_path(self.base, "feed_pages"), max_files)
        run_available(src.filter(F.col("feed") == "bulletin"), self.process, f"{self.work}/checkpoint")
        self.hold_waiting()

    def _with_waiting(self, parts: str, waiting: str) -> DataFrame | None:
        found = read_parts(self.spark, f"{self.work}/{parts}")
        return None if found is None else found.drop("batch").unionByName(read_current(self.spark, f"{self.work}/{waiting}"))

    def inserted(self) -> DataFrame | None:
        """The loaded rows: per (id, key) the written record first in fetch order."""
        rows = self._with_waiting("inserted", "waiting")
        return None if rows is None else keep_first(rows, B.KEY, B.ORDER).select(*B.ARREST_COLUMNS)

    def late(self) -> DataFrame | None:
        return self._with_waiting("late", "waiting_late")


class CallsStream:
    """Dispatch call polls loaded as they land; only each batch's inserted calls are geocoded.

    A call is written again only when a poll lands late that was fetched before the written one. The inserted calls are the
    first written record per id in fetch order, as in the batch load.
    """

    def __init__(self, spark: SparkSession, base: str, work: str, geocoder=None):
        self.spark, self.base, self.work = spark, base, work.rstrip("/")
        self.geocoder = geocoder
        self.target = read_table(spark, base, "dispatch_calls", "id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid, rejected, _ = C.split_rejects(C.call_items(batch))
        append_once(rejected.select("capture_id", "page", "pos", "reasons"), f"{self.work}/rejected", str(batch_id))
        new = keep_first(valid, ["id"], C.ORDER).join(stored_keys(self.target, ["id"]), "id", "left_anti")
        new = earlier_than_written(new, read_parts(self.spark, f"{self.work}/inserted"), ["id"], C.ORDER)
        placed = self.geocoder(new, "address") if self.geocoder else new.withColumns(
            {"lat": F.lit(None).cast("double"), "lon": F.lit(None).cast("double")})
        append_once(placed.select(*C.CALL_COLUMNS, *C.ORDER), f"{self.work}/inserted", str(batch_id))

    def run(self, max_files: int | None = None) -> None:
        src = stream_table(self.spark, table_path(self.base, "feed_pages"), max_files)
        run_available(src.filter(F.col("feed") == "calls"), self.process, f"{self.work}/checkpoint")

    def inserted(self) -> DataFrame | None:
        parts = read_parts(self.spark, f"{self.work}/inserted")
        return None if parts is None else keep_first(parts.drop("batch"), ["id"], C.ORDER).select(*C.CALL_COLUMNS)


# ---- calls seen once per horizon (keyed state) ----------------------------------------------------

DEDUP_OUT = "id long, capture_id string, page int, pos int, fetched_at timestamp"
DEDUP_STATE = "id array<long>, last_emitted array<long>, arrived array<long>"
# Groups of ids that share one state, as handling a state costs far more than handling an id.
ID_GROUPS = 1024


def _emit_once_per_horizon(horizon: dt.timedelta):
    gap, wait = horizon // dt.timedelta(microseconds=1), horizon // dt.timedelta(milliseconds=1)

    def fn(key, batches, state):
        known = {i: (last, arrived) for i, last, arrived in zip(*state.get)} if state.exists else {}
        if not state.hasTimedOut:
            pdf = pd.concat(list(batches), ignore_index=True).sort_values(["fetched_at", "page", "pos", "capture_id"])
            now, keep = state.getCurrentProcessingTimeMs(), []
            for i, at in zip(pdf["id"].tolist(), pdf["fetched_at"].astype("datetime64[us]").astype("int64").tolist()):
                last = known[i][0] if i in known else None
                keep.append(last is None or at - last > gap)
                known[i] = (at if keep[-1] else last, now)
            yield pdf.loc[keep, ["id", "capture_id", "page", "pos", "fetched_at"]]
        expired = state.getCurrentWatermarkMs() - wait
        held = [(i, last, arrived) for i, (last, arrived) in known.items() if arrived > expired]
        if held:
            state.update(tuple(map(list, zip(*held))))
            state.setTimeoutTimestamp(int(min(arrived for _, _, arrived in held)) + wait)
        else:
            state.remove()
    return fn


def calls_stream_dedup(stream_items: DataFrame, horizon: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Each call id once; again only when it arrives more than ``horizon`` after its last emission.

    Keyed state holds two timestamps per id, which expire when the id has not arrived for the length of the horizon, so
    state stays bounded by the ids that arrive within one. The watermark follows the time of arrival, not that of the
    poll, so polls that land late are never dropped unseen.
    """
    typed = stream_items.filter(F.col("id").isNotNull()).withColumn("_arrived", F.current_timestamp())
    grouped = typed.withColumn("id_group", F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS)))
    return grouped.withWatermark("_arrived", "1 hour").groupBy("id_group").applyInPandasWithState(
        _emit_once_per_horizon(horizon), DEDUP_OUT, DEDUP_STATE, "append", "EventTimeTimeout")


# ---- endpoint health with keyed state ------------------------------------------------------------

CHECKS_KEPT = "seq array<long>, ok array<boolean>"


def _keep_checks(key, batches, state):
    checks = dict(zip(*state.get)) if state.exists else {}
    for pdf in batches:
        # Copies of a check share its number.
        checks.update(zip(pdf["seq"].tolist(), pdf["ok"].tolist()))
    numbers = sorted(checks)
    outcomes = [checks[n] for n in numbers]
    state.update((numbers, outcomes))
    yield pd.DataFrame({"endpoint": [key[0]], "block": [key[1]], "seq": [numbers], "ok": [outcomes]})


def endpoint_checks(checks: DataFrame) -> DataFrame:
    """Blocks of each endpoint's checks in order, given out anew (update mode) whenever checks of the block arrive.

    Keyed state holds number and outcome of every check, a block of them under each key. So a check may arrive however
    late and only its own block is read again.
    """
    known = checks.select("endpoint", R.check_block().alias("block"), "seq", F.coalesce("ok", F.lit(False)).alias("ok"))
    kept = known.groupBy("endpoint", "block").applyInPandasWithState(
        _keep_checks, f"endpoint string, block long, {CHECKS_KEPT}", CHECKS_KEPT, "update", "NoTimeout")
    return kept.select("endpoint", "block", F.arrays_zip("seq", "ok").alias("checks"))


class HealthStream:
    """Endpoint checks as they land, in any order; each batch folds the blocks that it touches."""

    def __init__(self, spark: SparkSession, source: str, work: str):
        self.spark, self.source, self.work = spark, source, work.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        append_once(R.fold_blocks(batch).withColumn("batch_no", F.lit(batch_id)), f"{self.work}/folded", str(batch_id))

    def run(self, max_files: int | None = None) -> None:
        run_available(endpoint_checks(stream_table(self.spark, self.source, max_files)), self.process,
                      f"{self.work}/checkpoint", output_mode="update")

    def health(self) -> DataFrame:
        folded = read_parts(self.spark, f"{self.work}/folded").drop("batch")
        return R.join_blocks(keep_latest(folded, ["endpoint", "block"], ["batch_no"]))


# ---- roster snapshots as they land ---------------------------------------------------------------

class RosterStream:
    """Roster list pages and detail pages as they land; each complete snapshot publishes a new roster version.

    A version holds the rows that its snapshot changed: those of the inmates it lists and of those it releases. The roster
    after any snapshot is each inmate's row in the latest version up to it, over the stored roster. So what is written
    grows with the snapshots, not with the roster for each of them.

    The snapshots of a batch are compared with each other and the first one with the last version. A snapshot that lands
    out of fetch order restarts from the latest version before its fetch time and re-applies the landed snapshots after it,
    so every version is the one that fetch order gives. The latest detail page per inmate is kept as its own small table,
    from which the roster takes bond, court date and photo, so a detail page landing after its snapshot still counts.
    """

    def __init__(self, spark: SparkSession, base: str, work: str):
        self.spark, self.base, self.work = spark, base, work.rstrip("/")

    def _versions(self) -> DataFrame:
        """The version of each applied snapshot: through_at, through_cap, batch_no and path."""
        return read_parts(self.spark, f"{self.work}/versions").groupBy("through_at", "through_cap").agg(
            F.max(F.struct("batch_no", "path")).alias("v")).select("through_at", "through_cap", "v.*")

    def _held(self, first_new: tuple | None = None) -> tuple[DataFrame, tuple | None]:
        """The inmates held after the last version (before ``first_new``), and the (fetched_at, capture_id) it is through."""
        if read_parts(self.spark, f"{self.work}/versions") is not None:
            v = self._versions()
            if first_new is not None:
                v = v.filter(F.struct("through_at", "through_cap") < F.struct(F.lit(first_new[0]), F.lit(first_new[1])))
            row = v.orderBy(F.desc("through_at"), F.desc("through_cap")).limit(1).first()
            if row is not None:
                return self.spark.read.parquet(row["path"]).filter("released_date IS NULL"), (row["through_at"], row["through_cap"])
        return read_table(self.spark, self.base, "roster_state").filter("released_date IS NULL"), None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        new_lists = batch.filter(F.col("kind") == "list").drop("kind", "entity_key", "content")
        new_dets = batch.filter(F.col("kind") == "detail").drop("kind", "capture_id", "page", "feed_day")
        append_once(new_lists, f"{self.work}/landed_list", str(batch_id))
        # Latest detail page per inmate, carried from batch to batch.
        prev = current_version(spark, f"{self.work}/latest_detail")
        dets = new_dets if prev is None else spark.read.parquet(prev).unionByName(new_dets)
        publish(keep_latest(dets.filter("status = 200"), ["entity_key"], ["fetched_at"]), f"{self.work}/latest_detail")
        snaps = materialize(D.roster_snapshots(new_lists))
        first_new = snaps.select("fetched_at", "capture_id").orderBy("fetched_at", "capture_id").limit(1).first()
        held, through = self._held()
        if first_new is not None and through is not None and tuple(first_new) <= through:
            held, through = self._held(tuple(first_new))
            snaps = D.roster_snapshots(read_parts(spark, f"{self.work}/landed_list").drop("batch"))
            if through is not None:
                snaps = snaps.filter(F.struct("fetched_at", "capture_id") > F.struct(F.lit(through[0]), F.lit(through[1])))
            snaps = materialize(snaps)
        # One row for each snapshot of the batch.
        order = D.numbered_snapshots(snaps).select("snap_no", "fetched_at", "capture_id").collect()
        folder = f"{self.work}/roster/{uuid.uuid4().hex}"
        if order:
            changes = D.snapshot_changes(held, snaps)
            changes.hint("rebalance", "snap_no").write.partitionBy("snap_no").parquet(folder)
            fs, _, jvm = _fs(spark, folder)
            for no, _, _ in order:
                if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/snap_no={no}")):
                    changes.limit(0).drop("snap_no").write.parquet(f"{folder}/snap_no={no}")
        done = [(int(batch_id), f"{folder}/snap_no={no}", at, capture) for no, at, capture in order]
        append_once(spark.createDataFrame(done, "batch_no long, path string, through_at timestamp, through_cap string"),
                    f"{self.work}/versions", str(batch_id))

    def run(self, max_files: int | None = None) -> None:
        spark = self.spark
        lists = stream_table(spark, table_path(self.base, "feed_pages"), max_files).filter(F.col("feed") == "roster")
        dets = stream_table(spark, table_path(self.base, "detail_pages"), max_files).filter(F.col("feed") == "roster")
        cols = dict(kind="string", feed="string", capture_id="string", entity_key="string", fetched_at="timestamp",
                    feed_day="date", page="int", status="int", body="string", content="binary")

        def shape(df, kind):
            return df.select(*[(F.lit(kind) if c == "kind" else (F.col(c) if c in df.columns else F.lit(None)))
                               .cast(t).alias(c) for c, t in cols.items()])
        run_available(shape(lists, "list").unionByName(shape(dets, "detail")), self.process,
                      f"{self.work}/checkpoint")

    def roster(self, capture_id: str | None = None) -> DataFrame:
        """The roster after the last snapshot, or after that of ``capture_id``."""
        state = read_table(self.spark, self.base, "roster_state")
        # One row for each snapshot.
        versions = self._versions().orderBy("through_at", "through_cap").select(
            "path", "through_cap", utc_wall_time("through_at").alias("at")).collect()
        if capture_id is not None:
            versions = versions[:[v.through_cap for v in versions].index(capture_id) + 1]
        if not versions:
            return state.select(*D.ROSTER_COLUMNS)
        # Those whom the first snapshot releases were never listed.
        changes = self.spark.read.parquet(*[v.path for v in versions]).filter(
            F.col("released_date").isNull() | (F.col("capture_id") != versions[0].through_cap))
        listed = keep_latest(changes, ["book_id"], ["fetched_at", "capture_id"]).withColumnRenamed("released_date", "next_release")
        details = D.roster_details(read_current(self.spark, f"{self.work}/latest_detail"))
        return D.merged_roster(state, listed.drop("fetched_at", "capture_id"), versions[0]["at"], details)

    def versions(self) -> DataFrame:
        """Each snapshot's version with its counts (:func:`civicfeed.plans.details.roster_changes`), path and last batch."""
        landed = D.roster_snapshots(read_parts(self.spark, f"{self.work}/landed_list"))
        latest = self._versions().select(F.col("through_cap").alias("capture_id"), F.col("batch_no").alias("batch"), "path")
        counts = D.roster_changes(read_table(self.spark, self.base, "roster_state", "book_id", "released_date"), landed)
        return counts.join(latest, "capture_id").select(counts["*"], "batch", "path")


def log_lines(lines: DataFrame) -> DataFrame:
    """Captured lines trimmed, blank ones dropped: log_id, run_id, line, created_at."""
    t = strip_ws(F.col("log_text"))
    return lines.select("log_id", "run_id", t.alias("line"), "created_at").filter(F.length("line") > 0)


def append_log_lines(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append captured lines to the log table in small batches (``max_files`` source files each)."""
    def process(batch, batch_id):
        append_once(log_lines(batch), target, str(batch_id))
    run_available(stream_table(spark, source, max_files), process, checkpoint)
