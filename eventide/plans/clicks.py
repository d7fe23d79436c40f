"""Click jobs over ``page_visits``: hourly counts, changelogs and upserts,
de-duplication, active-user curves, inactivity timeouts, late clicks.

Users are skewed, so every per-user running computation uses the split-key
scans over even ranges of time or an id bucket on ``visit_id``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.functions.time import floor_ts, utc_day
from eventide.operators import aggregates, changelog, stateful
from eventide.operators.scan import RANGE, in_even_ranges
from eventide.operators.windows import late_rows, quiet_gap_sessions
from eventide.session import read_back, work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming import upsert
from eventide.streaming.carried import Passed, none_late, run_in_event_order, run_with_carried_table
from eventide.streaming.process import KeyContext, KeyedProcess, process_keyed
from eventide.streaming.runner import run_past_the_end, run_until_done, run_with_retries
from eventide.streaming.seen import all_first_seen, first_seen

# Rows of visit_id order per scan bucket.
VISIT_BUCKET = 100_000
# Stands for all clicks of earlier micro-batches.
BEFORE_ALL_VISITS = -(1 << 62)
DAY_S = 86_400
# Clicks come up to 4 h late.
CLICK_DELAY_S = 5 * 3600
# Time of a last click that lets the watermark pass every window.
END_OF_INPUT = "2100-01-01 00:00:00"


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_visits")


def _unique_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit_id; rows equal in visit_id are copies."""
    return _visits(spark, tables_dir).dropDuplicates(["visit_id"])


def _id_range() -> Column:
    """One of 4096 groups of visits; ids of about the same time share one."""
    return F.pmod(F.floor(F.col("visit_id") / 1_000_000), F.lit(4096))


def _visit_bucket():
    return F.floor(F.col("visit_id") / F.lit(VISIT_BUCKET))


def distinct_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first click (smallest ctime, then visit_id)."""
    return aggregates.distinct_on(_visits(spark, tables_dir), ["user"], ["ctime", "visit_id"],
                                  ["visit_id", "user", "url", "ctime"]).select("visit_id", "user", "url", "ctime")


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog sketch, about 0.4% standard error)."""
    return _visits(spark, tables_dir).groupBy(utc_day("ctime").alias("day")).agg(
        aggregates.approx_distinct("user", 16).alias("users"))


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users so far per day at each hourly tick, and a final count 2 h
    after the day's last click."""
    return stateful.cumulative_distinct(_visits(spark, tables_dir), "user", "ctime", DAY_S, 3600, 7200)


def daily_active_users_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None,
                              delay_s: int = CLICK_DELAY_S) -> DataFrame:
    """Streamed: the curve of ``daily_active_users_job``.

    A table carried between micro-batches has each user's first and last click
    of a day. Once event time has passed the day, its curve with the final row
    is drawn from them, and its users leave the table. Repeated clicks change
    nothing, however late they come.
    """
    day_end_ms = F.unix_millis("day") + DAY_S * 1000

    def step(clicks: DataFrame, kept: DataFrame, passed: Passed) -> tuple[DataFrame, DataFrame]:
        times = kept.select("user", F.explode(F.array("first", "last")).alias("ctime")).unionByName(clicks.select("user", "ctime"))
        users = times.where("user is not null").groupBy(floor_ts("ctime", DAY_S).alias("day"), "user").agg(
            F.min("ctime").alias("first"), F.max("ctime").alias("last")).checkpoint()
        over = F.lit(passed.ended) | (day_end_ms <= passed.now_ms + 1)
        ended = users.where(over).select("user", F.explode(F.array("first", "last")).alias("ctime"))
        return stateful.cumulative_distinct(ended, "user", "ctime", DAY_S, 3600, 7200), users.where(~over)

    clicks = stream_table(spark, tables_dir, "page_visits", files_per_batch).withColumn("ms", F.unix_millis("ctime"))
    return none_late(*run_in_event_order(clicks, work_dir(spark, "daily_active_users_stream"), "ms", delay_s * 1000,
                                         "day timestamp, user string, first timestamp, last timestamp", step, ["visit_id", "ms"]))


def click_sessions_job(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """Visits of each user, separated by more than ``gap_s`` of quiet, with their
    length, clicks, entry page and exit page."""
    clicks = _unique_visits(spark, tables_dir).where(F.col("user").isNotNull())
    return quiet_gap_sessions(clicks, "user", ["ctime", "visit_id"], gap_s, ["url"]).select(
        "user", F.col("first.ctime").alias("session_start"), F.col("last.ctime").alias("session_end"),
        F.col("rows").alias("clicks"), F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))


def hourly_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form: distinct clicks per user per hour window, in SQL over a view."""
    view = "clicks_batch_view"
    _unique_visits(spark, tables_dir).createOrReplaceTempView(view)
    try:
        return spark.sql(HOURLY_CLICKS_SPARK_SQL.format(view=view))
    finally:
        spark.catalog.dropTempView(view)


HOURLY_CLICKS_SPARK_SQL = """
SELECT user, window.start AS window_start, window.end AS window_end, count(*) AS clicks
FROM {view} GROUP BY user, window(ctime, '1 hour')
"""


def hourly_clicks_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, delay_s: int = CLICK_DELAY_S) -> DataFrame:
    """Continuous query: clicks per user per closed hour window, as SQL over a
    streaming view, emitted in append mode once the watermark passes a window.

    A click far in the future closes the last windows and is removed from the result.
    """
    root = work_dir(spark, "hourly_clicks_job")
    view = "clicks_stream_view"

    def start(clicks: DataFrame) -> DataStreamWriter:
        # The ids seen so far are the stream's state, so a visit counts once however late a repeat comes.
        clicks.dropDuplicates(["visit_id"]).withWatermark("ctime", f"{delay_s} seconds").createOrReplaceTempView(view)
        try:
            counts = spark.sql(HOURLY_CLICKS_SPARK_SQL.format(view=view))
        finally:
            spark.catalog.dropTempView(view)
        return counts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/out").option(
            "checkpointLocation", f"{root}/checkpoint")

    end = spark.createDataFrame([(-1, None, None)], "visit_id long, user string, url string").withColumn(
        "ctime", F.lit(END_OF_INPUT).cast("timestamp"))
    run_past_the_end(stream_table(spark, tables_dir, "page_visits", files_per_batch), root, end, start)
    out = read_back(spark, f"{root}/out", "user string, window_start timestamp, window_end timestamp, clicks long")
    return out.where(F.col("window_start") < F.lit(END_OF_INPUT).cast("timestamp"))


def clicks_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the changelog of click counts."""
    clicks = _unique_visits(spark, tables_dir)
    out = changelog.running_changelog(
        clicks, ["user"], [F.col("visit_id")], ("clicks", "count", F.lit(1)), bucket=_visit_bucket())
    return out.select("user", "seq", "is_add", "clicks")


def clicks_changelog_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streamed: running click count per user as a changelog; each click retracts
    the previous count and adds the new one (``seq`` = the user's click number).
    A table of counts is carried from one micro-batch to the next."""
    root = work_dir(spark, "clicks_changelog_job")

    def step(clicks: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
        changes = changelog.continue_count_changelog(clicks, counts, ["user"], ["visit_id"])
        latest = counts.unionByName(changes.where("is_add").select("user", "clicks"))
        return changes, latest.groupBy("user").agg(F.max("clicks").alias("clicks"))

    stream = stream_table(spark, tables_dir, "page_visits", files_per_batch)
    return run_with_carried_table(stream, root, "user string, clicks long", step, ["visit_id"], _id_range())


def changelog_upsert(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Apply the per-user click changelog to a keyed table by upserts, one
    micro-batch at a time, and return the final table (user, clicks).

    The keyed table is the state: each micro-batch's changelog continues the
    counts of the table version before it and is merged into a new version
    named by the batch id, so a replayed batch rewrites the same version.
    """
    root = work_dir(spark, "changelog_upsert")
    clicks = stream_table(spark, tables_dir, "page_visits", files_per_batch)
    table = f"{root}/table"
    schema = "user string, clicks bigint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = upsert.read_current(batch.sparkSession, table, schema, before=batch_id)
        unique = first_seen(batch, batch_id, f"{root}/seen", ["visit_id"], _id_range())
        changes = changelog.continue_count_changelog(unique, current, ["user"], ["visit_id"], "clicks")
        changes.persist()
        try:
            upsert.upsert_batch(changes, batch_id, table, ["user"], ["clicks"], ["seq"], schema)
        finally:
            changes.unpersist()

    writer = clicks.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint")
    run_until_done(writer)
    return upsert.read_current(spark, table, schema)


def click_dedup_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Read clicks as a stream, drop repeated deliveries however late they come
    and write each visit once to a table (exactly once across restarts).

    The ids written so far are looked up by ranges of ids, so the stream has
    no state that grows.
    """
    root = work_dir(spark, "click_dedup_stream")
    clicks = stream_table(spark, tables_dir, "page_visits", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        first_seen(batch, batch_id, root, ["visit_id"], _id_range())

    run_until_done(clicks.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint"))
    return all_first_seen(spark, root, clicks.schema)


def resumable_table_job(spark: SparkSession, tables_dir: str, attempts: int = 3, delay_s: float = 5.0) -> DataFrame:
    """Copy a click stream into a table with checkpoints, restarting from the
    last checkpoint after a failure (up to ``attempts`` times, ``delay_s``
    apart); the file sink's commit log makes the copy exactly once."""
    root = work_dir(spark, "resumable_table_job")
    stream = stream_table(spark, tables_dir, "page_visits")

    def start():
        return stream.writeStream.format("parquet").option("path", f"{root}/table").option(
            "checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()

    run_with_retries(start, attempts, delay_s)
    return read_back(spark, f"{root}/table", stream.schema)


def quiet_key_count_batch(spark: SparkSession, tables_dir: str, timeout_s: int = 60) -> DataFrame:
    """A user's cumulative click count whenever the user then stays quiet for
    ``timeout_s`` of event time (the last click always emits), over the whole table."""
    clicks = _unique_visits(spark, tables_dir).where(F.col("user").isNotNull())
    clicks = in_even_ranges(clicks, ["user"], ["ctime", "visit_id"])
    out = stateful.count_with_timeout(clicks, ["user"], ["ctime", "visit_id"], "ctime", timeout_s, bucket=F.col(RANGE))
    return out.where("emit").select("user", F.col("ctime").alias("last_ctime"), F.col("count").alias("clicks"))


class QuietCounts(KeyedProcess):
    """Report a user's clicks so far, and the time of the last, whenever none follows within ``timeout_ms``."""

    SCHEMA = "user string, last_ctime timestamp, clicks long"

    def __init__(self, timeout_ms: int) -> None:
        self.timeout_ms = timeout_ms

    def on_row(self, row: Any, ctx: KeyContext) -> None:
        clicks, _, due = ctx.state or (0, None, None)
        if due is not None:
            ctx.delete_timer(due)
        ctx.state = (clicks + 1, row.ctime, row.ms + self.timeout_ms)
        ctx.register_timer(row.ms + self.timeout_ms)

    def on_timer(self, time_ms: int, ctx: KeyContext) -> None:
        ctx.emit(ctx.key, ctx.state[1], ctx.state[0])


def quiet_key_count_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, timeout_s: int = 60,
                        delay_ms: int = 6 * 3_600_000) -> DataFrame:
    """Streamed: a user's cumulative click count whenever the user then stays
    quiet for ``timeout_s`` of event time, found by a function with a timer per
    user. Clicks may come up to ``delay_ms`` late; repeats are dropped."""
    clicks = stream_table(spark, tables_dir, "page_visits", files_per_batch).where("user is not null")
    timed = clicks.select("user", "visit_id", "ctime", F.unix_millis("ctime").alias("ms"))
    return none_late(*process_keyed(timed, work_dir(spark, "quiet_key_count_job"), "user", "ms", ["ctime", "visit_id"],
                                    QuietCounts(timeout_s * 1000), QuietCounts.SCHEMA, delay_ms, ["visit_id", "ms"]))


def late_rows_job(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streamed: clicks whose hour window had closed when they arrived (watermark =
    latest earlier event time, no delay). On-time clicks are counted per user and
    window and written as the main output; late ones are returned.

    Every click is tagged, in order of ``visit_id``, before anything can drop
    it. The latest event time so far is carried to the next micro-batch.
    """
    root = work_dir(spark, "late_rows_job")

    def step(batch: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
        clicks = batch.select("visit_id", "user", "ctime").unionByName(latest, allowMissingColumns=True)
        ranged = in_even_ranges(clicks, [], ["visit_id"])
        tagged = late_rows(ranged, ["visit_id"], "ctime", 3600, 0.0, 1, bucket=F.col(RANGE))
        after = ranged.agg(F.max("ctime").alias("ctime")).select(F.lit(BEFORE_ALL_VISITS).alias("visit_id"), "ctime")
        return tagged.where(F.col("visit_id") > BEFORE_ALL_VISITS).select(
            "visit_id", "user", "ctime", "window_start", "watermark", "is_late"), after.where("ctime is not null")

    stream = stream_table(spark, tables_dir, "page_visits", files_per_batch)
    tagged = run_with_carried_table(stream, root, "visit_id long, ctime timestamp", step, ["visit_id"], _id_range())
    tagged.where(~F.col("is_late")).groupBy("user", "window_start").agg(F.count(F.lit(1)).alias("clicks")).write.parquet(
        f"{root}/on_time_counts")
    return tagged.where("is_late").select("visit_id", "user", "ctime", "window_start", "watermark")


# --- reference SQL ----------------------------------------------------------

UNIQUE_VISITS = "(SELECT DISTINCT ON (visit_id) * FROM page_visits)"

DISTINCT_ON_SQL = """
SELECT visit_id, user, url, timezone('UTC', ctime) AS ctime FROM (
  SELECT *, row_number() OVER (PARTITION BY user ORDER BY ctime, visit_id) AS rn FROM page_visits) WHERE rn = 1
"""

HOURLY_CLICKS_JOB_SQL = f"""
SELECT user, make_timestamp((epoch_us(ctime) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(ctime) // 3600000000) * 3600000000 + 3600000000) AS window_end, count(*) AS clicks
FROM {UNIQUE_VISITS} GROUP BY 1, 2, 3
"""

CLICKS_CHANGELOG_JOB_SQL = f"""
WITH s AS (SELECT user, row_number() OVER (PARTITION BY user ORDER BY visit_id) AS seq FROM {UNIQUE_VISITS})
SELECT user, seq, true AS is_add, seq AS clicks FROM s
UNION ALL
SELECT user, seq, false AS is_add, seq - 1 AS clicks FROM s WHERE seq >= 2
"""

CHANGELOG_UPSERT_SQL = f"SELECT user, count(*) AS clicks FROM {UNIQUE_VISITS} GROUP BY user"

CLICK_DEDUP_STREAM_SQL = f"SELECT visit_id, user, url, timezone('UTC', ctime) AS ctime FROM {UNIQUE_VISITS}"

RESUMABLE_TABLE_JOB_SQL = "SELECT visit_id, user, url, timezone('UTC', ctime) AS ctime FROM page_visits"

QUIET_KEY_COUNT_JOB_SQL = f"""
WITH c AS (
  SELECT user, ctime, row_number() OVER w AS clicks, lead(ctime) OVER w AS nxt
  FROM {UNIQUE_VISITS} WHERE user IS NOT NULL WINDOW w AS (PARTITION BY user ORDER BY ctime, visit_id))
SELECT user, timezone('UTC', ctime) AS last_ctime, clicks FROM c
WHERE nxt IS NULL OR epoch_us(nxt) - epoch_us(ctime) > 60000000
"""

LATE_ROWS_JOB_SQL = f"""
WITH w AS (
  SELECT visit_id, user, ctime,
         max(ctime) OVER (ORDER BY visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM {UNIQUE_VISITS})
SELECT visit_id, user, timezone('UTC', ctime) AS ctime,
       make_timestamp((epoch_us(ctime) // 3600000000) * 3600000000) AS window_start, timezone('UTC', wm) AS watermark
FROM w WHERE (epoch_us(ctime) // 3600000000) * 3600000000 + 3600000000 - 1000 <= epoch_us(wm)
"""

CLICK_SESSIONS_JOB_SQL = f"""
WITH g AS (
  SELECT *, coalesce(epoch_us(ctime) - epoch_us(lag(ctime) OVER w) > 1800000000, true)::INT AS opens
  FROM {UNIQUE_VISITS} WHERE user IS NOT NULL WINDOW w AS (PARTITION BY user ORDER BY ctime, visit_id)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user ORDER BY ctime, visit_id ROWS UNBOUNDED PRECEDING) AS n FROM g)
SELECT user, timezone('UTC', min(ctime)) AS session_start, timezone('UTC', max(ctime)) AS session_end, count(*) AS clicks,
       list(url ORDER BY ctime, visit_id)[1] AS entry_url, list(url ORDER BY ctime, visit_id)[-1] AS exit_url
FROM s GROUP BY user, n
"""

DAILY_ACTIVE_USERS_JOB_SQL = """
WITH v AS (SELECT user, ctime, (epoch_us(ctime) // 86400000000) * 86400000000 AS p FROM page_visits WHERE user IS NOT NULL),
u AS (SELECT p, user, min(epoch_us(ctime)) AS f FROM v GROUP BY p, user),
per AS (SELECT p, (min(epoch_us(ctime)) // 1000000) * 1000000 AS F,
               (max(epoch_us(ctime)) // 1000000) * 1000000 + 7200000000 AS E FROM v GROUP BY p),
ticks AS (SELECT p, F, unnest(range(F + 3600000000, E, 3600000000)) AS t FROM per)
SELECT make_timestamp(t.p) AS period_start, make_timestamp(t.t) AS tick_time,
       (SELECT count(*) FROM u WHERE u.p = t.p AND u.f <= t.t) AS active_users, false AS is_final
FROM ticks t
UNION ALL
SELECT make_timestamp(per.p), make_timestamp(per.E), (SELECT count(*) FROM u WHERE u.p = per.p), true FROM per
"""
