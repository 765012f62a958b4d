"""Running the extract job day by day: what to ask for next, what got lost on
its way to the topics, and daily rounds from the catalogue to the target tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.regions import SUBSCRIBED_TOPICS
from monsoon.functions.times import instant_to_utc_ntz, ntz_date, ntz_day_number
from monsoon.operators import extract as ex
from monsoon.operators.contract import PROFILES, STORED_COLUMNS, conform_types
from monsoon.operators.feed import decode_records
from monsoon.operators.ids import ordered_ids
from monsoon.plans.extract import assign_region, extract_messages
from monsoon.session import new_work_dir, use_checkpoint_root
from monsoon.sources import targets
from monsoon.sources.tables import read_table
from monsoon.sources.topics import publish_to_log
from monsoon.streaming import etl


def polling_plan(spark: SparkSession, tables_dir: str, limit: int = 60) -> DataFrame:
    """A minute for every city to be polled in, ``limit`` cities a minute.

    Cities that never answered come first, then those whose last successful
    answer is oldest.
    """
    log = read_table(spark, tables_dir, "fetch_responses", "city_id", "requested_at", "status_code", "body")
    # A request that was logged twice has the same time twice, so copies need not go first.
    answered = log.filter(ex.fetch_outcome(F.col("status_code"), F.col("body")) == "ok").groupBy("city_id").agg(F.max("requested_at").alias("last_ok"))
    cities = assign_region(spark, tables_dir).select("city_id", "topic").join(answered, "city_id", "left")
    placed = ordered_ids(cities, ["last_ok", "city_id"], out="position")
    return placed.withColumn("minute", F.floor((F.col("position") - 1) / limit))


RECEIPTS = (
    "request_id bigint, attempt bigint, topic string, sent_at timestamp, partition int, offset bigint, published_at timestamp, error string"
)


def lost_messages(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """``messages(request_id, topic, value)`` that no receipt shows as stored,
    with the number of attempts and the error of the last one."""
    sent = receipts.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("published_at").alias("arrived"), F.max_by("error", "attempt").alias("last_error")
    )
    return messages.join(sent, "request_id", "left").filter(F.coalesce("arrived", F.lit(0)) == 0).select(
        "request_id", "topic", "value", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_error"
    )


def republish(messages: DataFrame, receipts: DataFrame, publish: Callable[[DataFrame, str], None], own_receipts: str) -> DataFrame:
    """Publish the lost ones of ``messages`` and record a receipt for each.

    Receipts of this job are kept at ``own_receipts`` and count together with
    ``receipts``, so a second run finds nothing to do.  ``publish(rows, run)``
    gets rows with ``topic`` and ``value`` and a name that stays the same if
    the job is repeated after a failure; if it fails, no receipt is written.
    Returns what was published.
    """
    spark = messages.sparkSession
    use_checkpoint_root(spark)
    try:
        earlier = spark.read.schema(f"{RECEIPTS}, run int").parquet(own_receipts)
        run = (earlier.agg(F.max("run")).first()[0] or 0) + 1
        receipts = receipts.unionByName(earlier.drop("run"), allowMissingColumns=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        run = 1
    # Written once: what is published, recorded and returned must be the same rows.
    lost = lost_messages(messages, receipts).checkpoint()
    publish(lost, f"republish-{run}")
    now = F.current_timestamp()
    made = {"attempt": F.col("attempts") + 1, "sent_at": now, "published_at": now, "partition": F.lit(None), "offset": F.lit(None), "error": F.lit(None)}
    rows = lost.withColumns({**made, "run": F.lit(run)})
    fields = spark.createDataFrame([], RECEIPTS).schema
    rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields], "run").write.mode("append").partitionBy("run").parquet(own_receipts)
    return lost


def republish_lost_responses(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish successful responses again that never reached their topic.

    The topic log and the new receipts are kept below ``root``, by default a
    fresh folder.
    """
    root = root or new_work_dir(spark, "republish")
    receipts = read_table(spark, tables_dir, "publish_receipts", "request_id", "attempt", "published_at", "error")
    return republish(extract_messages(spark, tables_dir), receipts, lambda rows, run: publish_to_log(rows, f"{root}/log", run), f"{root}/receipts")


def city_publish_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each city's successful responses took to reach their topic.

    A request arrives with its first stored copy; the delay counts from the
    end of its fetch.  The median is exact: delays are ranked over all tasks,
    so a city with many requests needs no task of its own.
    """
    log = read_table(spark, tables_dir, "fetch_responses", "request_id", "city_id", "requested_at", "elapsed_ms", "status_code", "body")
    ok = ex.classify_responses(log).filter("outcome = 'ok'").select("request_id", "city_id", "requested_at", "elapsed_ms")
    arrivals = read_table(spark, tables_dir, "publish_receipts", "request_id", "published_at").groupBy("request_id").agg(F.min("published_at").alias("arrival"))
    delay = (F.unix_micros("arrival") - F.unix_micros("requested_at")) / 1000 - F.col("elapsed_ms")
    use_checkpoint_root(spark)
    requests = ok.join(arrivals, "request_id", "left").select("city_id", "request_id", "arrival", delay.alias("delay")).checkpoint()
    ranked = ordered_ids(requests.filter("delay is not null"), ["city_id", "delay", "request_id"], out="n")
    places = ranked.groupBy("city_id").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("c"))
    middle = F.col("n").between(F.expr("first + (c - 1) div 2"), F.expr("first + c div 2"))
    medians = ranked.join(places, "city_id").filter(middle).groupBy("city_id").agg(F.avg("delay").alias("median_delay_ms"))
    totals = requests.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("answered"), F.count("arrival").alias("published"), F.avg("delay").alias("avg_delay_ms"), F.max("delay").alias("max_delay_ms")
    )
    return totals.join(medians, "city_id", "left").select("city_id", "answered", "published", "avg_delay_ms", "median_delay_ms", "max_delay_ms")


LEDGER = "round date, target string, requests bigint, published bigint, loaded bigint, rejected bigint, last_id bigint"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Finished rounds below ``root``, one row per round and target."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{root}/ledger")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def run_daily_rounds(catalog: DataFrame, responses: DataFrame, regions: list[tuple[str, str, str]], root: str) -> DataFrame:
    """Take every outstanding round from its answers to the target tables.

    A round is a UTC date of ``responses``.  Its successful answers go to the
    topic log ``root/log``, valid observations to ``root/tables`` with ids that
    go on from round to round, and the others to ``root/quarantine`` with their
    reason.  The ledger is written last: a run that breaks off repeats its
    rounds and replaces what it wrote, and a finished round is never repeated.
    Outstanding rounds are loaded together, so that catching up takes no longer
    than one large round.  Returns the ledger.
    """
    spark = catalog.sparkSession
    use_checkpoint_root(spark)
    day = ntz_date(instant_to_utc_ntz(F.col("requested_at")))
    ledger = read_ledger(spark, root)
    log = ex.classify_responses(responses).withColumn("round", day).join(ledger.select("round").distinct(), "round", "left_anti")
    rounds = log.select("round").distinct()
    cities = ex.assign_region(ex.catalog_entries(catalog), regions).select("city_id", "topic")
    asked = log.join(cities, "city_id")
    requests = asked.groupBy("round", F.col("topic").alias("target")).agg(F.count(F.lit(1)).alias("requests"))
    messages = asked.filter("outcome = 'ok'").select(
        "round", "request_id", "topic", F.encode("body", "UTF-8").alias("value"), F.col("requested_at").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
    )
    # Published, loaded and counted: the messages are decoded once.
    decoded = decode_records(messages, regions, keep_raw=True, carry=("round", "request_id", "value")).checkpoint()
    number = ntz_day_number(F.col("round").cast("timestamp_ntz"))
    last_ids = {r["target"]: r["id"] or 0 for r in ledger.groupBy("target").agg(F.max("last_id").alias("id")).collect()}

    def load(target: str) -> None:
        mine, table, profile = decoded.filter(F.col("topic") == target), f"{root}/tables/{target}", PROFILES[target]
        if not targets.table_exists(spark, table):
            targets.create_table(spark, table, profile.schema)
        good = conform_types(mine.filter("reason is null"), profile, keep=("round", "request_id"))
        rows = ordered_ids(good, ["round", "request_id"], start=F.lit(last_ids.get(target, 0)))
        targets.write_batch(rows.select("id", *STORED_COLUMNS, number.alias("number")).drop("round"), table, F.col("number"))
        bad = mine.filter("reason is not null").select(*etl.QUARANTINE_SCHEMA.fieldNames(), number.alias("number")).hint("rebalance", "number")
        targets.write_batch(bad, f"{root}/quarantine/{target}", F.col("number"))

    publish = lambda: publish_to_log(decoded, f"{root}/log", F.col("round"))
    etl.in_parallel([publish, *[lambda t=t: load(t) for t in SUBSCRIBED_TOPICS]])

    valid = F.col("reason").isNull()
    outcomes = decoded.groupBy("round", F.col("topic").alias("target")).agg(
        F.count(F.lit(1)).alias("published"), F.count_if(valid).alias("loaded"), F.count_if(~valid).alias("rejected")
    )
    both = rounds.withColumn("target", F.explode(F.array(*map(F.lit, SUBSCRIBED_TOPICS))))
    counts = both.join(requests, ["round", "target"], "left").join(outcomes, ["round", "target"], "left").na.fill(0)
    # One row per round and target, however many requests a round has.
    so_far = Window.partitionBy("target").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.create_map(*[F.lit(x) for t in SUBSCRIBED_TOPICS for x in (t, last_ids.get(t, 0))])
    last_id = F.sum("loaded").over(so_far) + before[F.col("target")]
    done = counts.withColumn("last_id", F.when(last_id > 0, last_id)).select(*[c.split()[0] for c in LEDGER.split(", ")])
    done.write.mode("append").parquet(f"{root}/ledger")
    return read_ledger(spark, root)
