"""The flagship load: topic log -> validated rows -> regional target tables.

Each region is its own streaming query with its own checkpoint and trigger
(10 s for southeast_asia, 30 s for east_asia).  A query subscribes only to
its topic, so the topic filter reaches the source instead of every query
parsing both topics.  Per micro-batch the query

1. decodes and validates the records once and keeps the result cached,
2. counts valid and rejected rows in one pass,
3. appends valid rows to the target in the table's own types, with dense
   surrogate ids continuing after the ids of earlier batches, with every
   core (only a database writer limits its connections) -- skipping the
   write when no row qualifies,
4. writes rejected records with their reason and raw text to the
   quarantine next to the target.

Outputs are keyed by batch id and overwrite only their own batch, so a
micro-batch replayed after a failure replaces what it wrote; together with
per-query checkpoints this makes the targets exactly-once.  The job stops
when either query stops or fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from monsoon.functions.regions import EAST_ASIA, SOUTHEAST_ASIA
from monsoon.operators.contract import PROFILES, STORED_COLUMNS, TableProfile, conform_types, widened
from monsoon.operators.feed import decode_records, subscribed
from monsoon.operators.ids import dense_ids
from monsoon.sources import targets
from monsoon.sources.tables import spread

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])

DEFAULT_TRIGGERS = {SOUTHEAST_ASIA: "10 seconds", EAST_ASIA: "30 seconds"}


@dataclass(frozen=True)
class Route:
    """Where one topic's rows go.

    ``write(rows, batch_id)`` appends valid rows somewhere else than to the
    file table, such as to a database that numbers them itself.
    """

    topic: str
    table: str
    quarantine: str
    profile: TableProfile
    checkpoint: str = ""
    trigger: str = "10 seconds"
    order: tuple[str, ...] = ("partition", "offset")
    write: Callable[[DataFrame, int], None] | None = None


def routes_under(root: str, triggers: dict[str, str] | None = None) -> list[Route]:
    """The two regional routes with tables, quarantines and checkpoints under ``root``."""
    triggers = triggers or DEFAULT_TRIGGERS
    return [
        Route(
            topic=t,
            table=f"{root}/tables/{t}",
            quarantine=f"{root}/quarantine/{t}",
            profile=PROFILES[t],
            checkpoint=f"{root}/checkpoints/{t}",
            trigger=triggers.get(t, "10 seconds"),
        )
        for t in (SOUTHEAST_ASIA, EAST_ASIA)
    ]


def in_parallel(tasks: Sequence) -> list:
    """Run independent Spark actions (callables) concurrently from threads, so
    small jobs on different tables overlap instead of queueing."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def create_targets(spark: SparkSession, routes: Sequence[Route], seed_last_ids: dict[str, int] | None = None) -> None:
    """Declare (or reset) each route's table and quarantine."""
    tasks = []
    for r in routes:
        seed = (seed_last_ids or {}).get(r.topic, 0)
        tasks.append(lambda r=r, seed=seed: targets.create_table(spark, r.table, r.profile.schema, seed))
        tasks.append(lambda r=r: targets.create_table(spark, r.quarantine, QUARANTINE_SCHEMA))
    in_parallel(tasks)


def load_batch(decoded: DataFrame, batch_id: int, route: Route, replace: bool = False) -> dict[str, int]:
    """Write one batch of decoded records of ``route.topic`` (see module doc).
    Returns the number of stored and quarantined rows."""
    return load_batches(decoded, batch_id, [route], replace)[route.topic]


def load_batches(decoded: DataFrame, batch_id: int, routes: Sequence[Route], replace: bool = False) -> dict[str, dict[str, int]]:
    """Write one batch of decoded records to the tables of their topics, reading
    and decoding it once for all.  Returns what :func:`load_batch` does, by topic."""
    for r in routes:
        targets.require_table(decoded.sparkSession, r.table)
    # Only the quarantine stores the text, so valid rows are cached without it.
    batch = decoded.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))).persist()
    try:
        # One job fills the cache before the routes read it side by side.
        kinds = {"stored": F.col("reason").isNull(), "rejected": F.col("reason").isNotNull()}
        counts = batch.agg(*[
            F.struct(*[F.count_if((F.col("topic") == r.topic) & c).alias(k) for k, c in kinds.items()]).alias(r.topic) for r in routes
        ]).first()
        loaded = {r.topic: counts[r.topic].asDict() for r in routes}
        in_parallel([lambda r=r: _write(batch.filter(F.col("topic") == r.topic), batch_id, r, replace, **loaded[r.topic]) for r in routes])
        return loaded
    finally:
        batch.unpersist()


def _write(batch: DataFrame, batch_id: int, route: Route, replace: bool, stored: int, rejected: int) -> None:
    """Write the cached, counted rows of ``route.topic``."""
    spark = batch.sparkSession
    # The writes below are independent, and each is keyed by the batch id:
    # a replay after a failure at any point rewrites all of them the same.
    writes = []
    if route.write is not None:
        if stored:
            rows = conform_types(batch.filter(F.col("reason").isNull()), route.profile).select(*STORED_COLUMNS)
            writes.append(lambda: route.write(rows, batch_id))
    elif stored or replace:
        base = targets.last_id_before(spark, route.table, batch_id)
        good = conform_types(batch.filter(F.col("reason").isNull()), route.profile, keep=route.order)
        rows = dense_ids(good, order=list(route.order), start=F.lit(base), materialize=False).select("id", *STORED_COLUMNS)
        writes.append(lambda: targets.write_batch(rows, route.table, batch_id, replace=replace))
        writes.append(lambda: targets.record_last_id(spark, route.table, batch_id, base + stored))
    if rejected or replace:
        bad = batch.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
        writes.append(lambda: targets.write_batch(bad, route.quarantine, batch_id, replace=replace))
    in_parallel(writes)


def start_routes(
    records: DataFrame,
    regions: list[tuple[str, str, str]],
    routes: Sequence[Route],
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start one streaming query per route over a stream of topic records."""
    queries = []
    for r in routes:
        topic_records = subscribed(records, [r.topic])

        def write(batch_df: DataFrame, batch_id: int, route: Route = r) -> None:
            # Decode inside the batch, after spreading a batch that arrives in
            # fewer splits than there are cores (a source with many splits,
            # such as Kafka with minPartitions, is left as it is).
            load_batch(decode_records(spread(batch_df), regions, keep_raw=True), targets.writer_batch(route.checkpoint, batch_id), route)

        writer = (
            topic_records.writeStream.foreachBatch(write)
            .outputMode("append")
            .queryName(f"load_{r.topic}")
            .option("checkpointLocation", r.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=r.trigger)
        queries.append(writer.start())
    return queries


def await_routes(spark: SparkSession, queries: Sequence[StreamingQuery], until_all_done: bool = False) -> None:
    """Block until the job ends: when any query stops or fails, stop the others
    and re-raise the failure.  With ``until_all_done`` (bounded runs), wait
    for every query to finish its available input."""
    try:
        if until_all_done:
            for q in queries:
                q.awaitTermination()
        else:
            # Only this job's queries count; others of the session may have ended before.
            while all(q.isActive for q in queries):
                for q in queries:
                    q.awaitTermination(1)
            for q in queries:
                if q.exception() is not None:
                    raise RuntimeError(f"query {q.name} failed") from None
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def read_targets(spark: SparkSession, routes: Sequence[Route], with_ids: bool = False) -> DataFrame:
    """Rows of all route tables as ``target, ...`` with measures widened to double."""
    frames = []
    for r in routes:
        rows = targets.read_table_rows(spark, r.table, r.profile.schema)
        frames.append(widened(rows.select(F.lit(r.topic).alias("target"), *(["id"] if with_ids else []), *STORED_COLUMNS)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_quarantine(spark: SparkSession, routes: Sequence[Route]) -> DataFrame:
    """Rows of all route quarantines."""
    frames = [targets.read_table_rows(spark, r.quarantine, QUARANTINE_SCHEMA).drop("batch_id") for r in routes]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
