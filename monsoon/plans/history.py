"""Jobs over the stored history and hand-entered readings: compaction,
upserts, batch inserts, reloads, checks and exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.regions import SOUTHEAST_ASIA, SUBSCRIBED_TOPICS, country_name, name_map
from monsoon.functions.times import micros_to_ntz, ntz_date, ntz_micros
from monsoon.operators.contract import PROFILES, STORED_COLUMNS, conform_types, widened
from monsoon.operators.dedup import first_by
from monsoon.operators.extract import assign_region, catalog_entries
from monsoon.operators.ids import ordered_ids
from monsoon.operators.readings import with_acceptance
from monsoon.operators.series import HOUR_MICROS, nearest_in_time
from monsoon.plans import common
from monsoon.plans.common import finite
from monsoon.session import new_work_dir, use_checkpoint_root
from monsoon.sources import targets
from monsoon.sources.tables import read_table
from monsoon.streaming.etl import in_parallel

HISTORY_KEY = ("region", "city_name", "country", "time")
HISTORY_COLUMNS = ("id", "region", "city_name", "country", "time", "temperature", "humidity", "wind_speed", "loaded_at", "batch_id")
MEASURES = ("temperature", "humidity", "wind_speed")
SUMMARY_KEY = ("region", "country", "date")


def _history(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "weather_history", *HISTORY_COLUMNS)


def _max_history_id(spark, tables_dir) -> int:
    return int(read_table(spark, tables_dir, "weather_history", "id").agg(F.max("id")).first()[0] or 0)


def stored_measures(df: DataFrame, target_col: str) -> DataFrame:
    """Measures as the target table stores them: 4-byte floats for
    southeast_asia, doubles otherwise, read back as doubles."""
    sea = F.col(target_col) == F.lit(SOUTHEAST_ASIA)
    return df.select(
        *[
            (F.when(sea, F.col(c).cast("float").cast("double")).otherwise(F.col(c).cast("double")).alias(c)
             if c in MEASURES else F.col(c))
            for c in df.columns
        ]
    )


def compact_history(history: DataFrame) -> DataFrame:
    """One row per natural key: the first stored copy (smallest id)."""
    return first_by(history, HISTORY_KEY, ("id",), [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]).select(*HISTORY_COLUMNS)


def stored_history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The history table at ``table``; a new one begins with the rows of ``weather_history``."""
    if targets.snapshot_version(spark, table) is None:
        return _history(spark, tables_dir)
    return targets.read_snapshot(spark, table).select(*HISTORY_COLUMNS)


def history_compaction(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replace the history table (by default one in a fresh folder) with its
    compacted rows and return them."""
    table = table or new_work_dir(spark, "history") + "/weather_history"
    return targets.write_snapshot(compact_history(stored_history(spark, tables_dir, table)), table)


def daily_country_summary(rows: DataFrame) -> DataFrame:
    """Daily summary per region and country of stored rows without repeats."""
    t = finite("temperature")
    return rows.groupBy(*SUMMARY_KEY[:2], ntz_date(F.col("time")).alias("date")).agg(
        F.count_distinct("city_name").alias("cities"),
        F.count(F.lit(1)).alias("observations"),
        F.avg(t).alias("avg_temperature"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )


def stored_daily_country_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary per region and country of the compacted history."""
    return daily_country_summary(compact_history(_history(spark, tables_dir)))


def _etl_rows(spark, tables_dir) -> DataFrame:
    """The rows the flagship stores, with their record order, measures as stored."""
    obs = common.observations(spark, tables_dir)
    rows = obs.select(F.col("topic").alias("target"), *common.PUBLISH_ORDER, *STORED_COLUMNS)
    return stored_measures(rows, "target")


def merge_observations(history: DataFrame, loaded: DataFrame) -> DataFrame:
    """History rows and the flagship's rows merged by natural key.

    A key delivered by messages takes the latest published message's measures,
    else the first stored row's.  ``id`` is the key's smallest stored id, NULL
    for a new key; ``loaded_at`` and ``batch_id`` are NULL where a message gave
    the measures."""
    hist = first_by(history, HISTORY_KEY, ("id",), ("id", *MEASURES, "loaded_at", "batch_id"))
    msgs = first_by(
        loaded.withColumnRenamed("target", "region"), HISTORY_KEY, common.PUBLISH_ORDER, MEASURES, last=True,
    ).select(*HISTORY_KEY, *[F.col(c).alias("m_" + c) for c in MEASURES], F.lit(True).alias("_m"))
    from_msg = F.coalesce(F.col("_m"), F.lit(False))
    return hist.join(msgs, list(HISTORY_KEY), "full").select(
        *HISTORY_KEY, "id",
        *[F.when(from_msg, F.col("m_" + c)).otherwise(F.col(c)).alias(c) for c in MEASURES],
        *[F.when(~from_msg, F.col(c)).alias(c) for c in ("loaded_at", "batch_id")],
    )


def history_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the flagship's rows into the history table by natural key:
    existing keys keep their smallest id; new keys get fresh ids after the
    largest stored id, in (time, region, city, country) order.

    ``table`` is the table to update, by default one in a fresh folder.
    Merging the same rows again changes nothing but the load time."""
    table = table or new_work_dir(spark, "history") + "/weather_history"
    history = stored_history(spark, tables_dir, table)
    top, batch = history.agg(F.coalesce(F.max("id"), F.lit(0)), F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).first()
    # Kept keys and new keys both come from the merge; write it once instead
    # of parsing and merging the whole feed for each branch.
    use_checkpoint_root(spark)
    resolved = merge_observations(history, _etl_rows(spark, tables_dir)).checkpoint()
    old = resolved.filter(F.col("id").isNotNull())
    numbered = ordered_ids(resolved.filter(F.col("id").isNull()).drop("id"), ["time", "region", "city_name", "country"], start=F.lit(top))
    merged = old.unionByName(numbered).withColumns({
        "loaded_at": F.coalesce("loaded_at", F.current_timestamp()), "batch_id": F.coalesce("batch_id", F.lit(batch)),
    })
    return targets.write_snapshot(merged.select(*HISTORY_COLUMNS), table).select("id", *HISTORY_KEY, *MEASURES)


def write_daily_summary(summary: DataFrame, path: str) -> None:
    """Store daily summaries by region and date, replacing those partitions only."""
    (summary.hint("rebalance", "region", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("region", "date").parquet(path))


def restate_summary(history: DataFrame, loaded: DataFrame, path: str) -> DataFrame:
    """Bring the stored summary at ``path`` up to date with newly loaded rows.

    Only groups (region, country and date) that ``loaded`` touches are computed
    anew, over the history merged with all loaded rows, and replaced; the others
    stay as stored.  Returns the restated groups with their old and new
    figures.  Groups without an old summary are not restated.
    """
    use_checkpoint_root(history.sparkSession)
    old = history.sparkSession.read.parquet(path)
    group = lambda rows: rows.withColumn("date", ntz_date(F.col("time")))
    touched = group(loaded).select(F.col("target").alias("region"), "country", "date").distinct()
    before = old.join(touched, list(SUMMARY_KEY), "left_semi").checkpoint()
    # The groups to restate are known before any row of them is merged.
    mine = lambda rows, *key: group(rows).join(before.select(*[F.col(a).alias(b) for a, b in zip(SUMMARY_KEY, key)]), list(key), "left_semi").drop("date")
    merged = merge_observations(mine(history, *SUMMARY_KEY), mine(loaded, "target", "country", "date"))
    after = daily_country_summary(merged)
    restated = after.join(
        before.select(*SUMMARY_KEY, F.col("observations").alias("old_observations"), F.col("avg_temperature").alias("old_avg_temperature")), list(SUMMARY_KEY)
    ).checkpoint()
    # Other countries of the same days share their files and are written back unchanged.
    days = restated.select("region", "date").distinct()
    others = old.join(days, ["region", "date"], "left_semi").join(restated.select(*SUMMARY_KEY), list(SUMMARY_KEY), "left_anti")
    write_daily_summary(restated.select(old.columns).unionByName(others).checkpoint(), path)
    return restated


def restated_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restate the stored daily summaries that the feed's late observations touch."""
    path = new_work_dir(spark, "daily_summary")
    write_daily_summary(stored_daily_country_stats(spark, tables_dir), path)
    use_checkpoint_root(spark)
    restated = restate_summary(_history(spark, tables_dir), _etl_rows(spark, tables_dir).checkpoint(), path)
    return restated.select(
        *SUMMARY_KEY, "old_observations", "old_avg_temperature", "observations", "cities",
        "avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
    )


def history_candidates(history: DataFrame) -> DataFrame:
    """Stored history rows as current-weather candidates."""
    return history.select(
        F.col("region").alias("target"), "city_name", "country", "time", *MEASURES,
        F.lit("history").alias("source"), F.lit(False).alias("_is_msg"),
        F.lit(None).cast("timestamp").alias("publish_time"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), "id",
    )


def message_candidates(rows: DataFrame) -> DataFrame:
    """Stored flagship rows (``target``, publish order, stored columns) as candidates."""
    return rows.select(
        "target", "city_name", "country", "time", *[F.col(c).cast("double").alias(c) for c in MEASURES],
        F.lit("message").alias("source"), F.lit(True).alias("_is_msg"),
        "publish_time", "partition", "offset", F.lit(None).cast("bigint").alias("id"),
    )


def manual_reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-entered readings the target tables would refuse, with the first reason."""
    r = with_acceptance(read_table(spark, tables_dir, "manual_readings"))
    return r.filter(F.col("reason").isNotNull()).select("reading_id", "reason")


def _record_stored_ids(spark: SparkSession, path: str, profile) -> None:
    """Let the next load's ids follow those stored by batch 0."""
    last = targets.read_table_rows(spark, path, profile.schema).filter("batch_id = 0").agg(F.max("id")).first()[0]
    if last is not None:
        targets.record_last_id(spark, path, 0, last)


def manual_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert accepted readings into their target tables with ids following
    the stored history (in reading_id order); rejected readings are written
    with their reason.  Returns the inserted rows."""
    root = new_work_dir(spark, "manual_batch_load")
    r = with_acceptance(read_table(spark, tables_dir, "manual_readings"))
    accepted = ordered_ids(r.filter(F.col("reason").isNull()), ["reading_id"], start=F.lit(_max_history_id(spark, tables_dir)))
    def load(t: str) -> None:
        profile = PROFILES[t]
        path = f"{root}/tables/{t}"
        targets.create_table(spark, path, profile.schema)
        targets.write_batch(conform_types(accepted.filter(F.col("target") == t), profile, keep=("id",)), path, 0)
        _record_stored_ids(spark, path, profile)

    in_parallel([lambda t=t: load(t) for t in SUBSCRIBED_TOPICS]
                + [lambda: r.filter(F.col("reason").isNotNull()).select("reading_id", "reason").write.mode("overwrite").parquet(f"{root}/rejects")])
    frames = [
        widened(targets.read_table_rows(spark, f"{root}/tables/{t}", PROFILES[t].schema)).select(F.lit(t).alias("target"), "id", *STORED_COLUMNS)
        for t in SUBSCRIBED_TOPICS
    ]
    stored = frames[0].unionByName(frames[1])
    return stored.join(accepted.select("id", "reading_id"), "id").select("target", "id", "reading_id", *STORED_COLUMNS)


def manual_reading_verification(spark: SparkSession, tables_dir: str, within_hours: int = 3) -> DataFrame:
    """Accepted hand-entered readings beside the automated observation of the
    same city nearest in time, before they are loaded."""
    names = name_map(common.region_rows(spark, tables_dir))
    readings = with_acceptance(read_table(spark, tables_dir, "manual_readings")).filter("reason is null")
    # Stations are sometimes entered with a country's code instead of its name.
    readings = readings.select("reading_id", F.col("target").alias("region"), "city_name", country_name(F.col("country"), names).alias("country"), "time", "temperature")
    observed = merge_observations(_history(spark, tables_dir), _etl_rows(spark, tables_dir)).filter(~F.isnan("temperature"))
    near = nearest_in_time(readings, observed, ["region", "city_name", "country"], "time", ["temperature"], "observed_", within_hours * HOUR_MICROS)
    return near.select(
        "reading_id", F.col("region").alias("target"), "time", "temperature", "observed_time", "observed_temperature",
        F.round(F.col("temperature") - F.col("observed_temperature"), 2).alias("difference"),
    )


def reload_and_validate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Reset each target table (ids restart at 1), load its accepted readings,
    and verify that the table exists and holds the row with id 1.  In strict
    mode a missing table raises :class:`monsoon.sources.targets.TableMissing`
    and a missing first row :class:`monsoon.sources.targets.RowMissing`."""
    root = new_work_dir(spark, "reload_and_validate")
    r = with_acceptance(read_table(spark, tables_dir, "manual_readings")).filter(F.col("target").isin(*SUBSCRIBED_TOPICS))
    counts = {
        (row["target"], row["ok"]): row["n"]
        for row in r.groupBy("target", F.col("reason").isNull().alias("ok")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    def reset_and_load(t: str) -> None:
        profile = PROFILES[t]
        path = f"{root}/tables/{t}"
        targets.create_table(spark, path, profile.schema)
        accepted = ordered_ids(r.filter((F.col("target") == t) & F.col("reason").isNull()), ["reading_id"])
        targets.write_batch(conform_types(accepted, profile, keep=("id",)), path, 0, replace=True)
        _record_stored_ids(spark, path, profile)

    in_parallel([lambda t=t: reset_and_load(t) for t in SUBSCRIBED_TOPICS])
    report = []
    for t in SUBSCRIBED_TOPICS:
        profile = PROFILES[t]
        path = f"{root}/tables/{t}"
        exists = targets.table_exists(spark, path)
        first = exists and targets.read_table_rows(spark, path, profile.schema).filter(F.col("id") == 1).limit(1).count() > 0
        if strict and not exists:
            raise targets.TableMissing(f"target table {t} does not exist after the reload")
        if strict and not first:
            raise targets.RowMissing(f"target table {t} has no row with id 1")
        report.append((t, int(counts.get((t, True), 0)), int(counts.get((t, False), 0)), exists, bool(first)))
    return spark.createDataFrame(report, "target string, loaded bigint, rejected bigint, table_exists boolean, first_row_present boolean")


def check_load(spark: SparkSession, history: DataFrame | None, expected_ids=(1,), strict: bool = False) -> DataFrame:
    """One ``check, passed`` row per target: its table exists (``history`` is
    not None), and each expected id is present.  In strict mode a missing
    table raises :class:`monsoon.sources.targets.TableMissing` and a missing
    id :class:`monsoon.sources.targets.RowMissing`."""
    if history is None and strict:
        raise targets.TableMissing("the stored history does not exist")
    found = set()
    if history is not None:
        hits = history.filter(F.col("id").isin(*expected_ids) & F.col("region").isin(*SUBSCRIBED_TOPICS))
        found = {(row["region"], row["id"]) for row in hits.select("region", "id").distinct().collect()}
    report = [(t, "table_exists", history is not None) for t in SUBSCRIBED_TOPICS]
    report += [(t, f"id_{i}_present", (t, i) in found) for t in SUBSCRIBED_TOPICS for i in expected_ids]
    missing = [(t, check) for t, check, passed in report if not passed]
    if strict and missing:
        raise targets.RowMissing(f"missing rows: {missing}")
    return spark.createDataFrame(report, "target string, check string, passed boolean")


def validate_load(spark: SparkSession, tables_dir: str, expected_ids=(1,), strict: bool = False) -> DataFrame:
    """Check both regional tables of the stored history for the expected ids."""
    try:
        history = read_table(spark, tables_dir, "weather_history", "region", "id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        history = None
    return check_load(spark, history, expected_ids, strict)


def observation_lookup(spark: SparkSession, tables_dir: str, id: int = 1) -> DataFrame:
    """The stored observation with the given surrogate id (the filter reaches the scan)."""
    return _history(spark, tables_dir).filter(F.col("id") == F.lit(id))


def export_by_date(history: DataFrame, path: str) -> None:
    """Write history rows under ``path/region=<r>/date=<d>/``.  Only the
    (region, date) folders present in ``history`` are replaced, so a rerun
    for some days leaves the other days untouched."""
    h = history.withColumn("date", ntz_date(F.col("time")))
    # Rows of a folder go together, so it gets few files; a large folder is written by several tasks.
    (h.hint("rebalance", "region", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("region", "date").parquet(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back a history export written by :func:`export_by_date`."""
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*HISTORY_COLUMNS, F.col("date").cast("date").alias("date"))


def history_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored history partitioned by region and observation date,
    and read the export back."""
    out = new_work_dir(spark, "history_export")
    export_by_date(_history(spark, tables_dir), out)
    return read_export(spark, out)


def stale_cities(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Cities whose latest stored observation is more than ``threshold_hours``
    older than the newest stored observation overall."""
    rows = common.observations(spark, tables_dir).select(F.col("topic").alias("target"), "city_name", "country", "time")
    per_city = rows.groupBy("target", "city_name", "country").agg(F.max("time").alias("last_time"))
    # One number reaches the Spark driver: the newest time as epoch micros
    # (zone-independent, unlike a datetime round trip through Python).
    newest = per_city.agg(F.max(ntz_micros(F.col("last_time")))).first()[0]
    if newest is None:
        return per_city.limit(0)
    cutoff = micros_to_ntz(F.lit(int(newest) - int(threshold_hours * 3_600_000_000)))
    return per_city.filter(F.col("last_time") < cutoff)


def missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned catalogue cities with no valid observation in the feed (matched by document city id)."""
    assigned = assign_region(catalog_entries(read_table(spark, tables_dir, "city_catalog", "city_id", "name", "country")),
                             common.region_rows(spark, tables_dir))
    # Distinct ids first: the busy city collapses on every mapper instead of
    # reaching one join task with all of its records.
    seen = common.observations(spark, tables_dir, extra=True).select("city_id").filter(F.col("city_id").isNotNull()).distinct()
    return assigned.join(seen, "city_id", "left_anti")
