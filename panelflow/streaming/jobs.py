"""Structured Streaming jobs: per-minute metric rollup, request ingestion and live incident scores.

Every job writes each micro-batch with ``foreachBatch`` into logs: the rows of batch ``n`` go to
partitions named after it, which a batch that is replayed after a restart overwrites.  A table's
current content is the newest version of each key over all batches.  So nothing is lost and nothing
is counted twice, however often a job stops and starts.

Readings are kept in a log by day, not in the query's state.  A batch reads back only the days that
its readings fall on and works out the touched minutes anew, so a reading is never too late and
memory does not grow with the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.operators import scoring as sc
from panelflow.operators.timeseries import METRICS, minute_averages, minute_of, spread_rows
from panelflow.session import materialize
from panelflow.sources import payloads as pl

READING_COLUMNS = ["entity", "timestamp", "ingested_at", "source_host", *METRICS]
MINUTE_COLUMNS = ["entity", "minute", *METRICS, "n_readings"]
_VALUES = ", ".join(f"{c} DOUBLE" for c in METRICS)
LOG_SCHEMAS = {
    "readings": f"entity STRING, timestamp TIMESTAMP, ingested_at TIMESTAMP, source_host STRING, {_VALUES}, day DATE, batch_id BIGINT",
    "minutes": f"entity STRING, minute TIMESTAMP, {_VALUES}, n_readings BIGINT, day DATE, batch_id BIGINT",
    "scores": "entity STRING, newest TIMESTAMP, ts TIMESTAMP, score DOUBLE, batch_id BIGINT",
}

# Ids of past requests are the only state that a query keeps; this provider holds it on disk.
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def write_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch of a table; a replayed batch overwrites its own earlier files."""
    batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def write_days(batch: DataFrame, table: str, batch_id: int, ts: str) -> None:
    """Store one micro-batch by the day of ``ts``; a replayed batch overwrites its own earlier files."""
    days = batch.withColumns({"day": F.to_date(ts), "batch_id": F.lit(batch_id)})
    days.write.partitionBy("day", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def read_log(spark: SparkSession, table: str, name: str) -> DataFrame:
    """All batches of the log ``name`` below ``table``; empty before the first one."""
    try:
        return spark.read.schema(LOG_SCHEMAS[name]).parquet(os.path.join(table, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMAS[name])


def newest_rows(log: DataFrame, keys: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Newest version of each key over all batches of a log.

    Each task sorts its rows, so ``n_rows``, at least the log's size, sets their number; without it the log is counted.
    """
    others = [c for c in log.columns if c not in (*keys, "day", "batch_id")]
    return spread_rows(log, keys, n_rows).groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_row")).select(*keys, "_row.*")


def all_rows(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """Every row of an append-only batch log."""
    return spark.read.parquet(table).select(*columns)


# ---------------------------------------------------------------- per-minute rollup


def roll_up(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Add a batch of readings to the log and store the minutes that it touches anew; returns these minutes."""
    spark = batch.sparkSession
    write_days(batch.select(*READING_COLUMNS), os.path.join(table, "readings"), batch_id, "timestamp")
    touched = batch.select("entity", minute_of("timestamp").alias("minute")).distinct()
    days = [r[0] for r in touched.select(F.to_date("minute")).distinct().collect()]
    log = read_log(spark, table, "readings").filter(F.col("day").isin(days))
    n_rows = log.count()
    log, touched = (spread_rows(df, ["entity", "minute"], n_rows) for df in (log.withColumn("minute", minute_of("timestamp")), touched))
    seen = log.join(touched, ["entity", "minute"], "left_semi").select(*READING_COLUMNS)
    write_days(minute_averages(seen, n_rows=n_rows).select(*MINUTE_COLUMNS), os.path.join(table, "minutes"), batch_id, "minute")
    return read_log(spark, table, "minutes").filter(F.col("day").isin(days) & (F.col("batch_id") == batch_id))


def start_minute_rollup(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the mean of each metric per service and minute, over distinct readings, up to date at ``table``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        roll_up(batch, table, batch_id)
        batch.unpersist()

    return _start(readings, store, checkpoint, available_now)


def current_minutes(spark: SparkSession, table: str) -> DataFrame:
    return newest_rows(read_log(spark, table, "minutes"), ["entity", "minute"]).select(*MINUTE_COLUMNS)


# ---------------------------------------------------------------- request ingestion


def start_request_ingest(requests: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate and explode a stream of request envelopes.

    A request id is taken once, however late it comes again; the state keeps the ids.  Each batch
    writes its rows to ``<table>/rows``, its invalid envelopes with their reason
    to ``<table>/quarantine`` and the parameters to ``<table>/params``.
    """
    requests.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    deduped = requests.dropDuplicates(["request_id"])
    parsed = pl.parse_envelopes(deduped, dedupe=False)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(pl.explode_rows(batch), os.path.join(table, "rows"), batch_id)
        write_batch(pl.quarantine(batch), os.path.join(table, "quarantine"), batch_id)
        write_batch(pl.payload_params(batch), os.path.join(table, "params"), batch_id)
        batch.unpersist()

    return _start(parsed, store, checkpoint, available_now)


# ---------------------------------------------------------------- live incident scores


def start_incident_scores(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each service's current incident score up to date from a stream of readings.

    Minutes are rolled up as in ``start_minute_rollup``.  Each batch scores the services that it touched
    from their last day of minutes and reads back no other days.  A service without a score yet is
    stored without a time.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        minutes = roll_up(batch, table, batch_id)
        touched = minutes.groupBy("entity").agg(F.max("minute").alias("newest"))
        # A replayed batch must not see what it wrote before.
        earlier = read_log(spark, table, "scores").filter(F.col("batch_id") < batch_id).select("entity", "newest")
        touched = earlier.join(touched, "entity", "left_semi").unionByName(touched).groupBy("entity").agg(F.max("newest").alias("newest"))
        touched = materialize(touched)
        first = F.to_date(F.col("newest") - F.expr(f"INTERVAL {sc.LOOKBACK_MINUTES} MINUTES"))
        days = [r[0] for r in touched.select(F.explode(F.sequence(first, F.to_date("newest")))).distinct().collect()]
        log = read_log(spark, table, "minutes").filter(F.col("day").isin(days))
        series = newest_rows(log.join(touched, "entity", "left_semi"), ["entity", "minute"], log.count()).select("entity", F.col("minute").alias("timestamp"), *METRICS)
        scored = sc.score_latest_window(series, ["entity"], "timestamp", METRICS)
        write_batch(touched.join(scored, "entity", "left").select("entity", "newest", "ts", "score"), os.path.join(table, "scores"), batch_id)
        batch.unpersist()

    return _start(readings, store, checkpoint, available_now)


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """Current score of every service that has one."""
    return newest_rows(read_log(spark, table, "scores"), ["entity"]).filter("ts IS NOT NULL").select("entity", "ts", "score")
