"""Structured Streaming jobs over street-survey loads.

Street rows arrive as files in a folder, in any order and batching, some
months late. Every job reads them with the file source, removes records
marked deleted and drops repeated segments with streaming deduplication on
``segment_id`` (its state lives in the checkpoint, so a repeat arriving in a
later batch, or after a restart, is still recognised). No watermark is set:
late rows are never dropped. The state holds one key per distinct segment,
so it is kept in the RocksDB state store unless the session picked another.

* ``start_clean_ingest`` appends each new segment once to a Parquet table
  (the file sink's commit log makes the output exactly-once).
* ``start_walk_scores`` keeps per-name partial sums in state and, after every
  batch, stores the finished per-key scores as a new snapshot.
* ``start_daily_counts`` counts new segments per load day, stored likewise.

Each snapshot is a new version of the table stored in ``out_path``; a replayed batch
adds the same rows as a newer version. ``read_stored_table`` returns the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.text import apply_aliases
from panelkit.operators.keys import finish_scores, partial_scores, street_prekey
from panelkit.session import ship_package
from panelkit.sources.sinks import store_table


# State store kept on local disk by RocksDB; deduplication state holds one key per segment.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider itself.

    The deduplication state grows with the number of segments, which outgrows
    executor memory with the default in-memory provider. A checkpoint keeps
    the provider it was started with, so restarts are unaffected.
    """
    current = spark.conf.get(_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def street_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Street rows as a stream from the Parquet files arriving in ``folder``."""
    ship_package(spark)
    use_disk_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _new_segments(stream: DataFrame) -> DataFrame:
    return stream.filter(~F.col("record_deleted")).dropDuplicates(["segment_id"])


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_clean_ingest(stream: DataFrame, aliases: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each live segment once, with its city key, weight, score and load time."""
    rows = _new_segments(stream).select(
        "segment_id", street_prekey().alias("city_key"),
        (F.col("length_m") * F.col("width_m")).alias("weight"), "ws", "loaded_at",
    )
    keyed = apply_aliases(rows, "city_key", aliases, "street").select(
        "segment_id", "city_key", "weight", "ws", "loaded_at")
    writer = (keyed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _trigger(writer, available_now).start()


def _snapshot_writer(out_path: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        store_table(finish(batch), out_path)
    return write


def start_walk_scores(stream: DataFrame, aliases: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-key strict walk scores current as rows stream in."""
    rows = _new_segments(stream).select(
        "pinyin", (F.col("length_m") * F.col("width_m")).alias("weight"), "ws")
    partial = partial_scores(rows, "pinyin")

    def finish(batch: DataFrame) -> DataFrame:
        keyed = batch.withColumn("city_key", street_prekey()).drop("pinyin")
        return finish_scores(apply_aliases(keyed, "city_key", aliases, "street"), "city_key")

    writer = (partial.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out_path, finish)))
    return _trigger(writer, available_now).start()


def start_daily_counts(stream: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Count new live segments per calendar day of their load time."""
    counts = (_new_segments(stream)
              .groupBy(F.to_date("loaded_at").alias("load_day"))
              .agg(F.count(F.lit(1)).cast("long").alias("n_segments")))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out_path, lambda b: b)))
    return _trigger(writer, available_now).start()
