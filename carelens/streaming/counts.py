"""Structured Streaming jobs: distinct establishments per edition and code, and hour settlement per link
and day, as captures arrive.

Both read the source folder's Parquet files as a file stream and deduplicate exact repeats in the
state store. The edition counts (few groups) keep a complete-mode aggregate that replaces a small
result table each micro-batch; the hour settlement (a group per link and day, growing with the log)
runs in update mode and upserts the changed totals into month partitions. The checkpoint records
which files were read and the aggregate state, so a stopped query resumes where it left off and counts
nothing twice. Late rows are always counted: there is no watermark that would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import state_path
from carelens.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(source: str, name: str) -> str:
    """A glob for the table's files: ``<name>.parquet`` may be a single file or a folder of arriving files."""
    return table_path(source, name) + "*"


def _stream(spark: SparkSession, source: str, name: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.read.parquet(table_path(source, name)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(source, name))


def _use_rocksdb(spark: SparkSession) -> None:
    """Large dedup state lives better in RocksDB than on the JVM heap; only set when nothing was chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:
            pass


def run_to_table(agg: DataFrame, target: str, checkpoint: str, spark: SparkSession) -> DataFrame:
    """Run a complete-mode streaming aggregate over everything available, replacing ``target`` each batch."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    q = (agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(target)


def edition_counts_stream(stream: DataFrame) -> DataFrame:
    s = stream.select("edicion", F.trim("codigo_act").alias("codigo_act"), "id")
    return s.dropDuplicates(["edicion", "codigo_act", "id"]).groupBy("edicion", "codigo_act") \
        .agg(F.count(F.lit(1)).alias("establishments"))


def stream_edition_counts(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Distinct establishments per edition and activity code, maintained by a streaming query."""
    root = folder or state_path(spark, "stream_edition_counts", source)
    _use_rocksdb(spark)
    agg = edition_counts_stream(_stream(spark, source, "establishments", files_per_batch))
    out = run_to_table(agg, f"{root}/result", f"{root}/checkpoint", spark)
    return out.select("edicion", "codigo_act", F.col("establishments").cast("bigint"))


def hour_settlement_stream(stream: DataFrame) -> DataFrame:
    d = stream.dropDuplicates([c for c in stream.columns])
    return d.groupBy("vinculacion_id", "fecha").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("horas").alias("hours"),
        F.sum(F.when(F.col("confirmada_contratante"), F.col("horas")).otherwise(0)).alias("confirmed_hours"))


SETTLEMENT_SCHEMA = "vinculacion_id bigint, fecha date, entries bigint, hours bigint, confirmed_hours bigint"


def stream_hour_settlement(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running totals of logged hours per link and day, maintained by a streaming query.

    The aggregate runs in update mode: each micro-batch emits only the (link, day) totals it changed, and
    they replace the stored ones in the month partitions they fall in. A trigger therefore rewrites the
    touched months only, however long the log grows; the checkpoint makes a replayed batch a no-op.
    """
    from carelens.sources.merge import read_partitions, upsert_partitions

    root = folder or state_path(spark, "stream_hour_settlement", source)
    _use_rocksdb(spark)
    agg = hour_settlement_stream(_stream(spark, source, "hour_logs", files_per_batch)) \
        .withColumn("month", F.date_format("fecha", "yyyy-MM"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(spark, f"{root}/result", batch, ["vinculacion_id", "fecha"], "month")

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    out = read_partitions(spark, f"{root}/result", "month", SETTLEMENT_SCHEMA)
    return out.select("vinculacion_id", "fecha", F.col("entries").cast("bigint"), F.col("hours").cast("bigint"),
                      F.col("confirmed_hours").cast("bigint"))


# Reference SQL for DuckDB: the final state of the edition counts, computed in one batch.
EDITION_COUNTS_SQL = """
SELECT edicion, trim(codigo_act) AS codigo_act, count(DISTINCT id) AS establishments FROM establishments GROUP BY ALL
"""

# Reference SQL for DuckDB: the final state of the hour settlement, computed in one batch.
HOUR_SETTLEMENT_SQL = """
SELECT vinculacion_id, fecha, count(*) AS entries, sum(horas) AS hours,
       coalesce(sum(horas) FILTER (WHERE confirmada_contratante), 0) AS confirmed_hours
FROM (SELECT DISTINCT * FROM hour_logs) GROUP BY ALL
"""
