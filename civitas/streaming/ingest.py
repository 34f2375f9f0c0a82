"""Structured Streaming ingest that handles each arriving record once.

A file stream is read with a checkpoint, so a restart resumes after the last committed micro-batch.
Every micro-batch is written by ``foreachBatch`` under its batch id; a batch that Spark replays
after a failure finds its committed output and writes nothing, which makes the sinks exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import shared_dir
from civitas.sinks import tables as sink

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only those matching ``glob``), all new ones in
    one micro-batch unless limited."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def committed_batches(spark: SparkSession, target: str) -> dict:
    """Batch id -> path of its committed attempt."""
    out = {}
    for batch in sink.list_dirs(spark, target, "batch_id="):
        for attempt in sink.list_dirs(spark, f"{target}/{batch}", "attempt="):
            if sink.exists(spark, f"{target}/{batch}/{attempt}/_SUCCESS"):
                out.setdefault(int(batch.split("=", 1)[1]), f"{target}/{batch}/{attempt}")
    return out


def write_batch_once(df: DataFrame, target: str, batch_id: int) -> bool:
    """Write a micro-batch result under its batch id unless that batch is already committed.
    Each attempt gets its own folder, so a crash mid-write never needs cleaning up."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, target):
        return False
    df.write.mode("errorifexists").parquet(f"{target}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, target: str) -> DataFrame | None:
    """Union of the committed attempt of every batch."""
    paths = [p for _, p in sorted(committed_batches(spark, target).items())]
    return spark.read.parquet(*paths) if paths else None


def ingest_once(stream: DataFrame, checkpoint: str, handle, trigger_available_now: bool = True):
    """Run ``handle(batch_df, batch_id)`` for every micro-batch of ``stream`` with a checkpoint,
    processing everything available and stopping (``availableNow``)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def item_lines_stream(spark: SparkSession, folder: str, glob: str | None, schema, work: str | None = None) -> DataFrame:
    """Per contract: item lines and distinct item codes, as item extracts arrive.

    Each micro-batch is reduced to (contract, item code) line counts and stored under its batch
    id; the result re-aggregates the stored partial counts, so it never holds raw lines, and a
    restart neither loses nor double-counts a batch."""
    work = work or f"{shared_dir(spark)}/item_lines_stream/{uuid.uuid4().hex}"
    state = f"{work}/partials"

    def handle(batch: DataFrame, batch_id: int):
        partial = batch.groupBy("contratacao", "id_item").agg(F.count(F.lit(1)).alias("n"))
        write_batch_once(partial, state, batch_id)

    ingest_once(file_stream(spark, folder, schema, glob), f"{work}/checkpoint", handle)
    return item_lines_result(spark, state)


def item_lines_result(spark: SparkSession, state: str) -> DataFrame:
    partials = read_batches(spark, state)
    if partials is None:
        return spark.createDataFrame([], "contratacao string, lines bigint, items bigint")
    per_item = partials.groupBy("contratacao", "id_item").agg(F.sum("n").alias("n"))
    return per_item.groupBy("contratacao").agg(F.sum("n").cast("bigint").alias("lines"),
                                               F.count("id_item").cast("bigint").alias("items"))


def price_stream_dedup(spark: SparkSession, folder: str, glob: str | None, schema, work: str | None = None,
                       key: str = "seq_preco_posto") -> DataFrame:
    """Streaming insert of price records into a keyed table: a record is inserted only when its
    key has not come before (stored rows win and are never updated).

    The keys seen are kept in Spark's streaming state, on disk next to the tasks and saved with the
    checkpoint, so a batch costs the same however large the table is. A replayed batch finds its
    committed load and inserts nothing."""
    work = work or f"{shared_dir(spark)}/price_stream/{uuid.uuid4().hex}"
    target = f"{work}/target"

    def handle(batch: DataFrame, batch_id: int):
        sink.append_table(batch, target, f"batch-{batch_id:012d}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        ingest_once(file_stream(spark, folder, schema, glob).dropDuplicates([key]), f"{work}/checkpoint", handle)
    finally:
        spark.conf.set(STATE_STORE, before)
    stored = sink.read_all(spark, target)
    return stored if stored is not None else spark.createDataFrame([], schema)


def item_lines_stream_job(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(f"{base}/itens_contratos.parquet").schema
    return item_lines_stream(spark, base, "itens_contratos.parquet", schema)


def price_stream_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(f"{base}/precos_postos.parquet").schema
    return price_stream_dedup(spark, base, "precos_postos.parquet", schema)
