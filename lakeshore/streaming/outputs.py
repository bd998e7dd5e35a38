"""Several named outputs fed from one read of a stream, each with its own progress.

Each micro-batch is read once and handed to every output: from the files of an
output that stores the batch as it is, if there is one, else from a cache. An output stores what it derives from the batch in a folder named
by the batch id, replacing it if the batch runs again, and then records the
batch id in its own commit folder. A restart therefore never loses or
double-counts a batch for any output, and outputs can be added or rebuilt
independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore import storage


@dataclass(frozen=True)
class BatchOutput:
    """A named output: ``derive`` turns one micro-batch into the rows it stores.

    ``fold`` combines stored rows into fewer rows of the same shape (for
    partial aggregates, summing them per key); compaction uses it.
    ``batch_folded`` says that ``derive`` already gives one row per key for
    its batch, so a single batch needs no further folding. ``copies`` says that
    it stores the batch unchanged.
    """

    name: str
    path: str
    derive: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame] | None = None
    batch_folded: bool = False
    copies: bool = False

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/data/batch_id={batch_id}"

    def commit_path(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id}"

    def committed(self, spark: SparkSession) -> list[int]:
        return sorted(int(n) for n in storage.list_names(spark, f"{self.path}/_commits") if n.isdigit())

    def snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        """(last batch id included, folder) of the latest compaction, if any."""
        latest = storage.latest_version(spark, f"{self.path}/_compacted")
        if latest is None:
            return None
        return latest[0], latest[1]

    def compacted_upto(self, spark: SparkSession) -> int | None:
        snap = self.snapshot(spark)
        return snap[0] if snap else None

    def read_parts(self, spark: SparkSession, schema: str) -> tuple[DataFrame, bool]:
        """Everything the output has stored — the latest compaction, if any, plus
        every committed batch after it — and whether it is already folded (one
        row per key). Batches still being written are not read."""
        snap = self.snapshot(spark)
        upto = snap[0] if snap else None
        parts = []
        if snap is not None:
            df = spark.read.schema(schema).parquet(snap[1])
            parts.append(df.select(*[c for c in df.columns if c != "batch_id"]))
        batches = [b for b in self.committed(spark) if upto is None or b > upto]
        if batches:
            df = spark.read.schema(schema).parquet(f"{self.path}/data").where(F.col("batch_id").isin(batches))
            parts.append(df.select(*[c for c in df.columns if c != "batch_id"]))
        if not parts:
            return spark.createDataFrame([], schema), True
        folded = (snap is not None and not batches) or (snap is None and len(batches) == 1 and self.batch_folded)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out, folded

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.read_parts(spark, schema)[0]


def compact(spark: SparkSession, output: BatchOutput, schema: str) -> int | None:
    """Folds everything the output has stored into one snapshot, read from then on.

    The snapshot holds the rows of every batch committed so far, folded by
    ``output.fold``; later batches are read beside it. Earlier folders are
    left as they are but are no longer read, so the cost of reading an output
    follows the size of its result, not the number of batches. Returns the
    last batch id included, or None when nothing was committed.
    """
    committed = output.committed(spark)
    if not committed:
        return output.compacted_upto(spark)
    upto = committed[-1]
    if output.compacted_upto(spark) == upto:
        return upto
    rows, already = output.read_parts(spark, schema)
    if already and output.snapshot(spark) is None:
        # A single batch that is already one row per key is its own snapshot.
        folder = output.batch_path(upto)
    else:
        folder = f"{output.path}/compacted/upto={upto}"
        (output.fold(rows) if output.fold else rows).write.mode("overwrite").parquet(folder)
    storage.write_version(spark, f"{output.path}/_compacted", upto, folder)
    return upto


def _write_batch(outputs: Sequence[BatchOutput]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = [o for o in outputs if not storage.exists(spark, o.commit_path(batch_id))]
        copy = next((o for o in outputs if o.copies), None)
        rows = batch
        if copy is None and len(pending) > 1:  # a single output reads its input once anyway
            batch.persist()
        try:
            for out in sorted(pending, key=lambda o: o is not copy):
                if copy is not None and out is not copy:
                    rows = spark.read.schema(batch.schema).parquet(copy.batch_path(batch_id))
                out.derive(rows).write.mode("overwrite").parquet(out.batch_path(batch_id))
                storage.write_new_text(spark, out.commit_path(batch_id), "")
        finally:
            batch.unpersist()

    return handle


def start_fan_out(stream: DataFrame, outputs: Sequence[BatchOutput], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts one streaming query feeding every output.

    By default it drains what is waiting and stops; ``processing_time``
    polls instead (for example ``"1 second"``).
    """
    writer = stream.writeStream.foreachBatch(_write_batch(outputs)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def run_to_end(stream: DataFrame, outputs: Sequence[BatchOutput], checkpoint: str) -> None:
    """Drains the waiting input into the outputs and waits until the query stops."""
    query = start_fan_out(stream, outputs, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
