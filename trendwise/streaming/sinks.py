"""Tables written once per micro-batch, safe to replay.

``foreachBatch`` may run a batch again after a failure. Each write goes to a
new attempt id, and one commit log shared by the job's tables records which
attempt holds a batch; batches up to the last one in the log are skipped, and readers see
only the logged attempt of every batch. A failed attempt is never read, so
nothing has to be deleted. Batches without rows write nothing: running them
again also gives no rows.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwise.sources.tables import no_rows

COMMIT_SCHEMA = "batch_id bigint, attempt string, committed_at timestamp"


class BatchTables:
    """Parquet tables below ``path`` with exactly one committed write per batch id."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = schemas
        self._last: int | None = None
        self._last_attempt: str | None = None

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _data(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _commit_log(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)

    def create(self) -> None:
        """Create the empty commit log (no-op when it exists)."""
        no_rows(self.spark, COMMIT_SCHEMA).write.mode("ignore").parquet(self._commits)

    def committed(self, batch_id: int) -> bool:
        """Whether a batch is done: batches run in order, so the last committed id says it."""
        if self._last is None:
            last = self._commit_log().agg(F.max("batch_id")).first()[0]
            self._last = -1 if last is None else last
        return batch_id <= self._last

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write every table's rows as batch ``batch_id`` unless it is committed."""
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex

        def write_table(item: tuple[str, DataFrame]) -> None:
            name, rows = item
            (rows.select(F.lit(batch_id).cast("bigint").alias("_batch_id"),
                         F.lit(attempt).alias("_attempt"), "*")
             .write.mode("append").parquet(self._data(name)))

        # The tables are independent Spark jobs; submitting them together lets
        # them share the cluster instead of queueing one after another.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(write_table, tables.items()))
        (self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"),
                                    F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(self._commits))
        self._last, self._last_attempt = batch_id, attempt
        return True

    def read_last(self, name: str) -> DataFrame:
        """Rows that the last committed batch wrote to table ``name``."""
        if self._last_attempt is None:
            last = self._commit_log().orderBy(F.desc("batch_id"), "committed_at").first()
            if last is None:
                return no_rows(self.spark, self.schemas[name])
            self._last, self._last_attempt = last["batch_id"], last["attempt"]
        # The scan skips other batches' files by their statistics.
        return self.spark.read.schema(f"_batch_id bigint, _attempt string, {self.schemas[name]}").parquet(self._data(name)).where(
            (F.col("_batch_id") == self._last) & (F.col("_attempt") == self._last_attempt)).drop("_batch_id", "_attempt")

    def read(self, name: str) -> DataFrame:
        """Committed rows of table ``name`` (the first commit of a batch wins)."""
        schema = self.schemas[name]
        winners = (self._commit_log().groupBy("batch_id")
                   .agg(F.min_by("attempt", "committed_at").alias("attempt"))
                   .select(F.col("batch_id").alias("_batch_id"), F.col("attempt").alias("_attempt")))
        if winners.isEmpty():
            return no_rows(self.spark, schema)
        data = self.spark.read.schema(f"_batch_id bigint, _attempt string, {schema}").parquet(self._data(name))
        return data.join(winners, ["_batch_id", "_attempt"], "left_semi").drop("_batch_id", "_attempt")
