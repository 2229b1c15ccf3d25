"""Streaming jobs that serve scoring requests and track request health metrics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.times import utc_day, utc_hour
from glyphmill.network.model import Model
from glyphmill.operators.requests import predict, validate_requests
from glyphmill.session import cached
from glyphmill.sources.stored import Batch, merge_by_max
from glyphmill.sources.workspace import Workspace
from glyphmill.streaming.job import StreamJob

RESPONSE_SCHEMA = "request_id long, version_no long, prediction int, error string"


def deduplicate_requests(stream: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, no matter how far apart the duplicates arrive.

    In a streaming query, Spark shuffles all duplicates to the task that holds the ID's state. Each task
    therefore deduplicates locally first, so an endlessly retried request cannot become a hot key.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        ["request_id"]
    )


class RequestServer(StreamJob):
    """Scores incoming requests and appends the responses to a table, exactly once per batch.

    ``served`` is a ``(version, model)`` pair. It defaults to the workspace's served model, resolved each time the
    stream starts, so a promotion takes effect on the next restart. Set ``partitions`` to repartition the input
    for better parallelism when batches contain only a few files.
    """

    def __init__(
        self,
        workspace: Workspace,
        served: tuple[int, Model] | None = None,
        partitions: int | None = None,
        name: str = "requests",
    ) -> None:
        super().__init__(workspace, name)
        self._served = served
        self._partitions = partitions
        self._responses = self.table("responses", RESPONSE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        settings = self.workspace.settings.dataset
        version_no, model = self._served or self.workspace.served_model()
        requests = stream.select(
            "request_id", F.lit(version_no).cast("long").alias("version_no"), "body"
        )
        if self._partitions:
            requests = requests.repartition(self._partitions)
        return deduplicate_requests(
            predict(requests, model, settings.mean, settings.std)
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        if self._responses.has(batch):
            # The deduplication state is saved only when the batch is consumed, so a replay also needs an action.
            rows.count()
        else:
            self._responses.append(rows, batch)

    def responses(self) -> DataFrame:
        """Return all stored responses."""
        return self._responses.read()


class RequestHealthMonitor(StreamJob):
    """Counts requests, errors and distinct clients per UTC hour; late requests update their event-time hour.

    Counts per hour and client are kept in Spark's state store. They never decrease, so merging by maximum
    keeps the latest value.
    """

    def __init__(self, workspace: Workspace, name: str = "request_health") -> None:
        super().__init__(workspace, name)
        counts_ddl = "n_requests long, n_errors long"
        day = F.unix_date(utc_day("hour_start"))
        self._clients = self.table(
            "clients", f"hour_start timestamp, client_id long, {counts_ddl}", day
        )
        self._hours = self.table(
            "hours",
            f"hour_start timestamp, {counts_ddl}, error_rate double, n_clients long",
            day,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        hour = utc_hour("received_at").alias("hour_start")
        failed = F.col("error").isNotNull().alias("failed")
        requests = deduplicate_requests(
            validate_requests(stream).select("request_id", hour, "client_id", failed)
        )
        return requests.groupBy("hour_start", "client_id").agg(
            F.count("*").alias("n_requests"), F.count_if("failed").alias("n_errors")
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with cached(rows) as counts:
            min_hour_micros = (
                counts.agg(F.min(F.unix_micros("hour_start"))).first()[0] or 0
            )
            self._clients.upsert(
                counts,
                merge_by_max(["hour_start", "client_id"], ["n_requests", "n_errors"]),
            )
            hourly_stats = (
                self._clients.read()
                .filter(
                    F.col("hour_start") >= F.timestamp_micros(F.lit(min_hour_micros))
                )
                .join(counts.select("hour_start").distinct(), "hour_start", "left_semi")
                .groupBy("hour_start")
                .agg(
                    F.sum("n_requests").alias("n_requests"),
                    F.sum("n_errors").alias("n_errors"),
                    (F.sum("n_errors") / F.sum("n_requests")).alias("error_rate"),
                    F.count("client_id").alias("n_clients"),
                )
            )
            self._hours.upsert(
                hourly_stats, merge_by_max(["hour_start"], hourly_stats.columns[1:])
            )

    def hours(self) -> DataFrame:
        """Return one row of metrics for each hour that has requests."""
        return self._hours.read()
