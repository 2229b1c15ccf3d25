"""Model registry backed by an append-only event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.ordering import counter_range_id, running, total
from glyphmill.operators.registry import VERSION_KEYS, assign_version_numbers
from glyphmill.operators.runs import model_uri
from glyphmill.session import checkpoint
from glyphmill.settings import CREATED
from glyphmill.sources.stored import Batch, StoredTable
from glyphmill.sources.tables import SCHEMAS


class ModelRegistry:
    """Registers model versions and records stage transitions. Changing one version never affects another."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = StoredTable(
            spark, path, f"{SCHEMAS['registry_events']}, source string"
        )

    def events(self) -> DataFrame:
        """Return a snapshot of the event log."""
        return self.log.read()

    def register(self, new_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Register each ``(model_name, run_id)`` row as a version and return the rows with ``version_no``.

        Versions of each model are numbered by ``order_by``. A row may also include a ``model_id`` and
        the ``stages`` to transition through after creation. All events are appended in a single write.
        """
        versions_df = checkpoint(
            assign_version_numbers(self.events(), new_df, order_by)
        )
        stages = (
            F.array_prepend("stages", CREATED)
            if "stages" in new_df.columns
            else F.lit([CREATED])
        )
        self._append(
            versions_df.withColumns(
                {"stages": stages, "changed_at": F.current_timestamp()}
            )
        )
        return versions_df

    def take_over(self, versions_df: DataFrame) -> None:
        """Import version states from an external registry, using ``modified_at`` as the event time.

        States already in the log are skipped, and an older state does not supersede the current one.
        """
        states_df = versions_df.withColumnRenamed("modified_at", "changed_at")
        new_states_df = states_df.join(
            self.events(), [*VERSION_KEYS, "changed_at", "stage"], "left_anti"
        )
        self._append(checkpoint(new_states_df).withColumn("stages", F.array("stage")))

    def transition(
        self, states_df: DataFrame, stage: str, batch: Batch | None = None
    ) -> None:
        """Transition the versions in ``states_df`` (rows from ``get_current_stages``) to ``stage``."""
        min_changed_at = F.col("changed_at") + F.expr("INTERVAL 1 MICROSECOND")
        updates = {
            "stages": F.lit([stage]),
            "changed_at": F.greatest(F.current_timestamp(), min_changed_at),
        }
        self._append(checkpoint(states_df).withColumns(updates), batch)

    def _append(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Append one event per element of each row's ``stages``, with IDs above the current maximum."""
        range_key = F.struct("model_name", counter_range_id("version_no"))
        cumulative_df = running(
            changes_df, [], VERSION_KEYS, range_key, _upto=total(F.array_size("stages"))
        )
        events_df = cumulative_df.select(
            "*", F.posexplode("stages").alias("_step", "_stage")
        )
        max_event_id = self.events().agg(F.zeroifnull(F.max("event_id"))).scalar()
        event_cols = {
            "event_id": max_event_id
            + F.col("_upto")
            - F.array_size("stages")
            + F.col("_step")
            + 1,
            "stage": F.col("_stage"),
            "source": model_uri(),
        }
        self.log.append(events_df.withColumns(event_cols), batch)
