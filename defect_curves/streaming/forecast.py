"""End-to-end streaming forecast over both the defect and project update streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from defect_curves.functions.status import FINISHED_STATUSES
from defect_curves.operators.charts import HORIZON, POINTS, chart_rows
from defect_curves.operators.fitting import CAPPED_BOUNDS, Bounds
from defect_curves.operators.joins import KeySet
from defect_curves.operators.star import Star, count_by_key_and_month
from defect_curves.plans.reports import Scenario, publish
from defect_curves.sources.workspace import materialize, table_scope
from defect_curves.streaming.closures import IncrementalPooledFitJob


class ForecastReportStream(IncrementalPooledFitJob):
    """Republish the pooled forecast as `report` in `state_dir` after each micro-batch.

    The `star.defects` and `updates` streams are unioned into one query, so a batch can contain rows
    from either and one checkpoint covers both. Defects are counted by project key even if the key
    is not in the dimension yet, and are included in the history whenever their project is. An empty
    history or a failed fit is logged, and the previous report is retained.
    """

    def __init__(
        self,
        star: Star,
        updates: DataFrame,
        state_dir: str,
        statuses: Sequence[str] = FINISHED_STATUSES,
        bounds: Bounds = CAPPED_BOUNDS,
        horizon: int = HORIZON,
        points: int = POINTS,
    ) -> None:
        facts = star.defects.select(
            "project_key", "date_key", lit(True).alias("is_fact")
        )
        combined_stream = updates.unionByName(facts, allowMissingColumns=True)
        super().__init__(star, combined_stream, state_dir, statuses, bounds)
        self.scenario = Scenario("report", statuses, bounds, horizon, points)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with table_scope(self.spark):
            # Materialize because every use of `batch_df` rereads both streams' files for the batch.
            new_counts = materialize(
                count_by_key_and_month(batch_df.filter("is_fact"), self.star.calendar)
            )
            updates = materialize(
                batch_df.filter("is_fact IS NULL").drop("date_key", "is_fact")
            )
            changed_keys = KeySet(
                updates.unionByName(new_counts, allowMissingColumns=True), "project_key"
            )
            self._add_counts(version, new_counts, changed_keys)
            self._update_projects(version, updates, changed_keys)

        model = (
            self.fit.read().fillna(0, "observed").withColumn("loaded", col("observed"))
        )
        publish(model, self.scenario, self.state_dir)

    def result(self) -> DataFrame:
        chart = chart_rows(
            self.fit.read(), [], self.scenario.horizon, self.scenario.points
        )
        return chart.drop("label")

    def _add_counts(
        self, version: int, new_counts: DataFrame, changed_keys: KeySet
    ) -> None:
        """Upsert updated totals for only the project keys and months in `new_counts`."""
        stored = self.counts.read(version, changed_keys if changed_keys.small else None)
        previous_counts = stored.withColumnRenamed("defects", "earlier")
        totals = new_counts.join(
            previous_counts, list(self.counts.key), "left"
        ).withColumn("defects", expr("defects + coalesce(earlier, 0)"))
        self.counts.upsert(version, totals)
