"""Models trained on warehouse data. Predictive models are evaluated on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.sources.stores import ParquetStore, TableStore

log = logging.getLogger(__name__)
# Evaluation metrics are results, not diagnostics, so log them regardless of the application's level.
log.setLevel(logging.INFO)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output and evaluation metrics; a metric is None if there was no test data."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def reported(self, model_name: str, store: TableStore | None = None) -> DataFrame:
        """Log the metrics, write them to ``<model_name>_metrics``, and return the output rows.

        Without a ``store``, the table is written to a scratch directory whose path is logged.
        """
        spark = self.rows.sparkSession
        store = store or ParquetStore.scratch(spark)
        metric_columns = [
            lit(value).cast("double").alias(name)
            for name, value in self.metrics.items()
        ]
        store.write(
            f"{model_name}_metrics",
            spark.range(1, numPartitions=1).select(*metric_columns),
        )
        log.info(
            "%s: %s, stored in %s",
            model_name,
            self.metrics,
            getattr(store, "root", "the store"),
        )
        return self.rows
