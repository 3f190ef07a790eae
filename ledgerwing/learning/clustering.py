"""A fitted k-means model that bundles the feature encoding and centroids for scoring."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.functions.names import alias_columns
from ledgerwing.learning.distances import CLUSTER_ID, Centres
from ledgerwing.learning.features import fit_encoding
from ledgerwing.learning.points import WEIGHT, with_nearest
from ledgerwing.learning.training import StoppingCriteria, fit_centroids
from ledgerwing.sources import storage


@dataclass(frozen=True)
class Clustering:
    """A feature encoding and centroids in feature order, indexed by ``cluster_id``."""

    encoding: PipelineModel
    centres: Centres

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_col: str,
        k: int,
        seed: int,
        stopping: StoppingCriteria = StoppingCriteria(),
    ) -> "Clustering":
        """Fit the encoding and k centroids on weighted points. Empty input yields no centroids."""
        encoding = fit_encoding(points_df, numeric_cols, categorical_col, WEIGHT)
        return cls(
            encoding,
            fit_centroids(encoding.transform(points_df), [k], seed, stopping)[k],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        """Load a model written by :meth:`save`."""
        centroids = json.loads(storage.read_text(spark, f"{path}/centres.json"))
        return cls(PipelineModel.load(f"{path}/encoding"), centroids)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.encoding.save(f"{path}/encoding")
        storage.publish_text(spark, f"{path}/centres.json", json.dumps(self.centres))

    def assign(self, df: DataFrame) -> DataFrame:
        """Encode a batch or stream, and add ``cluster_id``, ``squared_distance`` and ``centre``."""
        assigned_df = with_nearest(self.encoding.transform(df), self.centres)
        return assigned_df.withColumn("centre", self._centre())

    def totals(self, assigned_df: DataFrame, **measures: Column) -> DataFrame:
        """Return one row per cluster with its centroid and each measure's sum (0 if empty)."""
        cluster_ids_df = assigned_df.sparkSession.range(
            len(self.centres), numPartitions=1
        ).select(F.col("id").cast("int").alias(CLUSTER_ID))
        return (
            assigned_df.select(CLUSTER_ID, *alias_columns(measures))
            .filter(F.col(CLUSTER_ID).isNotNull())
            .unionByName(cluster_ids_df, allowMissingColumns=True)
            .groupBy(CLUSTER_ID)
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
            .select(CLUSTER_ID, self._centre().alias("centre"), *measures)
        )

    def _centre(self) -> Column:
        arrays = (
            f"array({', '.join(f'{value!r}D' for value in centroid)})"
            for centroid in self.centres
        )
        centroid_lookup = F.expr(f"array({', '.join(arrays)})").cast(
            "array<array<double>>"
        )
        return F.get(centroid_lookup, F.col(CLUSTER_ID))
