"""K-means customer segmentation by net sales, margin, discount rate and return rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.execution import pin
from tallyhouse.operators.relational import summarize
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.model import SemanticModel

_RATE_COLUMNS = ("gross_margin_pct", "discount_rate_pct", "return_rate_pct")
_FEATURES = ("ln(net_sales)", *_RATE_COLUMNS)
# Like the seed, the partition count is a model parameter: changing it may change the segment IDs.
PARTITIONS = 32


def customer_margin_segments(
    model: SemanticModel,
    num_segments: int = 5,
    seed: int = 7,
    num_partitions: int = PARTITIONS,
) -> DataFrame:
    """Assign a k-means ``segment`` to customers with positive net sales and all three rates non-null."""
    customers = evaluate(model, ["net_sales", *_RATE_COLUMNS], ["customer_id"])
    return assign_segments(
        customers.where("net_sales > 0").dropna(subset=_RATE_COLUMNS),
        num_segments,
        seed,
        num_partitions,
    )


def assign_segments(
    customers: DataFrame, num_segments: int, seed: int, num_partitions: int = PARTITIONS
) -> DataFrame:
    """Cluster on standardized features and number the segments by ascending centroid net sales.

    K-means samples its initial centroids per partition. For reproducibility, customers are repartitioned
    into ``num_partitions`` and sorted by ID, regardless of the input's size or partitioning.
    """
    customers = pin(customers)
    means, stddevs = summarize(
        customers,
        means=f"array({', '.join(f'avg({expr})' for expr in _FEATURES)})",
        spreads=f"array({', '.join(f'IF(min({expr}) < max({expr}), stddev_pop({expr}), NULL)' for expr in _FEATURES)})",
    ).first()
    if not any(stddevs):
        return customers.selectExpr("*", "0 AS segment")

    # Round to 12 significant digits to mask floating-point differences caused by summation order.
    standardized = (
        (
            f"({expr} - double('{mean:.12g}')) / double('{stddev:.12g}')"
            if stddev
            else "0D"
        )
        for expr, mean, stddev in zip(_FEATURES, means, stddevs, strict=True)
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(standardized)})"))
    )
    training_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(
        training_df
    )

    centroids = [tuple(centroid) for centroid in kmeans_model.clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    return kmeans_model.transform(features_df).selectExpr(
        *customers.columns, f"array({segment_ids})[prediction] AS segment"
    )
