"""Cluster customers on their RFM measures, as an alternative to the fixed score bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.session import materialise

# Log-transform order counts and spend so that their long tails do not dominate the distances.
_FEATURES = ("double(recency)", "log1p(frequency)", "log1p(greatest(monetary, 0))")


def with_clusters(buyers: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``cluster`` column from k-means on the standardised measures. Cluster 1 has the highest spend."""
    buyers = materialise(buyers, "buyers")
    feature_stats = buyers.selectExpr(
        *(f"(avg({c}) AS mean, stddev_pop({c}) AS spread)" for c in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("cluster", F.lit(1))
    standardised = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))

    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01)
    model = kmeans.fit(features_df.select("features"))
    if len(model.clusterCenters()) < num_clusters:
        # When nearly all points are identical, too few initialisation steps can miss the remaining ones.
        model = kmeans.setInitSteps(4 * num_clusters).fit(
            features_df.select("features")
        )

    negated_spend = [-centre[-1] for centre in model.clusterCenters()]
    clusters_by_spend = sorted(range(len(negated_spend)), key=negated_spend.__getitem__)
    cluster = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *buyers.columns, cluster.alias("cluster")
    )
