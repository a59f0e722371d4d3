"""Cluster companies into peer groups by claim size and volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    bround,
    col,
    count,
    lit,
    log,
    stddev_samp,
)

from claimtally.conventions import COMPANY_KEY
from claimtally.workspace import materialize

MIN_QUARTERS = 4

_FEATURES = ["log_size", "log_swing"]


def build_profiles(totals: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of log totals for each company with enough positive totals."""
    log_total = log("ValorDespesas")
    company_stats = totals.groupBy(*COMPANY_KEY).agg(
        bround(avg(log_total), 6).alias("log_size"),
        bround(stddev_samp(log_total), 6).alias("log_swing"),
        count(log_total).alias("n_quarters"),
    )
    return company_stats.filter(col("n_quarters") >= MIN_QUARTERS).drop("n_quarters")


def assign_peer_groups(totals: DataFrame, n_groups: int = 5) -> DataFrame:
    """Cluster the standardized profiles with k-means. Groups are numbered in ascending order of company size."""
    profiles = materialize(build_profiles(totals))
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(0))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="measures").transform(
        profiles
    )
    scaled_df = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(k=n_groups, seed=1, maxIter=40, tol=1e-2).fit(scaled_df)
    sizes = [centre[0] for centre in model.clusterCenters()]
    cluster_order = sorted(range(len(sizes)), key=sizes.__getitem__)
    peer_group = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(scaled_df).select(
        *profiles.columns, peer_group.alias("peer_group")
    )
