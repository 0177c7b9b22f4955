"""K-means clustering of play styles on cohort percentiles, complementing the three fixed role tags."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.staging import materialize
from tierlens.domain import ROW_KEY, SEED
from tierlens.operators.percentiles import cohort_percentiles

# Maps each clustering feature to the statistic whose percentile is its value.
STYLE_FEATURES = {
    "goals": "stats_core_goals",
    "saves": "stats_core_saves",
    "assists": "stats_core_assists",
    "attacking": "stats_positioning_percent_offensive_third",
    "aerial": "stats_movement_percent_high_air",
    "demolitions": "stats_demo_inflicted",
}

# A style is a role within a team, so duels are excluded.
TEAM_PLAYLISTS = ("ranked-doubles", "ranked-standard")

# K-means stops when no centroid moves farther than this. Percentiles range from 0 to 1.
_CONVERGENCE_TOLERANCE = 0.003


def _fit_centroids(points: DataFrame, num_styles: int, seed: int) -> list[list[float]]:
    """Return the sorted centroids. With at most `num_styles` distinct points, each point is a centroid."""
    (approx_distinct_count,) = points.agg(F.approx_count_distinct("features")).first()
    if approx_distinct_count <= 2 * num_styles:
        distinct_points = [point for (point,) in points.distinct().take(num_styles + 1)]
        if len(distinct_points) <= num_styles:
            return sorted(distinct_points) or [[0.0] * len(STYLE_FEATURES)]
    vectors = points.withColumn("features", array_to_vector(F.col("features")))
    model = KMeans(
        k=num_styles, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=300
    ).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def cluster_play_styles(
    players: DataFrame, population: DataFrame, num_styles: int = 4, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster the players that have values for all `STYLE_FEATURES`.

    Returns each player row's `style` and `distance` to its centroid, and each style's centroid and size.
    """
    complete_rows = players.dropna(subset=list(STYLE_FEATURES.values()))
    points = materialize(
        cohort_percentiles(complete_rows, population, STYLE_FEATURES).select(
            *ROW_KEY, F.array(*STYLE_FEATURES).alias("features")
        )
    )
    centroids = _fit_centroids(points.select("features"), num_styles, seed)

    candidates = []
    for style, centroid in enumerate(centroids):
        squared_distance = " + ".join(
            f"pow(features[{i}] - {x!r}d, 2)" for i, x in enumerate(centroid)
        )
        candidates.append(
            F.expr(f"struct(sqrt({squared_distance}) AS distance, {style} AS style)")
        )
    assignments = points.withColumn(
        "nearest", F.array_min(F.array(*candidates))
    ).select(*ROW_KEY, "nearest.style", "nearest.distance")
    centroid_columns = {
        feature: F.get(F.lit(list(values)), "style")
        for feature, values in zip(STYLE_FEATURES, zip(*centroids))
    }
    return assignments, assignments.groupBy("style").agg(
        F.count("*").alias("size")
    ).withColumns(centroid_columns)
