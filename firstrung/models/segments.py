"""Cluster postings into segments by required skills."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
)

from firstrung.models.features import with_features
from firstrung.models.training import repartition_deterministically
from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, stage
from firstrung.operators.ranking import top_n_per_group
from firstrung.plans.skills.together import skill_sets
from firstrung.rules import TOP_SKILLS
from firstrung.sources.workspace import Workspace

SEGMENTS = 20

# Keep the dimensionality low: every task returns one dense sum vector per segment and iteration.
DIMENSIONS = 1 << 15


def segment_postings(
    master: DataFrame, workspace: Workspace, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return each posting's ``segment_no`` and its ``distance`` to that segment's centroid.

    Each posting is a unit vector with equal weight on each of its skills. K-means runs on hashed
    skills; centroids and distances are then computed on the original skills. Each segment's size
    and top skills are written to the ``segments`` table.
    """
    assignments = _assign_clusters(checkpoint(skill_sets(master)), num_segments)
    coordinates = assignments.select(
        "uuid",
        "segment_no",
        (size("skills") ** -0.5).alias("value"),
        explode("skills").alias("skill"),
    )
    segment_sizes = assignments.groupBy("segment_no").agg(
        count("*").alias("posting_count")
    )
    centroids = stage(
        coordinates.groupBy("segment_no", "skill")
        .agg(F.sum("value").alias("total"))
        # Safe to broadcast, here and below: there is only one row per segment.
        .join(broadcast(segment_sizes), "segment_no")
        .withColumn("mean", col("total") / col("posting_count"))
    )
    workspace.table("segments").write(_describe_segments(centroids))

    squared_norms = centroids.groupBy("segment_no").agg(
        F.sum(col("mean") ** 2).alias("mean_squared")
    )
    squared_distance = greatest(1 - 2 * col("dot") + col("mean_squared"), lit(0.0))
    return (
        lookup_join(coordinates, centroids, ["segment_no", "skill"], "left")
        .groupBy("uuid", "segment_no")
        .agg(F.sum(col("value") * col("mean")).alias("dot"))
        .join(broadcast(squared_norms), "segment_no")
        .select("uuid", "segment_no", sqrt(squared_distance).alias("distance"))
    )


def _assign_clusters(df: DataFrame, num_segments: int) -> DataFrame:
    row_count, has_distinct_points = df.agg(
        count("*"), F.min("skills") != F.max("skills")
    ).first()
    # MLlib's k-means fails on fewer than two distinct points.
    if not has_distinct_points:
        return df.withColumn("segment_no", lit(0))
    hashed = with_features(
        repartition_deterministically(df, ["uuid"], row_count),
        col("skills"),
        dimensions=DIMENSIONS,
    )
    points = checkpoint(
        Normalizer(inputCol="features", outputCol="point")
        .transform(hashed)
        .drop("features")
    )
    model = KMeans(
        k=num_segments,
        maxIter=12,
        seed=1,
        featuresCol="point",
        predictionCol="segment_no",
    ).fit(points)
    return checkpoint(model.transform(points).drop("point"))


def _describe_segments(centroids: DataFrame) -> DataFrame:
    top_skills = top_n_per_group(
        centroids, ["segment_no"], [desc("mean"), "skill"], TOP_SKILLS, "rank"
    )
    skills = sort_array(collect_list(struct("rank", "skill")))["skill"]
    return top_skills.groupBy("segment_no", "posting_count").agg(
        skills.alias("leading_skills")
    )
