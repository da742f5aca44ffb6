"""Clustering of similar schools into peer groups for comparison."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.grades import is_valid_grade
from seatledger.operators.selection import filter_not_null
from seatledger.plans.schools import filter_listed_schools
from seatledger.school_calendar import previous_year
from seatledger.scratch import materialize

# K-means only finds a local optimum, so keep the best of several random initializations.
NUM_RESTARTS = 4


def school_profiles(roster: DataFrame, school_dim: DataFrame, year: str) -> DataFrame:
    """Return each listed school's enrollment, mean grade and share of new students in `year`."""
    in_prior = F.col("year") == previous_year(year)
    in_current = (F.col("year") == year) & is_valid_grade(F.col("grade_level"))
    students = (
        filter_not_null(
            roster.filter(in_prior | in_current), "student_number", "school_name"
        )
        .groupBy("school_name", "student_number")
        .agg(
            F.max(F.when(in_current, F.col("grade_level"))).alias("grade"),
            (~F.bool_or(in_prior)).cast("double").alias("is_new"),
        )
    )
    profiles = (
        filter_not_null(students, "grade")
        .groupBy("school_name")
        .agg(
            F.count("*").alias("students"),
            F.avg("grade").alias("mean_grade"),
            F.avg("is_new").alias("new_share"),
        )
    )
    return filter_listed_schools(profiles, school_dim)


def peer_groups(
    roster: DataFrame, school_dim: DataFrame, year: str, num_groups: int
) -> DataFrame:
    """Assign each school profile a `peer_group` by k-means on standardized size, grade and turnover.

    Groups are numbered in ascending order of mean grade.
    """
    raw_features = array_to_vector(
        F.array(F.log("students"), "mean_grade", "new_share")
    )
    profiles = materialize(school_profiles(roster, school_dim, year))
    if profiles.drop("school_name").distinct().count() < 2:
        return profiles.withColumn("peer_group", F.lit(0).cast("bigint"))
    vectors = profiles.withColumn("point", raw_features)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    vectors = scaler.fit(vectors).transform(vectors)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_groups, seed=seed).fit(vectors)

    with ThreadPoolExecutor(NUM_RESTARTS) as pool:
        best_model = min(
            pool.map(fit, range(NUM_RESTARTS)), key=lambda m: m.summary.trainingCost
        )
    centroids = [
        (grade, size, turnover) for size, grade, turnover in best_model.clusterCenters()
    ]
    group_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    group_id = group_ids[F.col("prediction")].cast("bigint")
    return best_model.transform(vectors).select(
        *profiles.columns, group_id.alias("peer_group")
    )
