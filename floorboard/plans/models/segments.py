"""Clustering of AEs by work profile for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorboard.functions.events import NEW_LEAD_EVENTS, WEB_LEAD, has_event_name
from floorboard.functions.roster import is_active
from floorboard.operators.joins import lookup_join
from floorboard.plans.phones.daily import daily_calls
from floorboard.sources.scratch import materialize
from floorboard.sources.tables import Sources

FEATURE_COLUMNS = ["daily_calls", "daily_talk_sec", "web_share"]

_SEED = 1
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.01


def work_profiles(sources: Sources) -> DataFrame:
    """Return mean daily calls and talk time, and web lead share, per active AE and extension."""
    calls = daily_calls(sources.snapshots).groupBy("extension")
    talk_time = sources.talk_time.filter("total_talk_sec IS NOT NULL").groupBy(
        "extension"
    )
    phone_stats = calls.agg(F.expr("avg(outbounds) AS daily_calls")).join(
        talk_time.agg(F.expr("avg(total_talk_sec) AS daily_talk_sec")), "extension"
    )
    lead_mix = (
        sources.events.filter(has_event_name(*NEW_LEAD_EVENTS))
        .groupBy("employee_code")
        .agg(F.avg(has_event_name(WEB_LEAD).cast("int")).alias("web_share"))
    )
    active_aes = (
        sources.roster.filter(is_active())
        .select("employee_code", "extension")
        .distinct()
    )
    return lookup_join(
        lookup_join(active_aes, phone_stats, ["extension"]), lead_mix, ["employee_code"]
    )


def with_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means ``segment`` from standardized features, numbered by ascending call volume."""
    profiles = materialize(profiles, "work-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="traits").transform(
        profiles
    )
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    # The default solver fails when there are fewer distinct profiles than segments.
    model = KMeans(
        k=num_segments,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        solver="row",
    ).fit(scaled)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(scaled).select(*profiles.columns, segment)


def run_ae_work_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster active AEs by call volume, talk time and lead mix."""
    return with_segments(work_profiles(Sources(spark, data_dir)), segments)
