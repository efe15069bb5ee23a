"""Workload families: statement patterns clustered by their access and cost profile."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_executions", "log_avg_duration", "log_rows_written_per_exec", "equality_count",
            "range_count", "sort_count", "output_count", "table_count", "is_select", "is_insert",
            "is_update", "is_delete", "is_supported"]


def pattern_features(access: DataFrame, costs: DataFrame) -> DataFrame:
    """One feature row per (database, pattern): how it reads or writes and what it costs."""
    shape = (access.groupBy("database_id", "pattern_text")
             .agg(F.first("kind", ignorenulls=True).alias("kind"),
                  F.sum(F.size(F.coalesce("equality_cols", F.array()))).alias("equality_count"),
                  F.sum(F.size(F.coalesce("range_cols", F.array()))).alias("range_count"),
                  F.sum(F.size(F.coalesce("sort_keys", F.array()))).alias("sort_count"),
                  F.sum(F.size(F.coalesce("output_cols", F.array()))).alias("output_count"),
                  F.count_if(F.col("table_name").isNotNull()).alias("table_count"),
                  F.bool_and("supported").alias("supported")))
    c = costs.select("database_id", "pattern_text", "query_ids", "executions", "total_duration_us", "rows_written")
    j = c.join(shape, ["database_id", "pattern_text"], "left")
    per_exec = F.greatest(F.col("executions"), F.lit(1)).cast("double")
    out = (j.withColumn("log_executions", F.log1p(F.col("executions").cast("double")))
           .withColumn("log_avg_duration", F.log1p(F.col("total_duration_us") / per_exec))
           .withColumn("log_rows_written_per_exec", F.log1p(F.col("rows_written") / per_exec)))
    for kind in ("select", "insert", "update", "delete"):
        out = out.withColumn(f"is_{kind}", (F.col("kind") == kind).cast("double"))
    out = out.withColumn("is_supported", F.coalesce(F.col("supported"), F.lit(False)).cast("double"))
    return out.fillna(0.0, subset=FEATURES)


def cluster_patterns(access: DataFrame, costs: DataFrame, families: int = 4, seed: int = 7) -> DataFrame:
    """Assign every pattern of the fleet to one of ``families`` k-means clusters of standardised features.

    The model is fitted on all patterns at once with Spark ML, so databases
    share family numbers; each family is described by its dominant kind and
    its typical cost.
    """
    feats = pattern_features(access, costs)
    feats = feats.select("*", *[F.col(c).cast("double").alias(f"_{c}") for c in FEATURES])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="family", k=int(families), seed=int(seed)),
    ])
    assigned = pipeline.fit(feats).transform(feats)
    profile = (assigned.groupBy("family")
               .agg(F.mode("kind").alias("family_kind"),
                    F.percentile_approx(F.col("total_duration_us") / F.greatest(F.col("executions"), F.lit(1)),
                                        0.5).alias("family_median_avg_duration_us"),
                    F.count(F.lit(1)).alias("family_size")))
    return (assigned.join(profile, "family")
            .select("database_id", "pattern_text", "query_ids", F.col("family").cast("int"), "family_kind",
                    "family_size", "family_median_avg_duration_us", "kind", "executions", "total_duration_us",
                    "rows_written"))
