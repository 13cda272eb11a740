"""Learned scores for open jobs: failure risk and run-time forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.functions.jobs import elapsed_seconds
from noticeyard.schemas import ACTIVE_STATUSES

# Job attributes a risk model may learn from.
RISK_FEATURES = ["report_name", "market_run_id", "priority", "max_attempts", "opr_hr", "opr_interval",
                 "queued_hour"]


def _risk_features(jobs: DataFrame) -> DataFrame:
    cols = {f: F.coalesce(F.col(f).cast("string"), F.lit("<null>")) for f in RISK_FEATURES if f != "queued_hour"}
    cols["queued_hour"] = F.coalesce(F.hour("queued_at").cast("string"), F.lit("<null>"))
    return jobs.withColumns({f"_f_{k}": v for k, v in cols.items()})


def _training_rows(featured: DataFrame) -> DataFrame:
    """Finished jobs: failed is 1, done is 0."""
    return featured.filter(F.col("status").isin("done", "failed")).withColumn(
        "label", (F.col("status") == "failed").cast("double"))


def _fit_risk_model(train: DataFrame, reg_param: float):
    indexers = [StringIndexer(inputCol=f"_f_{f}", outputCol=f"_i_{f}", handleInvalid="keep") for f in RISK_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"_i_{f}" for f in RISK_FEATURES],
                            outputCols=[f"_o_{f}" for f in RISK_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_o_{f}" for f in RISK_FEATURES], outputCol="features")
    lr = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, maxIter=100, standardization=False)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)


def job_failure_risk(jobs: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Probability that each pending or running job ends failed.

    A logistic regression over one-hot job attributes, trained on done (0)
    and failed (1) jobs with Spark ML.  With an intercept and light
    regularisation its mean score over the training rows matches their
    failure rate.  Categories unseen in training share one extra slot.
    """
    featured = _risk_features(jobs)
    model = _fit_risk_model(_training_rows(featured), reg_param)
    open_jobs = featured.filter(F.col("status").isin(*ACTIVE_STATUSES))
    scored = model.transform(open_jobs)
    return scored.select("queue_id", vector_to_array("probability")[1].alias("risk"))


def training_calibration(jobs: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Mean predicted risk against the failure rate over the training rows."""
    train = _training_rows(_risk_features(jobs))
    model = _fit_risk_model(train, reg_param)
    return model.transform(train).agg(F.avg(vector_to_array("probability")[1]).alias("mean_risk"),
                                      F.avg("label").alias("failure_rate"))


def job_runtime_forecast(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Forecast run time of each pending job from past runs of its report and market.

    Past runs are the attempt history's run times plus the stored run times of
    done jobs.  The forecast is the approximate median of the most specific
    basis with history: report and market, else report, else all runs.
    """
    stored = jobs.filter((F.col("status") == "done") & F.col("started_at").isNotNull()
                         & F.col("completed_at").isNotNull()).select(
        "report_name", "market_run_id", elapsed_seconds(F.col("started_at"), F.col("completed_at")).alias("secs"))
    logged = (history.filter(F.col("runtime_secs").isNotNull())
              .join(jobs.select("queue_id", "report_name", "market_run_id"), "queue_id", "inner")
              .select("report_name", "market_run_id", F.col("runtime_secs").alias("secs")))
    runs = stored.unionByName(logged)

    def stats(*keys: str) -> DataFrame:
        tag = "_".join(keys) if keys else "all"
        return runs.groupBy(*keys).agg(
            F.percentile_approx("secs", 0.5, 10000).alias(f"_m_{tag}"),
            F.count(F.lit(1)).alias(f"_n_{tag}"))

    pending = jobs.filter(F.col("status") == "pending").select("queue_id", "report_name", "market_run_id")
    both = stats("report_name", "market_run_id")
    rep = stats("report_name")
    overall = runs.agg(F.percentile_approx("secs", 0.5, 10000).alias("_m_all"),
                       F.count(F.lit(1)).alias("_n_all")).first()
    joined = pending.join(both, ["report_name", "market_run_id"], "left").join(rep, "report_name", "left")
    m_all = F.lit(overall["_m_all"]).cast("double")
    basis = (F.when(F.col("_m_report_name_market_run_id").isNotNull(), F.lit("report_market"))
             .when(F.col("_m_report_name").isNotNull(), F.lit("report"))
             .when(m_all.isNotNull(), F.lit("all")))
    return joined.select(
        "queue_id", "report_name", "market_run_id",
        F.coalesce(F.col("_m_report_name_market_run_id"), F.col("_m_report_name"), m_all)
        .cast("double").alias("forecast_secs"),
        basis.alias("basis"),
        F.coalesce(F.col("_n_report_name_market_run_id"), F.col("_n_report_name"),
                   F.lit(overall["_n_all"])).cast("long").alias("history_runs"))
