"""Predictive models on Spark ML: retention of providers, conversion of requests.

Features are assembled with DataFrame joins and aggregates; training and
scoring run as Spark ML pipelines, so nothing is collected to the driver.
Holdout membership is a deterministic hash of the unit id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caclens.functions import days_between, md5_uniform
from caclens.operators.cohorts import early_visits
from caclens.session import checkpoint_root

HOLDOUT_SHARE = 0.2


def holdout_flag(key: str) -> F.Column:
    return md5_uniform(key, "holdout") < F.lit(HOLDOUT_SHARE)


def _category(col: str) -> F.Column:
    """A categorical feature with NULL as its own level (levels are never empty text)."""
    return F.coalesce(F.concat(F.lit("v:"), F.col(col).cast("string")), F.lit("<null>"))


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_i" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.001, maxIter=100)
    return Pipeline(stages=[idx, ohe, vec, lr])


def _fit_score(units: DataFrame, categorical, numeric, label: str, model_path: str | None):
    # Training, evaluation and scoring each read the features; they are computed once.
    checkpoint_root(units.sparkSession)
    units = units.checkpoint()
    train = units.where(~F.col("in_holdout") & F.col(label).isNotNull())
    model = _pipeline(categorical, numeric, label).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(units).withColumn("p", vector_to_array("probability")[1])
    return model, scored


def holdout_auc(scored: DataFrame, label: str) -> float:
    """Area under the ROC curve on labelled holdout units."""
    test = scored.where(F.col("in_holdout") & F.col(label).isNotNull())
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label,
                                       metricName="areaUnderROC")
    return ev.evaluate(test)


def retention_features(current_signups: DataFrame, sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per provider: channel, state, insurance, early visits and their requests."""
    units = current_signups.select("therapist_id", "referral_source", "state", "insurance_accepted",
                                   "signup_date", "active_6m")
    visits = early_visits(units, sessions)
    # Requests of sessions dated 0-60 days after signup: per session first, then per provider.
    req_per_session = (contacts.where(F.col("session_id").isNotNull()).groupBy("session_id")
                       .agg(F.count(F.lit(1)).alias("nr")))
    s = (sessions.select("session_id", "therapist_id", "session_date").join(req_per_session, "session_id", "inner")
         .groupBy("therapist_id", "session_date").agg(F.sum("nr").alias("nr")))
    u = units.select("therapist_id", F.col("signup_date").alias("sd"))
    early_req = (s.join(u, "therapist_id", "inner")
                 .where((F.col("session_date") >= F.col("sd")) & (F.col("session_date") <= F.date_add("sd", 60)))
                 .groupBy("therapist_id").agg(F.sum("nr").alias("early_requests")))
    return (units.join(visits, "therapist_id", "left").join(early_req, "therapist_id", "left")
            .select("therapist_id", _category("referral_source").alias("channel_c"),
                    _category("state").alias("state_c"), _category("insurance_accepted").alias("ins_c"),
                    F.log1p(F.coalesce("visits", F.lit(0)).cast("double")).alias("log_visits"),
                    F.log1p(F.coalesce("early_requests", F.lit(0)).cast("double")).alias("log_requests"),
                    F.col("active_6m").cast("double").alias("label"),
                    holdout_flag("therapist_id").alias("in_holdout")))


def retention_classifier(current_signups: DataFrame, sessions: DataFrame, contacts: DataFrame,
                         model_path: str | None = None) -> tuple[DataFrame, PipelineModel, float]:
    """Score every provider's six-month retention; return scores, model and holdout AUC."""
    units = retention_features(current_signups, sessions, contacts)
    model, scored = _fit_score(units, ["channel_c", "state_c", "ins_c"], ["log_visits", "log_requests"],
                               "label", model_path)
    auc = holdout_auc(scored, "label")
    out = scored.select("therapist_id", "in_holdout", F.col("p").alias("p_active"))
    return out, model, auc


def conversion_features(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per request with a session: channel, page views, lag and weekday."""
    # Most sessions have no request; leaving them out first spares grouping them.
    one_session = (sessions.join(contacts.where(F.col("request_id").isNotNull()), "session_id", "left_semi")
                   .groupBy("session_id")
                   .agg(F.min(F.struct("channel", "page_views", "session_date")).alias("s")))
    # Of a request's deliveries only those with a known session count, so the join comes first.
    j = (contacts.where(F.col("request_id").isNotNull()).join(one_session, "session_id", "inner")
         .groupBy("request_id")
         .agg(F.min(F.struct("session_id", "request_date", "converted", "s")).alias("r"))
         .select("request_id", "r.*"))
    lag = days_between("request_date", F.col("s.session_date"))
    return j.select(
        "request_id",
        _category("s.channel").alias("channel_c"),
        F.dayofweek("request_date").cast("string").alias("weekday_c"),
        F.coalesce(F.col("s.page_views"), F.lit(0)).cast("double").alias("page_views_x"),
        F.col("s.page_views").isNull().cast("double").alias("page_views_missing"),
        F.coalesce(lag, F.lit(0)).cast("double").alias("lag_days"),
        F.col("converted").cast("double").alias("label"),
        holdout_flag("request_id").alias("in_holdout"),
    ).withColumn("page_views_x", F.log1p(F.greatest(F.col("page_views_x"), F.lit(0.0))))


def contact_conversion_model(sessions: DataFrame, contacts: DataFrame,
                             model_path: str | None = None) -> tuple[DataFrame, PipelineModel, float]:
    """Score every request's chance of becoming a booking; return scores, model and AUC."""
    units = conversion_features(sessions, contacts)
    model, scored = _fit_score(units, ["channel_c", "weekday_c"], ["page_views_x", "page_views_missing", "lag_days"],
                               "label", model_path)
    auc = holdout_auc(scored, "label")
    return scored.select("request_id", "in_holdout", F.col("p").alias("p_converted")), model, auc
