"""Learned review priorities: denial risk of open claims, overturn odds of open denials.

Both models are Spark ML pipelines (string indexing, one-hot encoding and a
logistic regression trained with distributed L-BFGS), so training and
scoring run on the executors; the driver only holds the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rcmspark.functions.text import clean_diagnosis_code
from rcmspark.operators.aging import with_claim_flags
from rcmspark.sources.sinks import materialize

CLAIM_CATEGORICAL = ["payer_id", "payer_type", "procedure_code", "place_of_service_code", "revenue_code", "dx_chapter"]
CLAIM_NUMERIC = ["log_billed", "service_to_bill_days"]
DENIAL_CATEGORICAL = ["denial_reason_code", "denial_category", "payer_id", "payer_type"]
DENIAL_NUMERIC = ["log_denied", "days_to_appeal"]


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = [f"{c}_idx" for c in categorical]
    vec = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + numeric, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50),
        ]
    )


def _holdout(df: DataFrame, key: str, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split: one row in ``share`` (by key hash) is held out."""
    bucket = F.pmod(F.xxhash64(key), F.lit(share))
    return df.where(bucket != 0), df.where(bucket == 0)


def fit(df: DataFrame, categorical: list[str], numeric: list[str], label: str) -> PipelineModel:
    """Fit on all rows.

    Indexing, encoding and the regression each read the rows, so the columns
    that they use are stored once first.
    """
    return _pipeline(categorical, numeric, label).fit(materialize(df.select(*categorical, *numeric, label)))


def holdout_auc(df: DataFrame, categorical: list[str], numeric: list[str], label: str, key: str) -> float:
    """Area under ROC on rows held out from a separate fit."""
    train, test = _holdout(df, key)
    model = fit(train, categorical, numeric, label)
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction").evaluate(model.transform(test))


def claim_features(claims: DataFrame) -> DataFrame:
    """Claim features known at billing time."""
    return claims.select(
        "*",
        F.substring(clean_diagnosis_code("primary_diagnosis_code"), 1, 1).alias("dx_chapter"),
        F.log1p(F.greatest(F.coalesce(F.col("billed_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_billed"
        ),
        F.coalesce(F.datediff("billed_date", "service_date"), F.lit(0)).cast("double").alias("service_to_bill_days"),
    )


def denial_training_set(claims: DataFrame, denials: DataFrame) -> DataFrame:
    """Staged claims of known outcome: 1 when any denial row names them, 0 when closed without one.

    An open claim may still be denied, so it says nothing yet.
    """
    denied = denials.where(F.col("claim_id").isNotNull()).select("claim_id").distinct().withColumn("_d", F.lit(1.0))
    labelled = claims.join(denied, "claim_id", "left").withColumn("denied", F.coalesce(F.col("_d"), F.lit(0.0)))
    known = with_claim_flags(labelled).where((F.col("denied") == 1) | ~F.coalesce("is_open_ar", F.lit(False)))
    return claim_features(known)


def probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def denial_risk(claims: DataFrame, denials: DataFrame, open_claims: DataFrame) -> DataFrame:
    """Probability of denial for each open claim, and the expected denied balance."""
    fitted = fit(denial_training_set(claims, denials), CLAIM_CATEGORICAL, CLAIM_NUMERIC, "denied")
    scored = fitted.transform(claim_features(open_claims))
    p = probability(scored)
    out = scored.select(
        "claim_id",
        "payer_id",
        "outstanding_balance",
        p.alias("denial_probability"),
        (p * F.col("outstanding_balance").cast("double")).alias("expected_denied_balance"),
    )
    return out


def denial_features(denials_with_payer: DataFrame) -> DataFrame:
    return denials_with_payer.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("denied_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_denied"
        ),
        F.coalesce(F.datediff("appeal_date", "denial_date"), F.lit(-1)).cast("double").alias("days_to_appeal"),
    )


def appeal_training_set(denials_with_payer: DataFrame) -> DataFrame:
    """Denials whose appeal is decided, labelled 1 when it was won."""
    return denial_features(denials_with_payer).where(F.col("appeal_status").isin("UPHELD", "OVERTURNED")).withColumn(
        "overturned", (F.col("appeal_status") == "OVERTURNED").cast("double")
    )


def appeal_success(denials_with_payer: DataFrame) -> DataFrame:
    """Probability that an open denial is overturned, from decided appeals."""
    used = ["denial_id", "claim_id", "denied_amount", "denial_date", "appeal_date", "appeal_status", "is_open"]
    # Training and scoring both need the claim's payer, which takes a join with the claims.
    stored = materialize(denials_with_payer.select(*used, *DENIAL_CATEGORICAL))
    feats = denial_features(stored)
    fitted = fit(appeal_training_set(stored), DENIAL_CATEGORICAL, DENIAL_NUMERIC, "overturned")
    scored = fitted.transform(feats.where(F.col("is_open")))
    p = probability(scored)
    out = scored.select(
        "denial_id",
        "claim_id",
        "payer_id",
        "denial_reason_code",
        "denied_amount",
        p.alias("overturn_probability"),
        (p * F.col("denied_amount").cast("double")).alias("expected_recovery"),
    )
    return out
