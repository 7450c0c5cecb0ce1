"""Models that refine the forecast: a campaign's unit price and its probability of being invoiced.

Both train on all months except the latest, which is held out for evaluation.
"""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.dates import date_literal
from adtally.functions.measures import or_zero, sum_where
from adtally.models.effects import EffectModel
from adtally.operators import allocation, billing
from adtally.operators.billing import CAMPAIGN_KEY
from adtally.operators.joins import join_lookup
from adtally.rules import DEFAULT_RULES, Rules
from adtally.sources.files import Journal
from adtally.sources.inputs import Source, open_inputs
from adtally.sources.workspace import materialize, new_target_location

# The month level keeps price seasonality out of the per-campaign effects.
PRICE_LEVELS = {
    "overall": (),
    "format": ("billing_format",),
    "deal": ("by_views", "is_special"),
    "season": ("month",),
    "campaign": ("flight_id",),
}

_MIDDLE_QUANTILES = [0.225 + 0.05 * step for step in range(12)]
_LIKELIHOOD_FEATURES = (
    "paid_share",
    "log_rows",
    "log_paid_rows",
    "past_invoicing",
    "past_format_invoicing",
)


def campaign_months(
    spark: SparkSession, source: Source, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one example per delivered campaign, billing format and month, with deal type, volume and invoices."""
    inputs = open_inputs(spark, source)
    delivery = billing.with_billing_labels(
        inputs.delivery, inputs.formats, rules
    ).filter(billing.has_campaign_key())
    billed_delivery = allocation.sum_billed_delivery(
        delivery.withColumn(
            "is_special", F.col("income_source") == rules.special_source
        ),
        inputs.terms,
        rules,
        by=["is_paid", "is_special"],
    )
    total_rows = F.sum("delivery_rows")
    is_billed_by_views = F.col("measure") == rules.completed_view_measure
    campaigns = billed_delivery.groupBy(*CAMPAIGN_KEY).agg(
        total_rows.alias("delivery_rows"),
        F.sum("campaign_units").alias("campaign_units"),
        (sum_where(F.col("is_paid") == 1, "delivery_rows") / total_rows).alias(
            "paid_share"
        ),
        (2 * sum_where(F.col("is_special"), "delivery_rows") > total_rows).alias(
            "is_special"
        ),
        (2 * sum_where(is_billed_by_views, "delivery_rows") > total_rows).alias(
            "by_views"
        ),
    )
    joined = join_lookup(campaigns, billing.sum_invoices(inputs.payments), CAMPAIGN_KEY)
    return joined.select(
        *campaigns.columns,
        "campaign_gross",
        F.col("invoice_lines").isNotNull().alias("invoiced"),
    )


def _hold_out_latest_month(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples)
    latest_month = date_literal(materialized.agg(F.max("month")).first()[0])
    return materialized.filter(F.col("month") < latest_month), materialized.filter(
        F.col("month") == latest_month
    )


def train_price_model(examples: DataFrame, target: str) -> EffectModel:
    """Fit and save an effect model on the logarithm of ``actual_price``.

    Each effect is a trimmed mean (middle 60%) of the residuals, with shrinkage for small samples. Unlike a plain
    mean it is robust to invoices that are off by a factor of ten, and unlike a median it does not jump between
    two tariffs.
    """
    sample_count = F.count("*")
    quantiles = F.percentile_approx(
        F.log("actual_price") - F.col("score"), _MIDDLE_QUANTILES, 2000
    )
    trimmed_mean = sum(
        quantiles[index] for index in range(len(_MIDDLE_QUANTILES))
    ) / len(_MIDDLE_QUANTILES)
    estimate = trimmed_mean * sample_count / (sample_count + 0.5)
    return EffectModel.fit(examples, PRICE_LEVELS, estimate, target)


def load_price_model(spark: SparkSession, location: str) -> EffectModel:
    """Load a model saved by ``train_price_model``."""
    return EffectModel.load(spark, PRICE_LEVELS, location)


def predict_prices(model: EffectModel, examples: DataFrame) -> DataFrame:
    """Add ``predicted_price`` to ``campaign_months`` rows."""
    return (
        model.score(examples)
        .withColumn("predicted_price", F.exp("score"))
        .drop("score")
    )


def unit_price_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each campaign's unit price in the latest invoiced month, and save the model in ``target``."""
    train_df, holdout_df = _hold_out_latest_month(
        campaign_months(spark, source, rules=rules)
        .filter("campaign_units > 0 AND campaign_gross > 0")
        .withColumn(
            "actual_price",
            F.col("campaign_gross").cast("double") / F.col("campaign_units"),
        )
    )
    model = train_price_model(
        train_df, target or new_target_location(spark, "price-model")
    )
    return predict_prices(model, holdout_df).select(
        *CAMPAIGN_KEY, "campaign_units", "actual_price", "predicted_price"
    )


def with_invoicing_features(examples: DataFrame) -> DataFrame:
    """Add log-volume features and the campaign's invoicing rate over prior months only, scaled to [-1, 1]."""
    outcome = F.when(F.col("invoiced"), 1).otherwise(-1)

    def prior_months_window(*keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(F.unix_date("month"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    return examples.withColumns(
        {
            "log_rows": F.log("delivery_rows"),
            "log_paid_rows": F.log1p(F.col("delivery_rows") * F.col("paid_share")),
            "past_invoicing": or_zero(
                F.avg(outcome).over(prior_months_window("flight_id"))
            ),
            "past_format_invoicing": or_zero(
                F.avg(outcome).over(prior_months_window("flight_id", "billing_format"))
            ),
        }
    )


def train_likelihood_model(examples: DataFrame, target: str) -> PipelineModel:
    """Fit a logistic regression on examples with invoicing features, and save it in ``target``.

    Each fit is saved to its own version directory, so the previous model stays in use until the write completes.
    """
    # One neutral example per class keeps the fit defined when the training set is empty or has a single class.
    neutral_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"),
        *(F.lit(0.0).alias(name) for name in _LIKELIHOOD_FEATURES),
    )
    labelled = examples.withColumn("label", F.col("invoiced").cast("double"))
    hasher = FeatureHasher(
        inputCols=["billing_format", *_LIKELIHOOD_FEATURES],
        outputCol="features",
        numFeatures=4096,
    )
    pipeline = Pipeline(
        stages=[hasher, LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4)]
    )
    model = pipeline.fit(
        labelled.unionByName(neutral_examples, allowMissingColumns=True)
    )
    version = uuid.uuid4().hex
    model.save(f"{target}/{version}")
    Journal(examples.sparkSession, f"{target}/_versions").add({"folder": version})
    return model


def load_likelihood_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest model saved by ``train_likelihood_model``."""
    if not (version := Journal(spark, f"{location}/_versions").last()):
        raise FileNotFoundError(f"no model has been saved in {location}")
    return PipelineModel.load(f"{location}/{version['folder']}")


def predict_invoicing(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of being invoiced to examples with invoicing features."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def invoice_likelihood_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict which campaigns were invoiced in the latest settled month, and save the model in ``target``."""
    inputs = open_inputs(spark, source)
    is_settled = F.col("month") <= inputs.payments.agg(F.max("month_end")).scalar()
    examples = with_invoicing_features(
        campaign_months(spark, inputs, rules=rules).filter(is_settled)
    )
    train_df, holdout_df = _hold_out_latest_month(examples)
    model = train_likelihood_model(
        train_df, target or new_target_location(spark, "invoicing-model")
    )
    return predict_invoicing(model, holdout_df).select(
        *CAMPAIGN_KEY, "invoiced", "probability"
    )
