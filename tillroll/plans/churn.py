"""Jobs that train, evaluate and apply churn models.

There are two label definitions. The current label marks a customer as churned after 90 days of inactivity;
recency leaks the target, so that model is near perfect and only descriptive. The forward label marks customers
with no purchases in the 90 days after a cutoff; that model is predictive and should be used for outreach.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import churn, evaluation, history, rfm
from tillroll.operators.churn import DEFAULT_BOOSTING_PARAMS, Boosting, ChurnModel
from tillroll.operators.history import CHURN_DAYS
from tillroll.plans._inputs import Source, read_customers, read_sales
from tillroll.session import run_concurrently
from tillroll.sources.outputs import OutputFolder

_RAW_FEATURES = (*rfm.MEASURES, "rfm_score", "tenure_days")


def run_training(
    examples: DataFrame, out: OutputFolder, boosting: Boosting
) -> dict[str, DataFrame]:
    """Fit on the training split, save the model, and write all customer scores and the test-set metrics."""
    model = ChurnModel.fit(examples.filter(churn.is_train()), boosting)
    model.save(out.child("model"))
    predictions = model.score(examples).select(
        "customer_id", "churned", "data_split", "churn_probability"
    )
    scores = out.write("churn_scores", churn.with_outreach_flag(predictions))
    probability = col("churn_probability")
    test_scores = scores.filter(~churn.is_train() & probability.isNotNull())
    reports = out.write_all(
        test_auc=lambda: evaluation.area_under_roc(test_scores, "churn_probability"),
        roc_curve=lambda: evaluation.roc_curve(test_scores, "churn_probability"),
        classification_report=evaluation.classification_report(
            test_scores, probability > 0.5
        ),
        feature_importance=model.importances(out.spark),
        churn_rate=churn.churn_rate(scores),
    )
    return {"churn_scores": scores, **reports}


def run_churn(
    features: DataFrame,
    out: OutputFolder,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    churn_days: int = CHURN_DAYS,
) -> dict[str, DataFrame]:
    """Add the current churn label, then run training and cross-validation concurrently."""
    examples = churn.with_train_test_split(churn.with_churn_label(features, churn_days))
    tables, cv_results = run_concurrently(
        out.spark,
        lambda: run_training(examples, out, boosting),
        lambda: out.write("cross_validation", churn.cross_validate(examples, boosting)),
    )
    return {**tables, "cross_validation": cv_results}


def _build_current_examples(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    features = rfm.customer_features(read_customers(spark, source))
    return churn.with_train_test_split(churn.with_churn_label(features, churn_days))


def churn_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Label churned customers, train, evaluate and save the classifier, and score every customer."""
    features = rfm.customer_features(read_customers(spark, source))
    return run_churn(features, OutputFolder(spark, out_dir), boosting, churn_days)[
        "churn_scores"
    ]


def churn_folds(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Write and return each customer's churn label, split and training fold; also write the overall churn rate."""
    labelled = churn.with_churn_label(
        read_customers(spark, source).select("customer_id", "recency"), churn_days
    )
    out = OutputFolder(spark, out_dir)
    return out.write_all(
        churn_folds=churn.with_train_test_split(labelled),
        churn_rate=churn.churn_rate(labelled),
    )["churn_folds"]


def churn_cross_validation(
    spark: SparkSession,
    source: Source,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return the classifier's ROC AUC on each of five stratified folds."""
    return churn.cross_validate(
        _build_current_examples(spark, source, churn_days), boosting
    )


def churn_feature_importance(
    spark: SparkSession,
    source: Source,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Fit the classifier and rank its features by importance."""
    train_examples = _build_current_examples(spark, source, churn_days).filter(
        churn.is_train()
    )
    return ChurnModel.fit(train_examples, boosting).importances(spark)


def _read_customers_at_cutoff(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    return history.customers_at_cutoff(
        read_sales(spark, source, *rfm.CUSTOMER_COLUMNS), churn_days
    )


def _build_forward_examples(customers_at_cutoff: DataFrame) -> DataFrame:
    features = rfm.with_log_features(rfm.with_scores(customers_at_cutoff))
    return churn.with_train_test_split(
        features.select("customer_id", *churn.FEATURES, "churned")
    )


def churn_training_set(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Build churn examples with features from before a cutoff and labels from the 90 days after it."""
    return rfm.with_scores(_read_customers_at_cutoff(spark, source, churn_days)).select(
        "customer_id", *_RAW_FEATURES, "churned"
    )


def churn_forward_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Train, evaluate and save a classifier that predicts churn in the next 90 days from earlier behaviour."""
    examples = _build_forward_examples(
        _read_customers_at_cutoff(spark, source, churn_days)
    )
    return run_training(examples, OutputFolder(spark, out_dir), boosting)[
        "churn_scores"
    ].drop("outreach")


def churn_roc_curve(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the true and false positive rates of each recency threshold against the forward churn label."""
    return evaluation.roc_curve(
        _read_customers_at_cutoff(spark, source, churn_days), "recency"
    )


def churn_feature_auc(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return the univariate AUC of each feature against the forward churn label."""
    return evaluation.feature_auc(
        churn_training_set(spark, source, churn_days), _RAW_FEATURES
    )


def churn_rule_report(
    spark: SparkSession, source: Source, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return precision, recall, F1 and accuracy of the 90-day recency rule against the forward churn label."""
    predicted_churn = col("recency") > churn_days
    return evaluation.classification_report(
        _read_customers_at_cutoff(spark, source, churn_days), predicted_churn
    )


def run_outreach(
    features: DataFrame, model_folder: OutputFolder, out: OutputFolder
) -> DataFrame:
    """Score customers with a saved model, and write all scores and the outreach list."""
    predictions = churn.with_outreach_flag(
        ChurnModel.load(model_folder).score(features)
    )
    scores = out.write(
        "outreach_scores",
        predictions.select(
            "customer_id", "recency", "monetary", "churn_probability", "outreach"
        ),
    )
    out.write("outreach_list", scores.filter("outreach").drop("outreach"))
    return scores


def outreach_scoring(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    churn_days: int = CHURN_DAYS,
    model_dir: str | None = None,
) -> DataFrame:
    """Flag customers for win-back outreach using the model in ``model_dir``, or a new forward model if unset."""
    out = OutputFolder(spark, out_dir)
    if model_dir:
        return run_outreach(
            rfm.customer_features(read_customers(spark, source)),
            OutputFolder(spark, model_dir),
            out,
        )
    sales = read_sales(spark, source, *rfm.CUSTOMER_COLUMNS)

    def train_and_save_model() -> None:
        examples = _build_forward_examples(
            history.customers_at_cutoff(sales, churn_days)
        )
        ChurnModel.fit(examples.filter(churn.is_train()), boosting).save(
            out.child("model")
        )

    _, features = run_concurrently(
        spark,
        train_and_save_model,
        lambda: rfm.customer_features(rfm.build_rfm_table(sales)),
    )
    return run_outreach(features, out.child("model"), out)
