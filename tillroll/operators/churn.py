"""Labelling, splitting and scoring customers for churn with gradient-boosted trees."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.operators.boosting import BoostedTrees, Boosting
from tillroll.operators.evaluation import area_under_roc
from tillroll.operators.history import CHURN_DAYS
from tillroll.operators.ordering import with_running_totals
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.scratch import checkpoint_table
from tillroll.sources.tables import create_small_dataframe

FEATURES = ("log_recency", "log_frequency", "log_monetary", "rfm_score", "tenure_days")
OUTREACH_THRESHOLD = 0.7
NUM_REPORTED_FEATURES = 4

# Boosting runs hundreds of short jobs, so each task needs enough rows to justify its scheduling overhead.
_ROWS_PER_TASK = 25_000

# MLlib's jobs start faster, but its per-row runtime and shuffle costs are too high above this row count.
MAX_MLLIB_ROWS = 1_000_000

DEFAULT_BOOSTING_PARAMS = Boosting()


def with_churn_label(customers: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add a ``churned`` label that is 1 for customers inactive for more than ``churn_days``."""
    return customers.withColumn("churned", (col("recency") > churn_days).cast("int"))


def churn_rate(examples: DataFrame) -> DataFrame:
    """Return a single row with the customer count, churned count and churn rate."""
    return examples.agg(
        count("*").alias("customers"),
        count_if(col("churned") == 1).alias("churned"),
        avg("churned").alias("churn_rate"),
    )


def is_train() -> Column:
    """Return a predicate that selects the training rows."""
    return col("data_split") == "train"


def with_train_test_split(
    examples: DataFrame, train_fraction: float = 0.8, num_folds: int = 5
) -> DataFrame:
    """Add deterministic ``data_split`` and ``fold`` columns, checkpointing the split so it is computed once.

    The lowest customer ids form the training set. Each class in it is divided into ``num_folds`` contiguous id ranges.
    """
    ratio = Fraction(train_fraction).limit_denominator(1000)
    ranked = with_running_totals(
        examples, ["customer_id"], {"all": lit(1), "churners": col("churned")}
    )
    row_number = col("all_so_far")
    cumulative_churned = col("churners_so_far")
    in_train_set = row_number * ratio.denominator <= col("all_total") * ratio.numerator
    split_examples = checkpoint_table(
        ranked.select(
            *examples.columns,
            when(in_train_set, "train").otherwise("test").alias("data_split"),
            when(col("churned") == 1, cumulative_churned)
            .otherwise(row_number - cumulative_churned)
            .alias("place_in_class"),
        )
    )
    class_sizes = array(*[count_if(col("churned") == label) for label in (0, 1)])
    class_size = (
        split_examples.filter(is_train()).agg(class_sizes).scalar()[col("churned")]
    )
    fold = floor(try_divide(num_folds * (col("place_in_class") - 1), class_size)).cast(
        "int"
    )
    return split_examples.withColumn("fold", when(is_train(), fold)).drop(
        "place_in_class"
    )


def take_stratified_sample(
    examples: DataFrame, size: int, churned_fraction: float
) -> DataFrame:
    """Return a deterministic stratified sample of ``size`` examples that includes both classes."""
    num_churned = min(max(round(size * churned_fraction), 1), size - 1)
    hashed = examples.withColumn("lot", xxhash64("customer_id"))
    ranked = with_running_totals(
        hashed, ["lot", "customer_id"], {"drawn": lit(1)}, by=["churned"]
    )
    quota = when(col("churned") == 1, num_churned).otherwise(size - num_churned)
    return ranked.filter(col("drawn_so_far") <= quota).select(*examples.columns)


def _feature_columns() -> list[Column]:
    return [zeroifnull(name).cast("double") for name in FEATURES]


def _feature_vector() -> Column:
    return array_to_vector(array(*_feature_columns()))


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn classifier. If the training data lacked a class, ``trees`` is None and scores are null.

    Trees are invariant to feature scaling, so there is no scaler to fit or save.
    """

    trees: GBTClassificationModel | BoostedTrees | None

    @classmethod
    def fit(
        cls, examples: DataFrame, boosting: Boosting = DEFAULT_BOOSTING_PARAMS
    ) -> "ChurnModel":
        """Train a model to predict ``churned``. The result does not depend on input partitioning or row order."""
        num_rows, num_churned = examples.agg(
            count("*"), count_if(col("churned") == 1)
        ).first()
        if num_churned in (0, num_rows):
            return cls(None)
        if boosting.max_train_rows is not None and num_rows > boosting.max_train_rows:
            examples = take_stratified_sample(
                examples, boosting.max_train_rows, num_churned / num_rows
            )
            num_rows = boosting.max_train_rows
        if num_rows > MAX_MLLIB_ROWS:
            labelled = examples.select(
                "customer_id", array(*_feature_columns()), "churned"
            ).toDF("id", "features", "label")
            return cls(BoostedTrees.fit(labelled, num_rows, boosting))
        training_data = checkpoint_table(
            examples.repartition(math.ceil(num_rows / _ROWS_PER_TASK), "customer_id")
            .sortWithinPartitions("customer_id")
            .select(_feature_vector().alias("features"), col("churned").alias("label"))
        )
        classifier = GBTClassifier(
            maxIter=boosting.trees,
            maxDepth=boosting.depth,
            stepSize=boosting.learning_rate,
            subsamplingRate=boosting.subsample,
            seed=boosting.seed,
            maxBins=boosting.bins,
            checkpointInterval=20,
            minInfoGain=boosting.min_gain,
        )
        return cls(classifier.fit(training_data))

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``churn_probability``, rounded to 4 decimals."""
        if self.trees is None:
            return customers.withColumn("churn_probability", lit(None).cast("double"))
        if isinstance(self.trees, BoostedTrees):
            return customers.withColumn(
                "churn_probability",
                F.round(self.trees.probability(_feature_columns()), 4),
            )
        scored = self.trees.transform(
            customers.withColumn("features", _feature_vector())
        )
        probability = F.round(vector_to_array("probability")[1], 4)
        return scored.select(*customers.columns, probability.alias("churn_probability"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalized gain-based feature importances in descending order."""
        if isinstance(self.trees, BoostedTrees):
            feature_importances = zip(FEATURES, self.trees.importances(len(FEATURES)))
        else:
            feature_importances = (
                zip(FEATURES, self.trees.featureImportances.toArray())
                if self.trees
                else []
            )
        ranked = enumerate(
            sorted(feature_importances, key=lambda item: (-item[1], item[0])), start=1
        )
        return create_small_dataframe(
            spark,
            [
                (name, importance, rank, rank <= NUM_REPORTED_FEATURES)
                for rank, (name, importance) in ranked
            ],
            "feature string, importance double, importance_rank int, in_report boolean",
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the trees, if any, then metadata recording their presence and format so stale trees are never loaded."""
        as_nodes = isinstance(self.trees, BoostedTrees)
        if as_nodes:
            folder.write("nodes", self.trees.as_table(folder.spark))
        elif self.trees:
            files.require_replaceable(folder.spark, folder.path("trees"))
            self.trees.write().overwrite().save(folder.path("trees"))
        metadata = [(self.trees is not None, list(FEATURES), as_nodes)]
        schema = "trained boolean, features array<string>, as_nodes boolean"
        folder.write("card", create_small_dataframe(folder.spark, metadata, schema))

    @classmethod
    def load(cls, folder: OutputFolder) -> "ChurnModel":
        """Load a model written by ``save``."""
        metadata = folder.read("card").first()
        if tuple(metadata.features) != FEATURES:
            raise ValueError(
                f"the model in {folder.root} was trained on other features: {metadata.features}"
            )
        if metadata.asDict().get("as_nodes"):
            return cls(BoostedTrees.from_table(folder.read("nodes")))
        return cls(
            GBTClassificationModel.load(folder.path("trees"))
            if metadata.trained
            else None
        )


def with_outreach_flag(
    scored: DataFrame, threshold: float = OUTREACH_THRESHOLD
) -> DataFrame:
    """Add an ``outreach`` flag marking customers whose churn probability exceeds ``threshold``."""
    return scored.withColumn(
        "outreach", coalesce(col("churn_probability") > threshold, lit(False))
    )


def rescore(model: ChurnModel, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customers in ``after`` with their current and previous scores and their outreach list change."""
    previous_scores = with_outreach_flag(model.score(before)).select(
        "customer_id",
        col("churn_probability").alias("previous_probability"),
        col("outreach").alias("was_listed"),
    )
    is_listed = col("outreach")
    was_listed = col("was_listed")
    change = (
        when(is_listed & was_listed, "kept")
        .when(is_listed, "added")
        .when(was_listed, "removed")
        .alias("list_change")
    )
    features = ("recency", "frequency", "monetary", "rfm_score", "tenure_days")
    scored = with_outreach_flag(model.score(after)).join(
        previous_scores, "customer_id", "left"
    )
    return scored.select(
        "customer_id", *features, "churn_probability", "previous_probability", change
    )


def cross_validate(
    examples: DataFrame,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    num_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation, fitting the models concurrently, and return one row of metrics per fold."""
    training_data = examples.filter(is_train())

    def score_fold(fold: int) -> DataFrame:
        model = ChurnModel.fit(training_data.filter(col("fold") != fold), boosting)
        return model.score(training_data.filter(col("fold") == fold)).select(
            "fold", "churned", "churn_probability"
        )

    fold_predictions = run_concurrently(
        examples.sparkSession, *[partial(score_fold, fold) for fold in range(num_folds)]
    )
    fold_aucs = area_under_roc(
        reduce(DataFrame.unionByName, fold_predictions), "churn_probability", ["fold"]
    )
    fold_sizes = training_data.groupBy("fold").agg(
        count("*").alias("held_out"), F.sum("churned").alias("held_out_churned")
    )
    all_folds = Window.partitionBy()
    train_size = F.sum("held_out").over(all_folds) - col("held_out")
    return fold_sizes.join(fold_aucs, "fold", "left").select(
        "fold",
        least(train_size, lit(boosting.max_train_rows)).alias("fitted_on"),
        "held_out",
        "held_out_churned",
        "auc",
        avg("auc").over(all_folds).alias("auc_mean"),
        stddev_pop("auc").over(all_folds).alias("auc_std"),
    )
