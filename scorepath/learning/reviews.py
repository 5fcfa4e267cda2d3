"""Text classifier that predicts whether a review recommends its game."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from scorepath.plans.lineage import materialize_with_metrics, new_scratch_path
from scorepath.reviews.records import parse_recommend_flag

WORD_HASH_BUCKETS = 1 << 16
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']++|\p{So}"
# The repair step leaves literal escape sequences in the text, which would otherwise merge into the next token.
_LITERAL_ESCAPE_PATTERN = r"\\(?:x\p{XDigit}{2}|[nrt])"

log = logging.getLogger(__name__)


def classify_verdicts(
    reviews_df: DataFrame, held_out: Column, max_iterations: int = 200
) -> DataFrame:
    """Return each labeled review with its ``actual`` label and the ``probability`` that it recommends the game.

    Trains a logistic regression on hashed term frequencies of the full text, excluding ``held_out`` rows. Logs a
    warning if the model has not converged after ``max_iterations``.
    """
    text = lower(
        regexp_replace(coalesce("review", lit("")), _LITERAL_ESCAPE_PATTERN, " ")
    )
    labeled_df = reviews_df.filter(parse_recommend_flag().isNotNull()).select(
        "line_id",
        "position",
        held_out.alias("held_out"),
        parse_recommend_flag().alias("actual"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    term_counts_df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=WORD_HASH_BUCKETS
    ).transform(labeled_df)
    features_df = (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(term_counts_df)
        .drop("words", "counts")
    )
    is_train = ~col("held_out")
    features_df, metrics = materialize_with_metrics(
        features_df, all=count_if(is_train), yes=count_if(is_train & col("actual"))
    )

    if metrics["yes"] in (0, metrics["all"]):
        scored_df = features_df.withColumn(
            "probability", lit((metrics["yes"] + 1) / (metrics["all"] + 2))
        )
    else:
        model = _fit(features_df.filter(is_train), metrics["all"], max_iterations)
        scored_df = model.transform(features_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.select("line_id", "position", "held_out", "actual", "probability")


def _fit(
    train_df: DataFrame, num_examples: int, max_iterations: int
) -> LogisticRegressionModel:
    # The L1 penalty drops terms whose effect is within about one standard error, which scales as 1/sqrt(num_examples).
    estimator = LogisticRegression(
        regParam=4 / num_examples**0.5,
        elasticNetParam=0.1,
        maxIter=max_iterations,
        tol=1e-4,
    )
    path = new_scratch_path(train_df.sparkSession, "verdict-model")
    model = estimator.fit(train_df.withColumn("label", col("actual").cast("double")))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The verdict model did not converge in %d iterations.", max_iterations
        )
    model.save(path)
    # Reload the model to drop its training summary. The summary references the SparkSession, and Spark 4.1 cannot
    # serialize a session to the executors once it has observed metrics.
    return LogisticRegressionModel.load(path)
