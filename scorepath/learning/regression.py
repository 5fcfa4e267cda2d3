"""Ridge regression solved in a single pass over the training data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

CATEGORY_HASH_BUCKETS = 512


@dataclass(frozen=True)
class Regression:
    """Predicts ``target`` from numeric and categorical features. Numeric features must not be null.

    Categorical features are hashed, so the model size is fixed and unseen or null values need no special handling.
    """

    target: Column
    numbers: Mapping[str, Column]
    categories: Mapping[str, Column] = field(default_factory=dict)
    penalty: float = 1e-4

    def fit_and_predict(
        self, train_df: DataFrame, test_df: DataFrame, default_prediction: float
    ) -> DataFrame:
        """Fit on ``train_df`` and add a ``prediction`` column to ``test_df``.

        Falls back to ``default_prediction`` if ``train_df`` is empty.
        """
        if train_df.isEmpty():
            return test_df.withColumn("prediction", lit(default_prediction))
        estimator = LinearRegression(solver="normal", regParam=self.penalty)
        model = estimator.fit(
            self._with_features(train_df).select("features", self.target.alias("label"))
        )
        return model.transform(self._with_features(test_df)).select(
            *test_df.columns, "prediction"
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        input_cols = list(self.numbers)
        df = df.withColumns(
            {name: value.cast("double") for name, value in self.numbers.items()}
        )
        if self.categories:
            df = df.withColumns(
                {name: value.cast("string") for name, value in self.categories.items()}
            )
            hasher = FeatureHasher(
                inputCols=list(self.categories),
                outputCol="hashed",
                numFeatures=CATEGORY_HASH_BUCKETS,
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, "hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)
