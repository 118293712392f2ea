"""Regression on a few numeric and categorical features, fitted on pre-aggregated rows.

Models are saved as coefficient tables. This makes them easy to inspect, and scoring takes only
a few lookup joins and a sum inside the query, with no per-row call into MLlib.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, concat_ws, count, lit

from farelane.operators.frames import create_small_df
from farelane.operators.joins import look_up
from farelane.sources.scratch import materialize_and_measure
from farelane.sources.tables import Table

log = logging.getLogger(__name__)

_INTERCEPT = "(intercept)"

# Maximum number of features supported by MLlib's direct solvers.
MAX_FEATURES = 4096


def least_squares(penalty: float) -> Estimator:
    """Create a ridge regression estimator, solved in one pass. Scores predict the mean label."""
    return LinearRegression(
        solver="normal", regParam=penalty, standardization=False, weightCol="weight"
    )


def logistic(penalty: float) -> Estimator:
    """Create a ridge logistic regression estimator, solved in a few passes.

    Scores are the log odds of the positive class.
    """
    return GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-3, weightCol="weight"
    )


@dataclass(frozen=True)
class Regression:
    """A linear model over numeric features (`numbers`) and one-hot encoded `categories`.

    Numeric features must be finite. Categorical features may be null, and unseen values contribute
    zero. Regularization shrinks each coefficient toward zero with the weight of `prior_rows`
    pseudo-observations, which limits overfitting on rare values and weakens as data grows. A model
    trained on empty input returns `default_score` for every row.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    estimator: Callable[[float], Estimator]
    prior_rows: float
    default_score: float

    def train(self, df: DataFrame, label_col: str, model_path: str) -> None:
        """Fit the model and save each `term` with its `coefficient` to `model_path`.

        Rows with identical features are first aggregated into one weighted row, which leaves the
        fit unchanged. With coarsely rounded numeric features, this bounds the solver's input size.
        Every categorical value gets a coefficient; exceeding `MAX_FEATURES` raises a ValueError.
        """
        weighted_df, metrics = materialize_and_measure(
            df.groupBy(*self.numbers, *self.categories).agg(
                avg(col(label_col).cast("double")).alias("label"),
                count("*").alias("weight"),
            ),
            rows=F.sum("weight"),
        )
        if metrics["rows"]:
            coefficients = self._fit(
                weighted_df, penalty=self.prior_rows / metrics["rows"]
            )
        else:
            log.warning(
                "no rows to learn %s from; every row gets the same score", label_col
            )
            coefficients = {
                _INTERCEPT: self.default_score,
                **dict.fromkeys(self.numbers, 0.0),
            }
        spark = df.sparkSession
        model_df = create_small_df(
            spark, list(coefficients.items()), "term string, coefficient double"
        )
        Table(spark, model_path).replace(model_df.coalesce(1))

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add a `score` column to `df` using the model saved at `model_path`."""
        model_df = Table(df.sparkSession, model_path).read()
        coefficients = dict(
            model_df.filter(col("term").isin(_INTERCEPT, *self.numbers)).collect()
        )
        score = lit(coefficients[_INTERCEPT]) + sum(
            coefficients[name] * col(name) for name in self.numbers
        )
        scored_df = df.withColumns(
            {f"_{name}_term": _category_term(name) for name in self.categories}
        )
        for name in self.categories:
            effect_col = f"_{name}_effect"
            scored_df = look_up(
                scored_df,
                model_df,
                (f"_{name}_term", "term"),
                {"coefficient": effect_col},
            )
            score += coalesce(effect_col, lit(0.0))
        return scored_df.select(*df.columns, score.alias("score"))

    def _fit(self, weighted_df: DataFrame, penalty: float) -> dict[str, float]:
        train_df = weighted_df.withColumn(
            "_terms", array(*map(_category_term, self.categories))
        )
        vectorizer = CountVectorizer(inputCol="_terms", outputCol="_indicators").fit(
            train_df
        )
        terms = [_INTERCEPT, *self.numbers, *vectorizer.vocabulary]
        if len(terms) - 1 > MAX_FEATURES:
            raise ValueError(
                f"the values of {', '.join(self.categories)} make over {MAX_FEATURES} features; "
                "group the rare ones"
            )
        assembler = VectorAssembler(
            inputCols=[*self.numbers, "_indicators"], outputCol="features"
        )
        model = self.estimator(penalty).fit(
            assembler.transform(vectorizer.transform(train_df))
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
        return dict(zip(terms, coefficients, strict=True))


def _category_term(category: str) -> Column:
    """Encode a categorical column as `name=value`, or just `name` if the value is null."""
    return concat_ws("=", lit(category), col(category).cast("string"))
