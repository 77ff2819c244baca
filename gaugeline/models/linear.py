"""Build training data for MLlib linear models and apply fitted models as SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from gaugeline.storage import create_local_df


def build_training_data(
    df: DataFrame, feature_cols: Sequence[str], anchors: Sequence[float]
) -> DataFrame:
    """Return training rows with a ``label`` and an assembled ``features`` vector.

    Each anchor adds a pseudo-observation whose label and features all equal that value. These act as a weak
    prior that keeps the fit well-defined, with positive coefficients, when there is very little training data.
    """
    columns = ["label", *feature_cols]
    schema = ", ".join(f"{name} double" for name in columns)
    prior_df = create_local_df(
        df.sparkSession, [(value,) * len(columns) for value in anchors], schema
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.select(*columns).unionByName(prior_df))


def linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Iterable[str]
) -> str:
    """Return SQL for the model's intercept plus the weighted sum of the feature columns."""
    terms = (
        f"{weight}D * {name}"
        for weight, name in zip(model.coefficients, feature_cols, strict=True)
    )
    return f"({model.intercept}D + {' + '.join(terms)})"
