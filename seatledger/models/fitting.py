"""Fitting Spark ML models so that they can be serialized and sent to executors."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


def fit_without_summary(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    The summary references the session, which Spark 4.1 cannot serialize once any metric has been
    observed in it. `transform` would then fail.
    """
    model = estimator.fit(df)
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model
