"""Out-of-fold probability estimates using cross-fitting."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.measures import sum_or_zero
from seatledger.models.fitting import fit_without_summary
from seatledger.operators.lookups import lookup
from seatledger.operators.reshape import union_by_name
from seatledger.scratch import materialize

NUM_FOLDS = 4
NUM_HASHED_FEATURES = 2**12
DEFAULT_PROBABILITY = 0.5


def cross_fitted_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, group_col: str
) -> DataFrame:
    """Replace the categorical `feature_cols` with the `probability` that `label_col` is true.

    Rows are assigned to folds by hashing `group_col`, and each fold is scored by a logistic
    regression trained on the others. Identical examples are aggregated and weighted by their count,
    which gives the same fit at a cost that does not grow with the number of rows.
    """
    categories = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in feature_cols
    }
    fold = F.pmod(F.xxhash64(group_col), F.lit(NUM_FOLDS))
    examples = materialize(examples.withColumns({**categories, "fold": fold}))

    join_keys = ["fold", *feature_cols]
    counts = examples.groupBy(
        *join_keys, F.col(label_col).cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    patterns = materialize(hasher.transform(counts.hint("rebalance")))
    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        scores = union_by_name(
            *pool.map(partial(_score_fold, patterns), range(NUM_FOLDS))
        )
    probabilities = scores.select(*join_keys, "probability").distinct()
    return lookup(examples, probabilities, join_keys).drop(*join_keys)


def held_out_error(
    scored: DataFrame, label_col: str, baseline_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the mean squared error of the model and of a per-group mean baseline."""
    label = F.col(label_col).cast("double")
    group_errors = scored.groupBy(*baseline_keys).agg(
        F.count("*").alias("rows"),
        F.sum((F.col("probability") - label) ** 2).alias("model"),
        (F.var_pop(label) * F.count("*")).alias("baseline"),
    )
    return group_errors.agg(
        sum_or_zero("rows").alias("rows"),
        F.try_divide(F.sum("model"), F.sum("rows")).alias("model_error"),
        F.try_divide(F.sum("baseline"), F.sum("rows")).alias("baseline_error"),
    )


def _score_fold(patterns: DataFrame, fold: int) -> DataFrame:
    held_out = patterns.filter(F.col("fold") == fold)
    training = patterns.filter(F.col("fold") != fold)
    n_rows = training.agg(sum_or_zero("count")).first()[0]
    if n_rows == 0:
        return held_out.withColumn("probability", F.lit(DEFAULT_PROBABILITY))
    # An L2 penalty of 1 / n_rows is a standard normal prior: it shrinks the coefficients of rare
    # categories and has little effect on common ones.
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=1 / n_rows,
        standardization=False,
        tol=1e-4,
    )
    scored = fit_without_summary(regression, training).transform(held_out)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])
