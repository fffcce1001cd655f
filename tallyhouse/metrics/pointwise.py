"""Regression and binary classification metrics as aggregates that need no sorting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, sqrt, var_pop, when

from tallyhouse.frames import ColumnOrName, as_column
from tallyhouse.functions.numbers import finite_or_null, ratio_or_zero, safe_ratio


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the root mean squared error over the rows with a finite actual value."""
    return sqrt(_mean_squared(_error(actual, predicted)))


def mae(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the mean absolute error over the rows with a finite actual value."""
    return avg(F.abs(_error(actual, predicted)))


def r_squared(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the coefficient of determination. A constant target gives 1 if predicted exactly, otherwise 0."""
    target = finite_or_null(actual)
    error = _error(actual, predicted)
    is_exact = (F.max(F.abs(error)) == 0).cast("double")
    r2 = 1 - safe_ratio(_mean_squared(error), var_pop(target))
    return when(F.min(target) == F.max(target), is_exact).otherwise(r2)


def brier_score(actual: ColumnOrName, probability: ColumnOrName) -> Column:
    """Return the mean squared error of the predicted probabilities of label 1."""
    return _mean_squared(
        as_column(probability) - (as_column(actual) == 1).cast("double")
    )


def f1(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the F1 score of 0/1 predictions, or 0 if there are no actual or predicted positives."""
    is_positive = as_column(actual) == 1
    is_predicted_positive = as_column(predicted) == 1
    return ratio_or_zero(
        count_if(is_positive & is_predicted_positive) * 2,
        count_if(is_positive) + count_if(is_predicted_positive),
    )


def binary_prediction_auc(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the ROC AUC of 0/1 predictions (balanced accuracy), or 0 if only one class is present."""
    is_positive = as_column(actual) == 1
    is_predicted_positive = as_column(predicted) == 1
    positives = count_if(is_positive).cast("double")
    negatives = count_if(~is_positive).cast("double")
    tp = count_if(is_positive & is_predicted_positive)
    tn = count_if(~is_positive & ~is_predicted_positive)
    # Divide only once, so that intermediate error doesn't shift a value that falls exactly on a rounding tie.
    return ratio_or_zero(tp * negatives + tn * positives, positives * negatives * 2)


def _error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    return as_column(predicted) - finite_or_null(actual)


def _mean_squared(error: Column) -> Column:
    return avg(error * error)
