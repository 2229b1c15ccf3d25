"""Expressions that compute probabilities, predictions and metrics from a model's class scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, bind, column


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the highest score, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_softmax(scores: ColumnOrName) -> Column:
    """Compute log-probabilities, subtracting the maximum score first to avoid overflow."""

    def subtract(values: ColumnOrName, scalar: Column) -> Column:
        return bind(
            scalar, lambda bound: F.transform(values, lambda value: value - bound)
        )

    def log_sum_exp(shifted: Column) -> Column:
        return F.log(
            F.aggregate(shifted, F.lit(0.0), lambda acc, value: acc + F.exp(value))
        )

    return bind(
        subtract(scores, F.array_max(scores)),
        lambda shifted: subtract(shifted, log_sum_exp(shifted)),
    )


def label_loss(
    log_probs: ColumnOrName = "log_probs", label: ColumnOrName = "label"
) -> Column:
    """Return the negative log-likelihood of the row's label."""
    return -F.get(log_probs, column(label).cast("int"))


def label_rank(
    log_probs: ColumnOrName = "log_probs", label: ColumnOrName = "label"
) -> Column:
    """Return the label's one-based rank by descending probability, breaking ties by lowest class index."""
    label_score = -label_loss(log_probs, label)
    label_index = column(label)
    return 1 + F.array_size(
        F.filter(
            log_probs,
            lambda x, i: (x > label_score) | ((x == label_score) & (i < label_index)),
        )
    )


def is_correct() -> Column:
    """Check whether a scored row's prediction matches its label."""
    return F.col("prediction") == F.col("label")


def accuracy() -> Column:
    """Aggregate scored rows into the fraction of correct predictions."""
    return F.avg(is_correct().cast("double"))


def nll_loss() -> Column:
    """Aggregate scored rows into the mean negative log-likelihood."""
    return F.avg(label_loss())
