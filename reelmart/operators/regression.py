"""Ridge regression fitted in a single aggregation and returned as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> Column:
    """Regress ``label`` on a few non-null features and return the prediction expression.

    Only the sums of products are collected to the driver, so memory use depends only on the number
    of features. With few rows the penalty shrinks the weights towards 0; with empty input the
    prediction is 0.
    """
    terms = ["1D", *features]
    upper_indices = np.triu_indices(len(terms))
    products = [f"{terms[i]} * {terms[j]}" for i, j in zip(*upper_indices)]
    products += [f"{term} * {label}" for term in terms]
    sums = df.selectExpr(
        *(f"coalesce(sum({product}), 0D)" for product in products)
    ).first()

    gram = np.zeros((len(terms), len(terms)))
    gram[upper_indices] = gram.T[upper_indices] = sums[: -len(terms)]
    weights = np.linalg.solve(gram + penalty * np.eye(len(terms)), sums[-len(terms) :])
    return sum(F.expr(term) * float(weight) for term, weight in zip(terms, weights))
