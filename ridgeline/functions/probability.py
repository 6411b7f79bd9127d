"""Column expressions for probabilities: clipping, log loss terms, the
sigmoid, softmax and argmax over class-probability arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-15


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clip_probability(p: str | Column, eps: float = EPS) -> Column:
    """Clamp a probability to [eps, 1 - eps]."""
    return F.least(F.greatest(_c(p).cast("double"), F.lit(eps)), F.lit(1.0 - eps))


def binary_log_loss_term(y: str | Column, p: str | Column, eps: float = EPS) -> Column:
    """Per-row binary log loss -(y ln q + (1 - y) ln(1 - q)), q = clip(p)."""
    q = clip_probability(p, eps)
    yy = _c(y).cast("double")
    return -(yy * F.log(q) + (F.lit(1.0) - yy) * F.log(F.lit(1.0) - q))


def sigmoid(m: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(m)))


def binary_entropy(p: float, eps: float = EPS) -> float:
    """Log loss of always predicting the base rate p on rows with rate p."""
    q = min(max(p, eps), 1.0 - eps)
    return -(p * math.log(q) + (1.0 - p) * math.log(1.0 - q))


def softmax(margins: str | Column, negate: bool = False) -> Column:
    """Softmax over an array of margins, shifted by the maximum for stability.
    ``negate=True`` applies it to the negated margins."""
    a = _c(margins)
    if negate:
        a = F.transform(a, lambda v: -v)
    shifted = F.transform(a, lambda v: F.exp(v - F.array_max(a)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda v: v / total)


def argmax_class(proba: str | Column) -> Column:
    """Index (from 0) of the largest entry; the lowest index wins a tie."""
    a = _c(proba)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")
