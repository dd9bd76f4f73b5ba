"""Array expressions over logits and token ids, evaluated JVM-side per row.

Softmax, log-sum-exp and argmax subtract the row maximum first, so large logits do not
overflow; a NaN anywhere propagates to the whole row as NaN.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(z: Column) -> Column:
    return F.transform(z, lambda x: x.cast("double"))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def softmax(z: Column) -> Column:
    def scaled(exps: Column) -> Column:
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return bind(total, lambda t: F.transform(exps, lambda x: x / t))

    exps = bind(as_double(z), lambda zd: bind(F.array_max(zd), lambda m: F.transform(zd, lambda x: F.exp(x - m))))
    return bind(exps, scaled)


def logsumexp(z: Column) -> Column:
    def total(zd: Column, m: Column) -> Column:
        return m + F.log(F.aggregate(zd, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))

    return bind(as_double(z), lambda zd: bind(F.array_max(zd), lambda m: total(zd, m)))


def argmax(z: Column) -> Column:
    """Lowest index of the largest value; NaN counts as larger than every number."""
    m = F.array_max(z)
    return F.when(z.isNotNull() & (F.size(z) > 0), (F.array_position(z, m) - 1).cast("int"))


def ranked_classes(z: Column) -> Column:
    """Structs ``(class_index, logit)`` best first: logit descending, NaN last, ties by index."""
    keyed = F.transform(
        z,
        lambda x, i: F.struct(F.isnan(x).alias("nan"), (-x.cast("double")).alias("neg"), i.alias("class_index"), x.alias("logit")),
    )
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["class_index"].alias("class_index"), s["logit"].alias("logit")))


def pad_right(a: Column, length: Column, pad: int = 0) -> Column:
    """Right-pad an int array to ``length`` with ``pad``."""
    return F.concat(a, F.array_repeat(F.lit(pad), F.greatest(length - F.size(a), F.lit(0))))
