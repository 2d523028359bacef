"""Column expressions over probability maps and logits.

All of them work inside one row, so they need no shuffle: a message's
classes live in one map, and ranking them is an array sort of at most a
handful of entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.schemas import CLEAN, LABELS


def _ranked(entry: Column) -> Column:
    """Sort key of one map entry: NaN first, numbers falling, null last, then name."""
    value = entry["value"]
    group = F.when(F.isnan(value), F.lit(0)).when(value.isNull(), F.lit(2)).otherwise(F.lit(1))
    return F.struct(
        group.alias("grp"),
        (-value).alias("neg"),
        entry["key"].alias("class"),
        value.alias("pred"),
    )


def ranked_entries(classes: Column) -> Column:
    """The map's entries as ``array<struct<grp, neg, class, pred>>``, best first.

    Probability descending; NaN ranks above every number and null below;
    equal values go to the smaller class name in code-point order.
    """
    return F.array_sort(F.transform(F.map_entries(classes), _ranked))


def top_entry(classes: Column) -> Column:
    """The winning entry as ``struct<grp, neg, class, pred>``; null for a null or empty map."""
    return F.array_min(F.transform(F.map_entries(classes), _ranked))


def is_scored(classes: Column) -> Column:
    """True for a non-null, non-empty map: the messages every summary counts."""
    return classes.isNotNull() & (F.size(classes) > 0)


def clean_probability(classes: Column) -> Column:
    """The map's non-toxic value; null when the map or the key is missing."""
    return classes.getItem(CLEAN)


def passes_threshold(classes: Column, min_clean: float = 0.7) -> Column:
    """The stated pass rule: non-toxic probability at least ``min_clean``.

    NaN fails; a missing map, key or value gives null. The comparison is
    against the double itself, so ``0.7`` passes.
    """
    p = clean_probability(classes)
    return F.when(p.isNull(), F.lit(None).cast("boolean")).when(F.isnan(p), F.lit(False)).otherwise(p >= F.lit(float(min_clean)))


def finite_logits(logits: Column, width: int = len(LABELS)) -> Column:
    """True when ``logits`` holds exactly ``width`` finite numbers."""
    as_double = F.transform(logits, lambda x: x.cast("double"))
    bad = F.exists(as_double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return logits.isNotNull() & (F.size(logits) == width) & ~bad


def softmax(logits: Column) -> Column:
    """Numerically stable softmax of an array of numbers, as doubles.

    Subtracting the largest logit keeps ``exp`` finite for logits in the
    thousands.
    """
    as_double = F.transform(logits, lambda x: x.cast("double"))
    top = F.array_max(as_double)
    shifted = F.transform(as_double, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def probability_map(logits: Column, labels: Sequence[str] = LABELS) -> Column:
    """Softmax of valid logits keyed by label position; null for invalid logits."""
    keys = F.array(*[F.lit(label) for label in labels])
    return F.when(finite_logits(logits, len(labels)), F.map_from_arrays(keys, softmax(logits)))


def argmax_index(logits: Column) -> Column:
    """0-based position of the largest logit, the lowest position on ties."""
    as_double = F.transform(logits, lambda x: x.cast("double"))
    return (F.array_position(as_double, F.array_max(as_double)) - 1).cast("int")
