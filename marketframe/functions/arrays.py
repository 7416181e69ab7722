"""Array expressions for feature vectors, sequences and class probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the given columns, in order, into an array of doubles."""
    return array(*(col(name).cast("double") for name in feature_cols))


def collect_ordered_list(value: Column, *order: str) -> Column:
    """Collect a group's values, including nulls, into an array sorted by the ``order`` columns."""
    return sort_array(collect_list(struct(*order, value.alias("value"))))["value"]


def left_pad(steps: Column, padding: Column, count: Column) -> Column:
    """Prepend ``count`` copies of ``padding`` to a sequence of time steps."""
    return concat(array_repeat(padding, count), steps)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def segment_means(steps: Column, n_segments: int) -> Column:
    """Return the mean vectors of ``n_segments`` evenly spaced segments covering all steps. Nulls count as 0."""

    def segment_mean(index: Column) -> Column:
        start = floor(size(steps) * index / n_segments)
        end = ceil(size(steps) * (index + 1) / n_segments)
        return aggregate(
            F.slice(steps, (start + 1).cast("int"), (end - start).cast("int")),
            transform(get(steps, 0), lambda _: lit(0.0)),
            lambda acc, step: zip_with(
                acc, step, lambda total, value: total + coalesce(value, lit(0.0))
            ),
            lambda acc: transform(acc, lambda total: total / (end - start)),
        )

    return transform(sequence(lit(0), lit(n_segments - 1)), segment_mean)


def argmax_class(probabilities: Column, classes: Sequence[str]) -> Column:
    """Return the class with the highest probability, choosing the first on ties."""
    position = array_position(probabilities, array_max(probabilities))
    return get(lit(list(classes)), position.cast("int") - 1)


def class_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``classes``, or -1 if not found."""
    return array_position(lit(list(classes)), label).cast("int") - 1


def one_hot(label: Column, classes: Column) -> Column:
    """One-hot encode ``label`` over ``classes``."""
    return transform(classes, lambda name: (name == label).cast("double"))
