"""Label rows with the names of the conditions they satisfy."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions, in argument order."""
    # Unlike array_compact, array_remove supports codegen.
    return F.array_remove(
        F.array(
            *(F.when(cond, name).otherwise("") for name, cond in conditions.items())
        ),
        "",
    )


def first_true_condition_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    (name, condition), *remaining = conditions.items()
    label = F.when(condition, name)
    for name, condition in remaining:
        label = label.when(condition, name)
    return label


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown of downstream filters on it.

    Spark would otherwise push the filter down to the scan, inlining every expression that ``value`` depends on.
    For a validation result derived from parsed text, that means parsing the text dozens of times.
    """
    return F.explode(F.array(value))
