"""Declarative data quality checks (not-null, uniqueness and accepted values) for named models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from squarebook.functions.money import zero_if_null
from squarebook.operators.lookup import prefilter_by_keys

# Each partition starts its ``monotonically_increasing_id`` at a multiple of this value.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class NotNull:
    """Check that ``column`` is not null. Each null row counts as one failure."""

    column: str
    name = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that ``column`` is null or exactly matches one of ``values``. Each invalid row counts as one failure."""

    column: str
    values: tuple[str, ...]
    name = "accepted_values"

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Check that ``column`` is unique. Each duplicated non-null value counts as one failure."""

    column: str
    name = "unique"


RowCheck = NotNull | AcceptedValues
Check = RowCheck | Unique


class DataQualityError(RuntimeError):
    """Raised when a required data quality check fails."""


class ObservedChecks:
    """Collects row-level failure counts while another action reads all of ``rows``, avoiding an extra scan."""

    def __init__(self, rows: DataFrame, checks: Sequence[Check]):
        self._checks = [check for check in checks if not isinstance(check, Unique)]
        self._observation = Observation()
        is_partition_start = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        tagged_df = rows.withColumn(
            "_partition", F.when(is_partition_start, F.spark_partition_id())
        )
        partition_ids = F.collect_list("_partition").alias("partitions")
        failure_counts = F.array(
            *(F.count_if(check.fails()) for check in self._checks)
        ).alias("failures")
        self.rows = tagged_df.observe(
            self._observation, partition_ids, failure_counts
        ).drop("_partition")

    def failures(self) -> dict[Check, int]:
        """Return exact failure counts, or an empty dict if they are unreliable. Call only after reading ``rows``."""
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            # Spark drops the metrics of a plan branch that is empty at runtime.
            return {}
        # A re-executed task (e.g. after executor loss) double-counts its rows.
        is_exact = len(metrics["partitions"]) == len(set(metrics["partitions"]))
        return dict(zip(self._checks, metrics["failures"])) if is_exact else {}


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    changed_keys_df: DataFrame | None = None,
    observed: Mapping[str, ObservedChecks] | None = None,
) -> DataFrame:
    """Return one row per check with its ``failures`` count. A failing check does not affect the others.

    One scan of a model covers its row-level checks and first uniqueness check; each additional uniqueness check
    needs another scan. Checks whose failure counts were ``observed`` during an earlier read need no scan.

    ``changed_keys_df`` holds the keys written since the models last passed. Only these keys can have new duplicates,
    so uniqueness checks shuffle only their rows, both existing and new. Row-level checks always cover every row.
    """
    result_dfs = []
    for model, model_checks in checks.items():
        observed_counts = (
            observed[model].failures() if observed and model in observed else {}
        )
        row_checks = [
            check
            for check in model_checks
            if not isinstance(check, Unique) and check not in observed_counts
        ]
        unique_checks = [check for check in model_checks if isinstance(check, Unique)]
        incremental_checks = [
            check
            for check in unique_checks
            if changed_keys_df is not None and changed_keys_df.columns == [check.column]
        ]
        first_unique_check, *other_unique_checks = [
            check for check in unique_checks if check not in incremental_checks
        ] or [None]
        if observed_counts:
            failure_counts = {
                check: F.lit(count).cast("long")
                for check, count in observed_counts.items()
            }
            result_dfs.append(
                _aggregate_check_results(model, models[model].limit(0), failure_counts)
            )
        if row_checks or first_unique_check:
            result_dfs.append(
                _count_failures(model, models[model], row_checks, first_unique_check)
            )
        result_dfs += [
            _count_failures(model, models[model], [], check)
            for check in other_unique_checks
        ]
        result_dfs += [
            _count_failures(
                model, prefilter_by_keys(models[model], changed_keys_df), [], check
            )
            for check in incremental_checks
        ]
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", F.col("failures") == 0
    )


def describe_failed_checks(results_df: DataFrame) -> list[str]:
    """Return a message for each failed check in the output of :func:`run_checks`."""
    message = F.format_string(
        "%s.%s fails %s %d times", "model", "column_name", "test", "failures"
    )
    # Safe to collect: at most one row per declared check.
    return sorted(
        row[0] for row in results_df.filter("NOT passed").select(message).collect()
    )


def require(model: str, rows: DataFrame, checks: Sequence[Check]) -> None:
    """Raise :class:`DataQualityError` unless ``rows`` pass all ``checks``."""
    if failure_messages := describe_failed_checks(
        run_checks({model: rows}, {model: checks})
    ):
        raise DataQualityError("; ".join(failure_messages))


def _count_failures(
    model: str,
    rows: DataFrame,
    row_checks: Sequence[RowCheck],
    unique_check: Unique | None,
) -> DataFrame:
    failure_counts = {check: F.count_if(check.fails()) for check in row_checks}
    if unique_check:
        # Compute the row-level counts in the same aggregation as the uniqueness check.
        subtotals = [
            count.alias(f"_failures_{index}")
            for index, count in enumerate(failure_counts.values())
        ]
        rows = rows.groupBy(unique_check.column).agg(
            F.count(unique_check.column).alias("_uses"), *subtotals
        )
        failure_counts = {
            check: zero_if_null(F.sum(f"_failures_{index}"))
            for index, check in enumerate(failure_counts)
        }
        failure_counts[unique_check] = F.count_if(F.col("_uses") > 1)
    return _aggregate_check_results(model, rows, failure_counts)


def _aggregate_check_results(
    model: str, rows: DataFrame, failure_counts: Mapping[Check, Column]
) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("test"),
            count.alias("failures"),
        )
        for check, count in failure_counts.items()
    ]
    return rows.agg(F.array(*result_structs).alias("outcomes")).select(
        F.lit(model).alias("model"), F.inline("outcomes")
    )
