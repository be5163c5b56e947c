"""Access to the trading desk's input tables and the derived DataFrames shared by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from squarebook.operators.positions import (
    ClosedDayPolicy,
    compute_daily_positions,
    join_to_calendar,
)
from squarebook.operators.trades import get_confirmed_trades, aggregate_daily_flows
from squarebook.sources.inputs import read_input, read_partitioned_input


@dataclass(frozen=True)
class DeskInputs:
    """Lazy DataFrames over the inputs in ``data_dir``. ``stage_first`` is passed to the trade deduplication step."""

    spark: SparkSession
    data_dir: str
    stage_first: bool = False

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def blotter(self) -> DataFrame:
        """Every received version of every trade."""
        return self.table("trade_blotter")

    @cached_property
    def dated_blotter(self) -> DataFrame:
        """The blotter with its ``ingested_on`` partition column, if present, to allow partition pruning."""
        return read_partitioned_input(self.spark, self.data_dir, "trade_blotter")

    @cached_property
    def snapshot(self) -> DataFrame:
        """The official daily positions, which also serve as the calendar."""
        return self.table("daily_nop_snapshot")

    @cached_property
    def ledger(self) -> DataFrame:
        """The append-only trade events."""
        return self.table("trades_ledger")

    @cached_property
    def trades(self) -> DataFrame:
        """The confirmed trades."""
        return get_confirmed_trades(self.blotter, stage_first=self.stage_first)

    def days(self) -> DataFrame:
        """Return the calendar joined with each day's confirmed flows."""
        return join_to_calendar(aggregate_daily_flows(self.trades), self.snapshot)

    def positions(
        self, closed_day_policy: ClosedDayPolicy = ClosedDayPolicy.IGNORE
    ) -> DataFrame:
        """Return the computed daily positions alongside the official ones."""
        return compute_daily_positions(self.trades, self.snapshot, closed_day_policy)
