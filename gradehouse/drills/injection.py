"""Deterministic fault injection into pseudorandomly sampled rows.

Each random value is a hash of the seed and the row key. This requires no shuffle and selects the same rows
regardless of partitioning or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gradehouse.functions.columns import first_match

DEFAULT_SEED = 2024

_RESOLUTION = 10**9


@dataclass(frozen=True)
class RowRandomiser:
    """Generates deterministic pseudorandom values per row. Values drawn with different labels are independent."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def below(self, upper_bound: int, label: str) -> Column:
        """Return a pseudorandom integer in [0, `upper_bound`)."""
        return pmod(
            xxhash64(lit(f"{self.seed}:{label}"), *self.key), lit(upper_bound)
        ).cast("int")

    def one_of(self, label: str, *choices: Column | str | int) -> Column:
        return get(array(*map(lit, choices)), self.below(len(choices), label))


@dataclass(frozen=True)
class Fault:
    """A type of data corruption, applied to `eligible` rows with probability `rate`.

    `changes` maps columns to new values; only the first column is reported. `copies` is the number of times
    the row is written. `watched_by` holds the type and columns of the quality rule expected to detect the
    fault, and `mended_by` is the pipeline stage that corrects it.
    """

    name: str
    rate: float
    changes: Mapping[str, Column] = field(default_factory=dict)
    eligible: Column | bool = True
    copies: int = 1
    watched_by: tuple[str, str] | None = None
    mended_by: str | None = None


@dataclass(frozen=True)
class FaultScenario:
    """The faults to inject into one dataset, whose rows are identified by the `key` columns."""

    dataset: str
    key: tuple[str, ...]
    catalogue: Callable[[RowRandomiser], Sequence[Fault]]


class FaultInjection:
    """Applies a fault scenario to a DataFrame. Faults share one random draw per row, so a row gets at most one."""

    def __init__(
        self, scenario: FaultScenario, rows: DataFrame, seed: int = DEFAULT_SEED
    ):
        rng = RowRandomiser(scenario.key, seed)
        self.drill = scenario
        self.rows = rows
        self.faults = scenario.catalogue(rng)
        random_value = rng.below(_RESOLUTION, "fault")
        bounds = accumulate(round(fault.rate * _RESOLUTION) for fault in self.faults)
        fault_names = [when(lit(fault.eligible), fault.name) for fault in self.faults]
        self._marked = rows.withColumn(
            "fault",
            first_match(zip((random_value < bound for bound in bounds), fault_names)),
        )
        self._copies = _value_by_fault(
            {fault.name: lit(fault.copies) for fault in self.faults}, lit(1)
        )

    def damaged(self) -> DataFrame:
        """Return the rows with faults applied, preserving the input columns and types."""
        column_names = {name for fault in self.faults for name in fault.changes}
        corrupted_columns = {
            name: _value_by_fault(
                {
                    fault.name: fault.changes[name]
                    for fault in self.faults
                    if name in fault.changes
                },
                col(name),
            ).cast(self.rows.schema[name].dataType)
            for name in column_names
        }
        copy_index = explode(sequence(lit(1), self._copies))
        return (
            self._marked.withColumns(corrupted_columns)
            .withColumn("_copy", copy_index)
            .select(*self.rows.columns)
        )

    def edits(self) -> DataFrame:
        """Return each affected row's key, `changes` (a map of column name to variant) and number of `copies`."""

        def build_changes_map(fault: Fault) -> Column:
            entries = (
                part
                for name, value in fault.changes.items()
                for part in (lit(name), value.cast("variant"))
            )
            return create_map(*entries).cast("map<string, variant>")

        changes_col = _value_by_fault(
            {fault.name: build_changes_map(fault) for fault in self.faults}
        ).alias("changes")
        return self._marked.dropna(subset="fault").select(
            *self.drill.key, changes_col, self._copies.alias("copies")
        )

    def report(self) -> DataFrame:
        """Return each row's key with its fault and the reported column's old and new values (null if unaffected).

        Amounts are reported as integers, with missing amounts as 0.
        """
        dtypes = dict(self.rows.dtypes)
        reported = {
            fault.name: next(iter(fault.changes.items()))
            for fault in self.faults
            if fault.changes
        }

        def format_value(name: str, value: Column) -> Column:
            return (
                coalesce(value.cast("bigint"), lit(0))
                if dtypes[name] == "double"
                else value
            ).cast("string")

        old = _value_by_fault(
            {
                fault: format_value(name, col(name))
                for fault, (name, _) in reported.items()
            }
        )
        new = _value_by_fault(
            {
                fault: format_value(name, new.cast(dtypes[name]))
                for fault, (name, new) in reported.items()
            }
        )
        return self._marked.select(
            *self.drill.key, "fault", old.alias("old_value"), new.alias("new_value")
        )

    def hits(self) -> DataFrame:
        """Count affected rows per fault. Unaffected rows are counted under a null `fault`."""
        return self._marked.groupBy("fault").agg(count("*").alias("rows_hit"))


def _value_by_fault(
    values: Mapping[str, Column], default: Column | None = None
) -> Column:
    return first_match(
        (col("fault") == name, value) for name, value in values.items()
    ).otherwise(default)
