"""Row counts collected as observed metrics while a job runs, avoiding a separate pass."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit


class RowCounters:
    """Named row counters attached to points in a query plan. Read them after the plan has executed.

    Counters in the final stage are exact. Counters before a shuffle double-count rows recomputed after an
    executor is lost, so use them for logs and metrics only, not for control flow.
    """

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def watch(self, df: DataFrame, /, **conditions: Column | bool) -> DataFrame:
        """Return `df` with one counter attached per keyword, counting the rows that match its condition."""
        observation = Observation()
        self._observations.update(dict.fromkeys(conditions, observation))
        counters = [
            count_if(lit(condition)).alias(name)
            for name, condition in conditions.items()
        ]
        return df.observe(observation, *counters)

    def __getitem__(self, name: str) -> int:
        try:
            return self._observations[name].get.get(name) or 0
        except Py4JJavaError as error:
            # Spark prunes empty plan branches along with their observations; reading one then fails an assertion.
            if error.java_exception.getClass().getName() != "java.lang.AssertionError":
                raise
            return 0

    def counts(self) -> dict[str, int]:
        return {name: self[name] for name in self._observations}
