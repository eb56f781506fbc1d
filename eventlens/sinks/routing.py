"""Route the rows of a DataFrame to multiple named output tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import message
from eventlens.session import cached
from eventlens.sinks.tables import AppendTable, SnapshotTable


class OutcomeRouter:
    """Routes rows to one table per ``outcome`` and adds a human-readable ``message`` column.

    ``messages`` maps each outcome to its template (see ``functions.text``), and ``open_table`` opens an
    output table given its name and schema.
    """

    def __init__(
        self,
        messages: Mapping[str, str],
        schema: str,
        open_table: Callable[[str, str], AppendTable | SnapshotTable],
    ):
        self._messages = messages
        self._outputs = {
            outcome: open_table(outcome, f"{schema}, message STRING")
            for outcome in messages
        }

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        with cached(df):
            for outcome, table in self._outputs.items():
                outcome_df = df.filter(F.col("outcome") == outcome)
                table.write(
                    outcome_df.select("*", message(self._messages[outcome])), batch_id
                )

    def read(self) -> DataFrame:
        """Union all output tables, setting ``outcome`` to each row's table name and dropping ``message``."""
        outcome_dfs = (
            table.read().withColumn("outcome", F.lit(name))
            for name, table in self._outputs.items()
        )
        return reduce(DataFrame.unionByName, outcome_dfs).drop("message")
