"""Append-only streaming tables, whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from viewledger.schemas import Table
from viewledger.sources.store import Draft, Store


@dataclass(frozen=True)
class ChangeLog:
    """An append-only table of changes that are merged on read.

    `combine` must reduce any subset of rows, in any order, to an equivalent smaller set. It is applied to each batch,
    to the batches rewritten during compaction, and to all rows on read. `finish` then transforms the aggregated rows
    into the result returned to readers.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    finish: Callable[[DataFrame, Store], DataFrame] = lambda df, store: df

    def add(
        self, store: Store, changes_df: DataFrame, dates: Sequence[date] = ()
    ) -> Draft:
        """Stage a batch's changes for commit. Any `dates` are registered even if they have no rows."""
        return store.draft_addition(
            self.table, self.combine(self.table.conform(changes_df)), dates
        )

    def read(self, store: Store, dates: Iterable[date] | None = None) -> DataFrame:
        return self.finish(self.combine(store.read(self.table, dates)), store)

    def about(
        self,
        store: Store,
        df: DataFrame,
        join_keys: list[str],
        dates: Iterable[date] | None = None,
    ) -> DataFrame:
        """Return the stored changes that match `df` on `join_keys`.

        If `df` has few keys, Spark avoids shuffling the stored data.
        """
        return store.read(self.table, dates).join(
            df.select(join_keys), join_keys, "left_semi"
        )
