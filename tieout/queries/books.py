"""Raw and validated views of the tables in a folder, shared by the queries."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tieout.domain import FEED, LEDGER
from tieout.operators import matching
from tieout.operators.validation import valid_rows
from tieout.sources.tables import read_table

# End date of the reporting period used by the built-in queries.
PERIOD_END = date(2026, 6, 30)


class Books:
    """Lazy views of the tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read the named table as stored."""
        return read_table(self.spark, self.folder, name)

    @cached_property
    def ledger(self) -> DataFrame:
        """The raw ledger rows."""
        return self.table("ledger_entries")

    @cached_property
    def feed(self) -> DataFrame:
        """The raw bank rows."""
        return self.table("bank_records")

    @cached_property
    def legs(self) -> DataFrame:
        """The valid, typed ledger rows."""
        return valid_rows(self.ledger, LEDGER)

    @cached_property
    def records(self) -> DataFrame:
        """The valid, typed bank rows."""
        return valid_rows(self.feed, FEED)

    @property
    def sides(self) -> tuple[DataFrame, DataFrame]:
        """Both sides of the reconciliation, as `(legs, records)`."""
        return self.legs, self.records

    def sides_where(self, condition: Column) -> tuple[DataFrame, DataFrame]:
        """Return the legs and records that satisfy a condition on `received_at`.

        The filter is applied first because validation is more expensive.
        """
        ledger = self.ledger.filter(condition)
        feed = self.feed.filter(condition)
        return valid_rows(ledger, LEDGER), valid_rows(feed, FEED)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The outcome of every key. Invalid rows are excluded and broken transactions are kept."""
        return matching.outcomes(*self.sides)
