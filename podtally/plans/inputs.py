"""Typed access to the tables of one data folder.

Every job below takes ``(spark, folder)`` where ``folder`` holds the Parquet
tables ``access_log``, ``csv_log``, ``prepared_events``, ``ua_rules``,
``ip_ranges`` and ``agent_shares``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.agents import AgentCatalog
from ..operators.denylist import Denylist
from ..operators.prepare import PreparedLog, parse_exchange_events, prepare_log
from ..session import configure
from ..sources.tables import read_table

# Salt shared by the prepared raw logs of one counting run.
DEFAULT_SALT = "test"
# Alias the access log needs: its request time column.
ACCESS_LOG_ALIASES = {"startedAt": "timestamp"}


class Inputs:
    """Lazily loaded tables and derived inputs of one data folder.

    The two lookup lists (rule catalog and range list) are loaded once for each
    object, so a job sees them as they are when it starts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """A table of the folder.  ``spread`` suits jobs whose per-row work
        (time parsing, validation) before the first shuffle is heavy: an input
        that arrives in fewer splits than cores is spread over them."""
        return read_table(self.spark, self.folder, name, spread=spread)

    @cached_property
    def catalog(self) -> AgentCatalog:
        return AgentCatalog.from_rules(self.table("ua_rules"))

    @cached_property
    def denylist(self) -> Denylist:
        return Denylist(self.table("ip_ranges"))

    @property
    def prepared_events(self) -> DataFrame:
        """The provider's prepared events with times parsed to instants."""
        return parse_exchange_events(self.table("prepared_events", spread=True))

    def prepare_access_log(self, *more: str, salt: str = DEFAULT_SALT) -> PreparedLog:
        """The access log prepared; ``more`` names further columns that its rows keep."""
        return prepare_log(
            self.table("access_log", spread=True), self.denylist, salt,
            aliases=ACCESS_LOG_ALIASES, keep={"eventId": "event_id"} | {name: name for name in more},
        )

    def prepare_csv_log(self, salt: str = DEFAULT_SALT) -> PreparedLog:
        return prepare_log(
            self.table("csv_log", spread=True), self.denylist, salt, keep={"RequestID": "request_id"},
        )
