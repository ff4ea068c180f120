"""From raw host logs to reports in one run.

Both raw logs are prepared with one shared salt (so a listener seen by both
hosts gets one pseudonym), written as exchange files with their quarantine,
and counted together with a provider's already prepared events.  Counting takes
the prepared rows as they are, without reading their exchange files again.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from ..operators.agents import AgentCatalog
from ..operators.denylist import Denylist
from ..operators.prepare import parse_exchange_events, prepare_log
from .prepare_job import PrepareOutputs, written_log
from .report_job import count_and_report


def raw_logs_to_reports(
    spark: SparkSession,
    raw_logs: dict[str, tuple[DataFrame, dict[str, str] | None, dict[str, str] | None]],
    prepared_events: DataFrame,
    ip_ranges: DataFrame | Denylist,
    ua_rules: DataFrame | AgentCatalog,
    salt: str,
    out_dir: str,
    offset_seconds: int = 0,
) -> DataFrame:
    """Prepare each raw log (name -> (rows, aliases, kept id columns)) into
    ``out_dir/prepared/<name>``, add ``prepared_events`` (exchange rows with
    text times), count downloads over the union, write all reports to
    ``out_dir/reports`` and return the downloads."""
    root = out_dir.rstrip("/")
    denylist = ip_ranges if isinstance(ip_ranges, Denylist) else Denylist(ip_ranges)
    catalog = ua_rules if isinstance(ua_rules, AgentCatalog) else AgentCatalog.from_rules(ua_rules)
    events = parse_exchange_events(prepared_events)
    with ExitStack() as logs:
        for name, (rows, aliases, keep) in raw_logs.items():
            prepared = prepare_log(rows, denylist, salt, aliases=aliases, keep=keep)
            events = events.unionByName(logs.enter_context(written_log(prepared, PrepareOutputs.below(f"{root}/prepared/{name}"))).events)
        return count_and_report(spark, events, catalog, f"{root}/reports", offset_seconds)
