"""Jobs over one data folder, each returning its result as a DataFrame.

Each function takes ``(spark, folder)``; see ``plans.inputs`` for the tables
a folder holds.  The functions only compose library operators, so each one is
also a worked example of how to call them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import agents as ag
from ..operators import audience as ad
from ..operators import audits as au
from ..operators import components as cc
from ..operators import denylist as dn
from ..operators import downloads as dl
from ..operators import learning as ml
from ..operators import lookback as lb
from ..operators import outages as ot
from ..operators import pairs as pa
from ..operators import prepare as pr
from ..operators import reconcile as rc
from ..operators import reports as rp
from ..operators import sessions as se
from ..operators import shows as sh
from ..operators import sketches as sk
from ..operators import suggestions as sg
from ..session import ensure_checkpoint_dir, new_work_dir
from ..sources import exchange as ex
from ..sources import reports as rs
from . import end_to_end as ee
from ..sources import catalogs as ct
from .inputs import ACCESS_LOG_ALIASES, DEFAULT_SALT, Inputs


# --- user agents ----------------------------------------------------------

def classify_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Label every distinct agent of the prepared events with the catalog."""
    src = Inputs(spark, folder)
    return ag.classify_user_agents(src.table("prepared_events"), src.catalog)


def filter_bots(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared events without bot requests, columns unchanged."""
    src = Inputs(spark, folder)
    return ag.filter_bots(src.table("prepared_events"), src.catalog)


def unrecognized_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agents the catalog does not recognise, with their request counts."""
    src = Inputs(spark, folder)
    return ag.unrecognized_user_agents(src.table("prepared_events"), src.catalog)


def unrecognized_agent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled agents with traffic share that the catalog does not know."""
    src = Inputs(spark, folder)
    return ag.unrecognized_agent_share(src.table("agent_shares"), src.catalog)


def rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog rule: distinct agents and requests it labels."""
    src = Inputs(spark, folder)
    return ag.rule_hits(src.table("prepared_events"), src.catalog)


def shadowed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog patterns that match observed agents but never win."""
    src = Inputs(spark, folder)
    return ag.shadowed_rules(src.table("prepared_events"), src.catalog)


# --- downloads and reports --------------------------------------------------

def _downloads(spark: SparkSession, folder: str, offset: int = 0) -> DataFrame:
    src = Inputs(spark, folder)
    return dl.downloads(src.prepared_events, src.catalog, offset)


def downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads of the prepared events, days starting at UTC midnight."""
    return _downloads(spark, folder)


def rejected_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Listener-episode-day groups that are not downloads, with the reason."""
    src = Inputs(spark, folder)
    return dl.rejected_groups(src.prepared_events, src.catalog)


def rejected_groups_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected groups per app label and reason, with events and agents."""
    src = Inputs(spark, folder)
    return dl.rejected_groups_by_app(src.prepared_events, src.catalog)


def group_verdicts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected groups per day, with their event counts."""
    src = Inputs(spark, folder)
    return dl.group_verdicts_by_day(src.prepared_events, src.catalog)


def downloads_by_show(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads per show over both raw logs and the prepared events."""
    src = Inputs(spark, folder)
    logs = src.prepare_access_log().events.unionByName(src.prepare_csv_log().events)
    return sh.downloads_by_show(logs.unionByName(src.prepared_events), src.catalog)


def show_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every two shows how many listeners they share."""
    return sh.show_audience_overlap(_downloads(spark, folder))


def related_shows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten shows that each show's listeners are most likely to enjoy."""
    return sh.related_shows(_downloads(spark, folder))


def download_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per show, the median and 90th percentile of hours from launch to download."""
    return sh.download_delay_quantiles(_downloads(spark, folder))


def episode_launch_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative downloads of each episode by days since its first one."""
    return sh.episode_launch_curve(_downloads(spark, folder))


def handoff_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode, downloads that count a play again that an app had begun."""
    return sh.handoff_double_counts(_downloads(spark, folder))


def reconcile_download_files(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads that only the host or only the analytics prefix counted."""
    src = Inputs(spark, folder)
    return rc.reconcile_downloads({"host": src.table("host_downloads"), "prefix": src.table("prefix_downloads")})


def log_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which the host's or the prefix's download file lost traffic."""
    src = Inputs(spark, folder)
    return ot.log_outages({"host": src.table("host_downloads"), "prefix": src.table("prefix_downloads")})


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's requests for an episode, divided where they pause for over 30 minutes."""
    src = Inputs(spark, folder)
    return se.listening_sessions(src.prepared_events, src.catalog)


def fixed_and_rolling_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode, downloads by UTC days and by days that begin with a listener's first request."""
    src = Inputs(spark, folder)
    return se.fixed_and_rolling_days(src.prepared_events, src.catalog)


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per show and week, how many of its new listeners came back in later weeks."""
    return ad.listener_retention(_downloads(spark, folder))


def downloads_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads and listeners of the access log by country, region and city, with totals."""
    src = Inputs(spark, folder)
    return ad.downloads_by_market(src.prepare_access_log(*ad.PLACE).events_with_kept, src.catalog)


def suggest_datacenter_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges that the datacenter list lacks and whose requests come mostly from bots."""
    src = Inputs(spark, folder)
    return sg.suggest_datacenter_ranges(src.table("access_log"), src.denylist, src.catalog)


def suggest_agent_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty words that would name the most requests by unrecognised agents."""
    src = Inputs(spark, folder)
    return sg.suggest_agent_patterns(spark, src.table("prepared_events"), src.catalog)


def downloads_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_hour(_downloads(spark, folder))


def downloads_by_episode(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_episode(_downloads(spark, folder))


def downloads_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_app(_downloads(spark, folder))


def downloads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_day(_downloads(spark, folder))


def downloads_by_episode_day(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_episode_day(_downloads(spark, folder))


def downloads_by_app_day(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_app_day(_downloads(spark, folder))


def downloads_by_user_agent(spark: SparkSession, folder: str) -> DataFrame:
    return rp.downloads_by_user_agent(_downloads(spark, folder))


def total_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return rp.total_downloads(_downloads(spark, folder))


# --- preparing raw logs -----------------------------------------------------

def prepare_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """The access log as validated, pseudonymised events (salt ``test``)."""
    return Inputs(spark, folder).prepare_access_log().events


def prepare_csv_log(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export as validated, pseudonymised events (salt ``test``)."""
    return Inputs(spark, folder).prepare_csv_log().events


def invalid_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined CSV rows: request id and first failing field."""
    rejected = Inputs(spark, folder).prepare_csv_log().rejected
    return rejected.select(F.col("request_id").cast("long").alias("request_id"), "reason")


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export with header names resolved to event fields."""
    return pr.normalize_columns(Inputs(spark, folder).table("csv_log"))


def clean_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The access log's request times parsed to UTC instants."""
    return pr.clean_timestamps(Inputs(spark, folder).table("access_log"))


def clean_byte_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export's byte-range text coerced to integers."""
    return pr.clean_byte_ranges(Inputs(spark, folder).table("csv_log"))


def pseudonymize_ip(spark: SparkSession, folder: str) -> DataFrame:
    """The access log's addresses replaced by salted hashes."""
    return pr.pseudonymize_ip(Inputs(spark, folder).table("access_log"), DEFAULT_SALT)


# --- datacenter ranges --------------------------------------------------------

def filter_ip_denylist(spark: SparkSession, folder: str) -> DataFrame:
    """Access log rows whose address is not in a datacenter range."""
    src = Inputs(spark, folder)
    return dn.filter_ip_denylist(src.table("access_log"), src.denylist, "ipAddress")


def denylist_hits_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and addresses each provider's ranges remove from the access log."""
    src = Inputs(spark, folder)
    return dn.denylist_hits_by_provider(src.table("access_log"), src.table("ip_ranges"))


def overlapping_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Datacenter ranges listed twice or overlapping others."""
    return dn.overlapping_ip_ranges(Inputs(spark, folder).table("ip_ranges"))


def load_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The datacenter range list as numeric intervals."""
    return ct.load_ip_ranges(Inputs(spark, folder).table("ip_ranges"))


def load_ua_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rule catalog as an ordered pattern table with defaults."""
    flat = ct.load_ua_rules(Inputs(spark, folder).table("ua_rules"))
    return flat.select("priority", "rule_pos", "pattern", "app", "device", "os", "bot")


# --- audits -------------------------------------------------------------------

def repeated_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids delivered more than once, and whether copies agree."""
    return au.repeated_log_rows(Inputs(spark, folder).table("access_log"))


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving each step from raw request to download."""
    src = Inputs(spark, folder)
    return au.filter_funnel(
        src.table("access_log"), src.denylist, src.catalog, DEFAULT_SALT, ACCESS_LOG_ALIASES
    )


def ip_agent_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, agents, episodes and downloads per address."""
    src = Inputs(spark, folder)
    events = src.prepared_events
    return au.ip_agent_fanout(events, dl.downloads(events, src.catalog))


def bot_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of bot requests in the prepared events."""
    src = Inputs(spark, folder)
    return au.bot_share_by_day(src.prepared_events, src.catalog)


def episode_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Episode download counts from each log source side by side."""
    src = Inputs(spark, folder)
    sources = {
        "access_log": src.prepare_access_log().events,
        "csv_log": src.prepare_csv_log().events,
        "prepared_events": src.prepared_events,
    }
    per_source = [
        rp.downloads_by_episode(dl.downloads(events, src.catalog)).select(
            F.lit(name).alias("source"), "episode_id", "downloads"
        )
        for name, events in sources.items()
    ]
    result = per_source[0]
    for other in per_source[1:]:
        result = result.unionByName(other)
    return result


# --- address-level analyses -------------------------------------------------------

def user_agent_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared event with the informative agents seen at its address
    in the previous five minutes."""
    return lb.user_agent_lookback(Inputs(spark, folder).prepared_events)


def lookback_app_hints(spark: SparkSession, folder: str) -> DataFrame:
    """For generic-library downloads, the app that requested just before."""
    src = Inputs(spark, folder)
    events = src.prepared_events
    return lb.lookback_app_hints(dl.downloads(events, src.catalog), events, src.catalog)


def user_agent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of agents sharing an address, with event-pair counts."""
    return pa.user_agent_pairs(Inputs(spark, folder).table("prepared_events"))


def top_user_agent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty agent pairs most often seen at the same address."""
    return pa.top_user_agent_pairs(pa.user_agent_pairs(Inputs(spark, folder).table("prepared_events")))


def ua_ip_components(spark: SparkSession, folder: str) -> DataFrame:
    """Agents grouped into clusters linked through shared addresses."""
    ensure_checkpoint_dir(spark)
    return cc.ua_ip_components(Inputs(spark, folder).table("prepared_events"))


# --- approximate counts -------------------------------------------------------------

def approx_daily_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated downloads per day from per-agent sketches."""
    src = Inputs(spark, folder)
    return sk.approx_daily_downloads(src.prepared_events, src.catalog)


def approx_listeners_by_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listening addresses per episode."""
    src = Inputs(spark, folder)
    return sk.approx_listeners_by_episode(dl.downloads(src.prepared_events, src.catalog))


def approx_distinct_agents_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct user agents per UTC day."""
    return sk.approx_distinct_agents_by_day(Inputs(spark, folder).prepared_events)


def approx_top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """The heaviest user agents by request share."""
    return sk.approx_top_user_agents(Inputs(spark, folder).table("prepared_events"))


# --- learned labels -----------------------------------------------------------------

def bot_agent_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Bot probabilities for unmatched and held-out agents."""
    src = Inputs(spark, folder)
    return ml.bot_agent_classifier(src.table("prepared_events"), src.catalog)


def app_guess_for_unknown_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Guessed app, device and OS for agents the catalog does not know."""
    src = Inputs(spark, folder)
    return ml.app_guess_for_unknown_agents(src.table("prepared_events"), src.catalog)


# --- files written and read back ------------------------------------------------------

def write_exchange_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared access log as exchange files; return them read back."""
    out = new_work_dir(spark, "exchange-events")
    ex.write_exchange_events(Inputs(spark, folder).prepare_access_log().events, out)
    return ex.read_exchange_events(spark, f"{out}/*.avro")


def export_show_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared access log as one folder of exchange files per show; return all read back."""
    out = new_work_dir(spark, "show-logs")
    ex.write_show_events(Inputs(spark, folder).prepare_access_log().events, out)
    return ex.read_show_events(spark, out)


def write_download_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the downloads as download files; return them read back."""
    out = new_work_dir(spark, "download-files")
    ex.write_download_files(_downloads(spark, folder), out)
    return ex.read_download_files(spark, f"{out}/downloads*")


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-episode report as one CSV file; return it parsed back."""
    path = f"{new_work_dir(spark, 'report')}/episodes.csv"
    rs.write_report_csv(spark, rp.downloads_by_episode(_downloads(spark, folder)), path)
    return rs.read_report_csv(spark, path)


def write_total_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the download total as a one-line text file; return it read back."""
    path = f"{new_work_dir(spark, 'total')}/count.txt"
    rs.write_total_text(spark, rp.total_downloads(_downloads(spark, folder)), path)
    return rs.read_total_text(spark, path)


def raw_logs_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare both raw logs (salt ``test``), add the prepared events, count
    downloads, write all outputs, and return the downloads."""
    src = Inputs(spark, folder)
    raw_logs = {
        "access_log": (src.table("access_log", spread=True), ACCESS_LOG_ALIASES, {"eventId": "event_id"}),
        "csv_log": (src.table("csv_log", spread=True), None, {"RequestID": "request_id"}),
    }
    return ee.raw_logs_to_reports(
        spark, raw_logs, src.table("prepared_events"), src.denylist, src.catalog, DEFAULT_SALT,
        new_work_dir(spark, "raw-logs-to-reports"),
    )
