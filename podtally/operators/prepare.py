"""Preparing raw host logs into exchange events.

Steps, in order: resolve header names to event fields (on the driver, from
the schema only), drop denylisted addresses, pseudonymise the address, strip
whitespace, parse request times and byte ranges, then validate.  Invalid rows
go to a quarantine table with the first failing field, never with the raw
address; with quarantine off, an invalid row fails the job.
All of it is one shuffle-free pass plus the broadcast range lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import pseudonym
from ..functions.fence import with_fenced_columns
from ..functions.numbers import WHOLE_NUMBER, outside_int32, whole_number, whole_number_invalid
from ..functions.text import snake_case, strip_whitespace
from ..functions.times import parse_instant, parse_trimmed_instant
from ..schemas import EVENT_FIELDS
from .denylist import filter_ip_denylist

# Default header aliases, applied after snake-casing.
DEFAULT_ALIASES = {
    "ipaddress": "ip",
    "ip_address": "ip",
    "encodedip": "encoded_ip",
    "useragent": "user_agent",
    "enclosureurl": "episode_id",
    "enclosure_url": "episode_id",
    "method": "http_method",
}

# Fields a raw log must provide (besides ``ip`` or ``encoded_ip``).
REQUIRED_FIELDS = ["user_agent", "http_method", "timestamp", "episode_id", "byte_range_start", "byte_range_end"]
KEPT_FIELDS = ["ip", "encoded_ip", *REQUIRED_FIELDS]
# Order in which validation names the first failing field.
VALIDATION_ORDER = ["ip", "http_method", "timestamp", "episode_id", "byte_range_start", "byte_range_end"]


class MissingFieldError(ValueError):
    """A raw log lacks a column for a required event field."""


def resolve_columns(columns: list[str], aliases: dict[str, str] | None = None) -> dict[str, list[str]]:
    """Map event fields to the raw columns that provide them, in column order.

    Each name is snake-cased and looked up once in the aliases; user aliases
    are keyed by snake-cased name and override the defaults.  Names that do
    not resolve to a kept field are dropped.  Raises ``MissingFieldError``
    before any row is read when a required field has no column."""
    table = dict(DEFAULT_ALIASES)
    for key, target in (aliases or {}).items():
        table[snake_case(key)] = target
    fields: dict[str, list[str]] = {}
    for name in columns:
        snake = snake_case(name)
        field = table.get(snake, snake)
        if field in KEPT_FIELDS:
            fields.setdefault(field, []).append(name)
    missing = [f for f in REQUIRED_FIELDS if f not in fields]
    if "ip" not in fields and "encoded_ip" not in fields:
        missing.insert(0, "ip")
    if missing:
        raise MissingFieldError(f"no column for event field(s): {', '.join(missing)}")
    return fields


def normalize_columns(raw: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename and project a raw log onto the event fields; values unchanged.

    When two columns map to one field, the first non-null in column order
    wins."""
    return raw.select(_normalized_select(raw.columns, aliases))


@dataclass
class PreparedLog:
    """Valid events and the quarantined rows of one prepare run.

    ``cleaned`` holds every non-denylisted row with its ``_reason`` (null
    when valid) and the kept id columns ``kept``; both outputs are filters of
    it."""

    events: DataFrame
    rejected: DataFrame
    cleaned: DataFrame | None = None
    kept: tuple[str, ...] = ()

    @property
    def events_with_kept(self) -> DataFrame:
        """The events with the kept columns beside them, for reports by these."""
        return self.cleaned.where(F.col("_reason").isNull()).select(*EVENT_FIELDS, *self.kept)


def split_cleaned(cleaned: DataFrame, kept: tuple[str, ...]) -> PreparedLog:
    events = cleaned.where(F.col("_reason").isNull()).select(*EVENT_FIELDS)
    rejected = cleaned.where(F.col("_reason").isNotNull()).select(*kept, F.col("_reason").alias("reason"))
    return PreparedLog(events, rejected, cleaned, kept)


def prepare_log(
    raw: DataFrame,
    ip_ranges: DataFrame | None,
    salt: str,
    aliases: dict[str, str] | None = None,
    keep: dict[str, str] | None = None,
    quarantine: bool = True,
) -> PreparedLog:
    """Prepare a raw log into exchange events (see the module docstring).

    ``keep`` maps raw columns to extra names carried into the quarantine
    table (a request id, for example); they never reach the exchange events.  The
    address column is dropped after hashing.  With ``quarantine`` off, the
    events fail the job at the first invalid row (the message names the
    failing field only) and the quarantine table is empty."""
    if not salt:
        raise ValueError("a salt is required; draw one on the driver and reuse it for every log")
    fields = resolve_columns(raw.columns, aliases)
    keep = keep or {}
    df = raw.select(
        *_normalized_select(raw.columns, aliases),
        *[F.col(f"`{src}`").alias(f"_keep_{dst}") for src, dst in keep.items()],
    )
    has_ip = "ip" in fields
    if has_ip and ip_ranges is not None:
        df = filter_ip_denylist(df, ip_ranges, "ip")
    types = {f.name: f.dataType for f in df.schema.fields}
    carried = [F.col(f"_keep_{d}").alias(d) for d in keep.values()]

    # Stage 1: hash, trim and pick each raw value once.
    ip = F.col("ip") if has_ip else F.col("encoded_ip").cast("string")
    stage1 = [
        (ip.isNull() | (ip == "")).alias("_ip_missing"),
        (pseudonym(F.col("ip"), salt) if has_ip else ip).alias("encoded_ip"),
        strip_whitespace(F.coalesce(F.col("user_agent").cast("string"), F.lit(""))).alias("user_agent"),
        strip_whitespace(F.col("http_method").cast("string")).alias("http_method"),
        strip_whitespace(F.col("episode_id").cast("string")).alias("episode_id"),
    ]
    ts_is_instant = isinstance(types["timestamp"], T.TimestampType)
    stage1.append(
        (F.col("timestamp") if ts_is_instant else strip_whitespace(F.col("timestamp").cast("string"))).alias("_ts")
    )
    for name in ("byte_range_start", "byte_range_end"):
        stage1.extend(_range_stage1(name, types[name]))
    s1 = df.select(*stage1, *carried)

    # Stage 2: parse the trimmed values.
    names = list(keep.values())
    s2 = s1.select(
        "_ip_missing", "encoded_ip", "user_agent", "http_method", "episode_id",
        (F.col("_ts") if ts_is_instant else parse_trimmed_instant(F.col("_ts"))).alias("timestamp"),
        *_range_stage2("byte_range_start", types["byte_range_start"]),
        *_range_stage2("byte_range_end", types["byte_range_end"]),
        *names,
    )

    # Stage 3: the first failing field, in validation order.
    checks = {
        "ip": F.col("_ip_missing"),
        "http_method": F.col("http_method").isNull() | (F.col("http_method") == ""),
        "timestamp": F.col("timestamp").isNull(),
        "episode_id": F.col("episode_id").isNull() | (F.col("episode_id") == ""),
        "byte_range_start": F.col("_byte_range_start_bad") | outside_int32(F.col("byte_range_start")),
        "byte_range_end": F.col("_byte_range_end_bad") | outside_int32(F.col("byte_range_end")),
    }
    reason = None
    for name in VALIDATION_ORDER:
        reason = F.when(checks[name], F.lit(name)) if reason is None else reason.when(checks[name], F.lit(name))
    cleaned = with_fenced_columns(
        s2, [], [*[F.col(c).alias(c) for c in EVENT_FIELDS], reason.alias("_reason"), *[F.col(n).alias(n) for n in names]]
    )
    if not quarantine:
        failing = F.raise_error(F.concat(F.lit("invalid log row: bad "), F.col("_reason")))
        # In a filter, so that no choice of columns leaves the check out.
        valid = F.when(F.col("_reason").isNull(), True).otherwise(failing.cast("boolean"))
        events = cleaned.where(valid).select(*EVENT_FIELDS)
        return PreparedLog(events, cleaned.limit(0).select(*names, F.col("_reason").alias("reason")))
    return split_cleaned(cleaned, tuple(names))


def _range_stage1(name: str, dtype: T.DataType) -> list[Column]:
    """Raw byte-range value: trimmed text plus an is-empty flag for text,
    the value itself otherwise."""
    col = F.col(name)
    if isinstance(dtype, T.StringType):
        return [strip_whitespace(col).alias(f"_{name}_text"), (F.coalesce(col, F.lit("")) == "").alias(f"_{name}_empty")]
    return [col.alias(f"_{name}_raw")]


def _range_stage2(name: str, dtype: T.DataType) -> list[Column]:
    """A byte-range bound as a long and whether its text is not a whole
    number.  Text: ``''`` gives null; an optional ``-`` and digits give the
    integer; anything else is invalid.  Floats are truncated."""
    if isinstance(dtype, T.StringType):
        text = F.col(f"_{name}_text")
        value = F.when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))
        bad = ~F.col(f"_{name}_empty") & ~text.rlike(WHOLE_NUMBER) | (text.rlike(WHOLE_NUMBER) & text.try_cast("long").isNull())
        return [value.alias(name), bad.alias(f"_{name}_bad")]
    raw = F.col(f"_{name}_raw")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        value = raw.try_cast("long")
        return [value.alias(name), (raw.isNotNull() & value.isNull()).alias(f"_{name}_bad")]
    return [raw.cast("long").alias(name), F.lit(False).alias(f"_{name}_bad")]


def _normalized_select(columns: list[str], aliases: dict[str, str] | None) -> list[Column]:
    fields = resolve_columns(columns, aliases)
    cols = []
    for field in KEPT_FIELDS:
        if field in fields:
            sources = [F.col(f"`{c}`") for c in fields[field]]
            cols.append((sources[0] if len(sources) == 1 else F.coalesce(*sources)).alias(field))
    return cols


def parse_exchange_events(events: DataFrame) -> DataFrame:
    """Exchange events (times as RFC 3339 text) as events with instants.

    Times that cannot be read become null; byte ranges become longs."""
    trimmed = events.select(
        "encoded_ip",
        "user_agent",
        "http_method",
        strip_whitespace(F.col("timestamp").cast("string")).alias("_ts"),
        F.col("episode_id").cast("string").alias("episode_id"),
        F.col("byte_range_start").cast("long").alias("byte_range_start"),
        F.col("byte_range_end").cast("long").alias("byte_range_end"),
    )
    others = [name for name in EVENT_FIELDS if name != "timestamp"]
    return with_fenced_columns(trimmed, others, [parse_trimmed_instant(F.col("_ts")).alias("timestamp")]).select(*EVENT_FIELDS)


def clean_timestamps(log: DataFrame, id_col: str = "eventId", time_col: str = "startedAt") -> DataFrame:
    """Each row's request time text and the UTC instant it denotes (null
    when it cannot be read)."""
    return log.select(
        F.col(id_col).alias("event_id"),
        F.col(time_col).alias("raw"),
        parse_instant(F.col(time_col)).alias("ts"),
    )


def clean_byte_ranges(log: DataFrame, id_col: str = "RequestID") -> DataFrame:
    """Textual byte-range bounds as integers, with a validity flag."""
    start, end = F.col("ByteRangeStart"), F.col("ByteRangeEnd")
    return log.select(
        F.col(id_col).cast("long").alias("request_id"),
        whole_number(start).alias("byte_range_start"),
        whole_number(end).alias("byte_range_end"),
        (~(whole_number_invalid(start) | whole_number_invalid(end))).alias("valid"),
    )


def pseudonymize_ip(log: DataFrame, salt: str, id_col: str = "eventId", ip_col: str = "ipAddress") -> DataFrame:
    """Each row's id and the salted hash of its address (no denylist)."""
    return log.select(F.col(id_col).alias("event_id"), pseudonym(F.col(ip_col), salt).alias("encoded_ip"))
