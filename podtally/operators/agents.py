"""User-agent labelling with the ordered rule catalog.

A user agent gets the app, device, operating system and bot flag of the first
pattern of the catalog that is found in it (case-sensitive regular-expression
search, catalog order).  An empty or all-whitespace agent is a bot; an agent
that no pattern matches is kept with every attribute ``Unknown``.

Two exact strategies are provided:

* ``expression``: the catalog becomes one ``CASE WHEN ua RLIKE p0 THEN 0 ...``
  expression plus a literal array of attributes.  It runs inside whole-stage
  code generation with each pattern compiled once per task, needs no join and
  no shuffle, and so can label any table (events, groups, agents) in place.
  It is used while the catalog has at most ``EXPRESSION_PATTERN_LIMIT``
  patterns.  The expressions are written as SQL text and parsed once:
  building a hundred-branch expression node by node through the Python API
  costs one gateway call per node.
* ``join``: for larger catalogs, the distinct agents are joined to the
  (broadcast) pattern table on ``regexp_like`` and the lowest priority wins;
  the labels are then joined back by agent.

The catalog is a lookup list of about a hundred rules that does not grow with
traffic; it is read to the driver once (size-checked) to build the expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fence import with_fenced_columns
from ..functions.keys import UNKNOWN, app_label
from ..functions.text import EDGE_WHITESPACE_CHARS, is_blank
from ..sources.catalogs import load_ua_rules

# Patterns in one CASE; longer catalogs become several that are tried in turn.
PATTERNS_PER_CASE = 500
LABEL_COLUMNS = ["app", "device", "os", "bot", "app_label"]
# Agents holding these are generic media libraries: they carry no app.
GENERIC_AGENT_MARKERS = ("okhttp", "AppleCoreMedia")
_AGENT = "_agent"


@dataclass(frozen=True)
class Pattern:
    priority: int
    rule_pos: int
    pattern_pos: int
    pattern: str
    app: str
    device: str
    os: str
    bot: bool


def _sql_literal(value) -> str:
    """A SQL literal for a Python value, escaped for the session's parser."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    text = str(value)
    spark = SparkSession.getActiveSession()
    raw = spark is not None and spark.conf.get("spark.sql.parser.escapedStringLiterals", "false") == "true"
    if not raw:
        text = text.replace("\\", "\\\\")
    return "'" + text.replace("'", "\\'") + "'"


class AgentCatalog:
    """The flattened rule catalog and the expressions built from it."""

    def __init__(self, patterns: list[Pattern], table: DataFrame, per_case: int = PATTERNS_PER_CASE):
        self.patterns = patterns
        self.table = table
        self.per_case = per_case

    @classmethod
    def from_rules(cls, ua_rules: DataFrame, per_case: int = PATTERNS_PER_CASE) -> "AgentCatalog":
        """Build from a ``ua_rules`` table (see ``load_ua_rules``), a list kept
        by hand that doesn't grow with the traffic."""
        flat = load_ua_rules(ua_rules)
        patterns = sorted((Pattern(**r.asDict()) for r in flat.collect()), key=lambda p: p.priority)
        return cls(patterns, flat, per_case)

    # expressions over a column named ``_agent`` ----------------------------
    def _first_sql(self, value: Callable[[Pattern], object], otherwise: str, patterns: list[Pattern] | None = None) -> str:
        """``value`` of the first pattern found in ``_agent``, else ``otherwise``."""
        patterns = self.patterns if patterns is None else patterns
        cases = [
            " ".join(f"WHEN {_AGENT} RLIKE {_sql_literal(p.pattern)} THEN {_sql_literal(value(p))}" for p in patterns[i : i + self.per_case])
            for i in range(0, len(patterns), self.per_case)
        ]
        return f"coalesce({', '.join([*(f'CASE {case} END' for case in cases), otherwise])})"

    def first_match(self) -> Column:
        """Priority of the first pattern found in ``_agent``; null when none."""
        return F.expr(self._first_sql(lambda p: p.priority, "CAST(NULL AS INT)"))

    def all_matches(self) -> Column:
        """Priorities of every pattern found in ``_agent``, ascending."""
        if not self.patterns:
            return F.expr("CAST(array() AS array<int>)")
        hits = ", ".join(
            f"IF({_AGENT} RLIKE {_sql_literal(p.pattern)}, {p.priority}, NULL)" for p in self.patterns
        )
        return F.expr(f"array_compact(array({hits}))")

    def rule_of_priority(self) -> Column:
        """The ``rule_pos`` of the first pattern found in ``_agent``; null
        when none matches."""
        return F.expr(self._first_sql(lambda p: p.rule_pos, "CAST(NULL AS INT)"))

    def _label_sql(self) -> str:
        """Label struct of ``_agent``.  The CASE yields only the priority and
        the attributes come from one literal array, which keeps the generated
        code small enough for whole-stage code generation."""

        def struct(app, device, os, bot):
            return "named_struct('app', {}, 'device', {}, 'os', {}, 'bot', {})".format(
                _sql_literal(app), _sql_literal(device), _sql_literal(os), _sql_literal(bot)
            )

        blank = f"btrim(coalesce({_AGENT}, ''), {_sql_literal(EDGE_WHITESPACE_CHARS)}) = ''"
        none = struct(UNKNOWN, UNKNOWN, UNKNOWN, False)
        if not self.patterns:
            return f"CASE WHEN {blank} THEN {struct(UNKNOWN, UNKNOWN, UNKNOWN, True)} ELSE {none} END"
        # 1-based index into the attribute table; the last entry is "no
        # match".  The index is never null: element_at over a literal array
        # with a null index returns an element instead of null in this Spark
        # version, so a null must not reach it.
        table = "array(" + ", ".join(struct(p.app, p.device, p.os, p.bot) for p in self.patterns) + f", {none})"
        index = self._first_sql(lambda p: p.priority + 1, str(len(self.patterns) + 1))
        return f"CASE WHEN {blank} THEN {struct(UNKNOWN, UNKNOWN, UNKNOWN, True)} ELSE element_at({table}, {index}) END"

    def label(self) -> Column:
        """The label struct (app, device, os, bot) of ``_agent``."""
        return F.expr(self._label_sql())

    def is_bot(self) -> Column:
        """Bot flag of ``_agent``.  Patterns after the last bot pattern cannot
        make an agent a bot, so the chain stops there."""
        last_bot = max((i for i, p in enumerate(self.patterns) if p.bot), default=-1)
        chain = F.expr(self._first_sql(lambda p: p.bot, "false", self.patterns[: last_bot + 1]))
        return F.when(is_blank(F.col(_AGENT)), F.lit(True)).otherwise(chain)

    # table operators ------------------------------------------------------
    def with_labels(self, df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
        """Add ``app, device, os, bot, app_label`` for the agent column
        (null agents count as ``''``)."""
        keep = [F.col(f"`{c}`") for c in df.columns if c not in LABEL_COLUMNS]
        ua = F.coalesce(F.col(ua_col), F.lit(""))
        labelled = with_fenced_columns(
            df.withColumn(_AGENT, ua), [c for c in df.columns if c not in LABEL_COLUMNS], [self.label().alias("_label")]
        )
        return labelled.select(
            *keep,
            F.col("_label.app").alias("app"),
            F.col("_label.device").alias("device"),
            F.col("_label.os").alias("os"),
            F.col("_label.bot").alias("bot"),
            app_label(F.col("_label.app"), F.col("_label.device"), F.col("_label.os")).alias("app_label"),
        )

    def drop_bots(self, df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
        """Keep rows whose agent is not a bot; null agents count as ``''``."""
        ua = F.coalesce(F.col(ua_col), F.lit(""))
        flagged = with_fenced_columns(df.withColumn(_AGENT, ua), df.columns, [self.is_bot().alias("_bot")])
        return flagged.where(~F.col("_bot")).drop("_bot")


def is_generic_agent(ua: Column) -> Column:
    """True for agents of generic media libraries (no app of their own)."""
    cond = None
    for marker in GENERIC_AGENT_MARKERS:
        c = ua.contains(marker)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def agent_counts(events: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Distinct agents with their request counts (null counts as ``''``).

    Partial aggregation keeps the shuffle to one row per agent per task even
    when one agent sends a large share of all requests."""
    return events.groupBy(F.coalesce(F.col(ua_col), F.lit("")).alias("user_agent")).agg(
        F.count(F.lit(1)).alias("events")
    )


def classify_user_agents(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """One row per distinct agent: app, device, os, bot, app_label, events."""
    labelled = catalog.with_labels(agent_counts(events))
    return labelled.select("user_agent", "app", "device", "os", "bot", "app_label", "events")


def filter_bots(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Remove requests made by bots; every other row and column is kept."""
    return catalog.drop_bots(events)


def unrecognized_user_agents(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Agents labelled neither bot nor with a known app or OS, with their
    request counts: the candidates for extending the catalog."""
    return (
        classify_user_agents(events, catalog)
        .where(~F.col("bot") & (F.col("app") == UNKNOWN) & (F.col("os") == UNKNOWN))
        .select("user_agent", "events")
    )


def unrecognized_agent_share(agent_shares: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Sampled agents (with traffic share) that the catalog does not
    recognise, with the share read as a number; repeats stay."""
    labelled = catalog.with_labels(agent_shares.withColumn("_sample_ua", F.col("user_agent")), "_sample_ua")
    return labelled.where(
        ~F.col("bot") & (F.col("app") == UNKNOWN) & (F.col("os") == UNKNOWN)
    ).select("user_agent", F.col("percent").try_cast("double").alias("percent"))


def _observed_agents(events: DataFrame) -> DataFrame:
    return agent_counts(events).where(~is_blank(F.col("user_agent"))).withColumn(_AGENT, F.col("user_agent"))


def rule_hits(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Per rule: how many distinct non-blank agents it labels (its patterns
    are their first match) and how many requests those agents made."""
    with_rule = _observed_agents(events).withColumn("rule_pos", catalog.rule_of_priority().cast("int"))
    return with_rule.where(F.col("rule_pos").isNotNull()).groupBy("rule_pos").agg(
        F.count(F.lit(1)).alias("agents"), F.sum("events").alias("events")
    )


def shadowed_rules(events: DataFrame, catalog: AgentCatalog) -> DataFrame:
    """Patterns found in some observed non-blank agent that are the first
    match for none of them, with the number of agents they are found in."""
    matches = _observed_agents(events).select(
        F.explode(catalog.all_matches()).alias("priority"), catalog.first_match().alias("first")
    )
    per_pattern = matches.groupBy("priority").agg(
        F.count(F.lit(1)).alias("agents_matched"),
        F.sum(F.when(F.col("priority") == F.col("first"), 1).otherwise(0)).alias("_wins"),
    )
    patterns = F.broadcast(catalog.table.select("priority", "rule_pos", "pattern_pos", "pattern"))
    return (
        per_pattern.where(F.col("_wins") == 0)
        .join(patterns, "priority")
        .select("rule_pos", "pattern_pos", "pattern", F.col("agents_matched").cast("long"))
    )
