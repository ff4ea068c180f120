"""Independent SQL statements of job results, for testing.

Each constant states, in DuckDB SQL over the tables of a data folder
registered as views under their names, what the job of the same name
returns.  They share no code with the Spark jobs (only common SQL fragments
among themselves), so agreement between the two is evidence that both follow
the specification."""

from __future__ import annotations

# Rule catalog flattened to one row per non-null pattern, in catalog order.
_RULES = """
rules AS (
  SELECT r.rule_pos, s.i - 1 AS pattern_pos, r.user_agents[s.i] AS pattern,
         coalesce(r.app, 'Unknown') AS app, coalesce(r.device, 'Unknown') AS device,
         coalesce(r.os, 'Unknown') AS os, coalesce(r.bot, false) AS bot
  FROM ua_rules r, (SELECT unnest(range(1, 10000)) AS i) s
  WHERE s.i <= len(r.user_agents) AND r.user_agents[s.i] IS NOT NULL
)"""

# First-match labels of every distinct agent of table {events}.
_LABELS = _RULES + """,
agents AS (SELECT DISTINCT coalesce(user_agent, '') AS user_agent FROM {events}),
firsts AS (
  SELECT a.user_agent,
         arg_min(struct_pack(rule_pos := r.rule_pos, app := r.app, device := r.device, os := r.os, bot := r.bot),
                 r.rule_pos * 100000 + r.pattern_pos) AS m
  FROM agents a JOIN rules r ON regexp_matches(a.user_agent, r.pattern)
  GROUP BY a.user_agent
),
labels AS (
  SELECT a.user_agent, f.m.rule_pos AS rule_pos,
         regexp_full_match(a.user_agent, '[ \\t\\n\\r\\f\\v]*') AS blank,
         CASE WHEN regexp_full_match(a.user_agent, '[ \\t\\n\\r\\f\\v]*') THEN true ELSE coalesce(f.m.bot, false) END AS bot,
         CASE WHEN regexp_full_match(a.user_agent, '[ \\t\\n\\r\\f\\v]*') OR f.m IS NULL THEN 'Unknown' ELSE f.m.app END AS app,
         CASE WHEN regexp_full_match(a.user_agent, '[ \\t\\n\\r\\f\\v]*') OR f.m IS NULL THEN 'Unknown' ELSE f.m.device END AS device,
         CASE WHEN regexp_full_match(a.user_agent, '[ \\t\\n\\r\\f\\v]*') OR f.m IS NULL THEN 'Unknown' ELSE f.m.os END AS os
  FROM agents a LEFT JOIN firsts f USING (user_agent)
)"""

# Prepared events with times as UTC instants (naive timestamps in UTC).
_EVENTS = """
ev AS (
  SELECT encoded_ip, coalesce(user_agent, '') AS user_agent, http_method, episode_id,
         byte_range_start, byte_range_end,
         timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) AS ts
  FROM prepared_events
)"""

# Listener-episode-day groups (offset 0) with their verdict, bots removed.
_GROUPS = "WITH " + _EVENTS + "," + _LABELS.format(events="ev") + """,
grp AS (
  SELECT e.encoded_ip, e.user_agent, e.episode_id,
         time_bucket(INTERVAL 1 DAY, e.ts) AS window_start,
         min(e.ts) AS timestamp, count(*) AS events,
         bool_or(lower(e.http_method) = 'get') AS has_get,
         bool_or(lower(e.http_method) = 'get' AND (coalesce(e.byte_range_end, 0) = 0 OR
                 (e.byte_range_end <> 1 AND e.byte_range_end IS DISTINCT FROM e.byte_range_start))) AS accepted
  FROM ev e
  WHERE e.encoded_ip IS NOT NULL AND e.episode_id IS NOT NULL AND e.ts IS NOT NULL
  GROUP BY ALL
),
kept AS (
  SELECT g.*, md5(g.encoded_ip || '^' || g.user_agent || '^' || g.episode_id) AS id,
         CASE WHEN l.app <> 'Unknown' THEN l.app ELSE l.device || '.' || l.os END AS app
  FROM grp g JOIN labels l USING (user_agent)
  WHERE NOT l.bot
),
dl AS (
  SELECT id, encoded_ip, user_agent, episode_id, timestamp, window_start, app FROM kept WHERE accepted
)"""

DOWNLOADS = _GROUPS + "\nSELECT * FROM dl"

REJECTED_GROUPS = _GROUPS + """
SELECT id, encoded_ip, user_agent, episode_id, window_start, events,
       CASE WHEN has_get THEN 'no_bytes' ELSE 'no_get' END AS reason
FROM kept WHERE NOT accepted"""

REJECTED_GROUPS_BY_APP = _GROUPS + """
SELECT app, CASE WHEN has_get THEN 'no_bytes' ELSE 'no_get' END AS reason,
       count(*) AS groups, sum(events) AS events, count(DISTINCT user_agent) AS user_agents
FROM kept WHERE NOT accepted GROUP BY ALL"""

GROUP_VERDICTS_BY_DAY = _GROUPS + """
SELECT window_start,
       CASE WHEN accepted THEN 'accepted' WHEN has_get THEN 'no_bytes' ELSE 'no_get' END AS verdict,
       count(*) AS groups, sum(events) AS events
FROM kept GROUP BY ALL"""

TOTAL_DOWNLOADS = _GROUPS + "\nSELECT count(*) AS downloads FROM dl"

DOWNLOADS_BY_HOUR = _GROUPS + "\nSELECT date_trunc('hour', timestamp) AS hour, count(*) AS downloads FROM dl GROUP BY ALL"

DOWNLOADS_BY_EPISODE = _GROUPS + "\nSELECT episode_id, count(*) AS downloads FROM dl GROUP BY ALL"

DOWNLOADS_BY_APP = _GROUPS + "\nSELECT app, count(*) AS downloads FROM dl GROUP BY ALL"

DOWNLOADS_BY_EPISODE_DAY = _GROUPS + "\nSELECT episode_id, window_start, count(*) AS downloads FROM dl GROUP BY ALL"

CLASSIFY_USER_AGENTS = "WITH " + _LABELS.format(events="prepared_events") + """
SELECT l.user_agent, l.app, l.device, l.os, l.bot,
       CASE WHEN l.app <> 'Unknown' THEN l.app ELSE l.device || '.' || l.os END AS app_label,
       (SELECT count(*) FROM prepared_events p WHERE coalesce(p.user_agent, '') = l.user_agent) AS events
FROM labels l"""

RULE_HITS = "WITH " + _LABELS.format(events="prepared_events") + """,
counts AS (SELECT coalesce(user_agent, '') AS user_agent, count(*) AS n FROM prepared_events GROUP BY 1)
SELECT l.rule_pos, count(*) AS agents, sum(c.n) AS events
FROM labels l JOIN counts c USING (user_agent)
WHERE NOT l.blank AND l.rule_pos IS NOT NULL
GROUP BY l.rule_pos"""

USER_AGENT_PAIRS = """
WITH n AS (SELECT encoded_ip, user_agent, count(*) AS n FROM prepared_events GROUP BY ALL)
SELECT a.user_agent AS user_agent_a, b.user_agent AS user_agent_b, sum(a.n * b.n) AS pairs
FROM n a JOIN n b ON a.encoded_ip = b.encoded_ip AND a.user_agent <> b.user_agent
GROUP BY ALL"""

PSEUDONYMIZE_IP = """
SELECT eventId AS event_id,
       CASE WHEN ipAddress IS NULL OR ipAddress = '' THEN NULL ELSE md5(ipAddress || '|test') END AS encoded_ip
FROM access_log"""

# Dotted-quad addresses as numbers (null for anything else).
_QUAD = "'(0|[1-9][0-9]{0,2})\\.(0|[1-9][0-9]{0,2})\\.(0|[1-9][0-9]{0,2})\\.(0|[1-9][0-9]{0,2})'"


def _quad_number(col: str) -> str:
    parts = [f"CAST(string_split({col}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    return (
        f"(CASE WHEN regexp_full_match(coalesce({col}, ''), {_QUAD}) AND {ok} "
        f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END)"
    )


LOAD_IP_RANGES = f"""
SELECT * FROM (
  SELECT range_start, range_end, {_quad_number('range_start')} AS lo, {_quad_number('range_end')} AS hi, provider
  FROM ip_ranges) r
WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi"""

FILTER_IP_DENYLIST = f"""
WITH r AS ({LOAD_IP_RANGES}),
a AS (SELECT *, {_quad_number('ipAddress')} AS n FROM access_log)
SELECT * EXCLUDE (n) FROM a
WHERE n IS NULL OR NOT EXISTS (SELECT 1 FROM r WHERE a.n BETWEEN r.lo AND r.hi)"""

DENYLIST_HITS_BY_PROVIDER = f"""
WITH r AS ({LOAD_IP_RANGES}),
a AS (SELECT row_number() OVER () AS rid, ipAddress, {_quad_number('ipAddress')} AS n FROM access_log),
hits AS (SELECT DISTINCT a.rid, a.ipAddress, r.provider FROM a JOIN r ON a.n BETWEEN r.lo AND r.hi)
SELECT provider, count(*) AS rows, count(DISTINCT ipAddress) AS distinct_ips FROM hits GROUP BY provider"""

CLEAN_BYTE_RANGES = """
WITH t AS (
  SELECT RequestID, ByteRangeStart AS s, ByteRangeEnd AS e,
         trim(ByteRangeStart, ' \t\n\r' || chr(12) || chr(11)) AS ts_, trim(ByteRangeEnd, ' \t\n\r' || chr(12) || chr(11)) AS te_
  FROM csv_log)
SELECT RequestID AS request_id,
       CASE WHEN regexp_full_match(ts_, '-?[0-9]+') THEN try_cast(ts_ AS BIGINT) END AS byte_range_start,
       CASE WHEN regexp_full_match(te_, '-?[0-9]+') THEN try_cast(te_ AS BIGINT) END AS byte_range_end,
       (s = '' OR regexp_full_match(ts_, '-?[0-9]+')) AND (e = '' OR regexp_full_match(te_, '-?[0-9]+')) AS valid
FROM t"""

# Request-time text: date, date-time with optional fraction and zone, or Unix
# seconds; the instant is assembled from its parts.
CLEAN_TIMESTAMPS = """
WITH t AS (SELECT eventId, startedAt, trim(startedAt, ' \t\n\r' || chr(12) || chr(11)) AS s FROM access_log),
p AS (
  SELECT *,
    regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}') AS is_date,
    regexp_full_match(s, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})?') AS is_dt,
    regexp_full_match(s, '\\d+') AS is_epoch
  FROM t),
q AS (
  SELECT *,
    try_strptime(substr(s, 1, 19), '%Y-%m-%dT%H:%M:%S') AS base,
    regexp_extract(s, '\\.(\\d{1,9})', 1) AS frac,
    regexp_extract(s, '([+-])(\\d{2}):(\\d{2})$', ['sign', 'hh', 'mm']) AS z
  FROM p)
SELECT eventId AS event_id, startedAt AS raw,
  CASE
    WHEN is_date THEN CAST(try_strptime(s, '%Y-%m-%d') AS TIMESTAMP)
    WHEN is_dt AND base IS NOT NULL THEN
      base + to_microseconds(TRY_CAST(CASE WHEN frac = '' THEN '0' ELSE rpad(substr(frac, 1, 6), 6, '0') END AS BIGINT))
           - CASE WHEN z.sign = '' THEN INTERVAL 0 MINUTE
                  ELSE to_minutes(CAST((TRY_CAST(z.hh AS INT) * 60 + TRY_CAST(z.mm AS INT)) * (CASE WHEN z.sign = '-' THEN -1 ELSE 1 END) AS BIGINT)) END
    WHEN is_epoch THEN CAST(to_timestamp(TRY_CAST(s AS BIGINT)) AT TIME ZONE 'UTC' AS TIMESTAMP)
  END AS ts
FROM q"""

REPEATED_LOG_ROWS = """
SELECT eventId AS event_id, count(*) AS copies, count(DISTINCT (city, isByteRangeRequest, byteRangeEnd, protocol,
       referrer, country, region, longitude, byteRangeStart, userAgent, latitude, startedAt, enclosureUrl, ipAddress,
       method)) = 1 AS identical
FROM access_log WHERE eventId IS NOT NULL GROUP BY eventId HAVING count(*) > 1"""

BOT_SHARE_BY_DAY = "WITH " + _EVENTS + "," + _LABELS.format(events="ev") + """
SELECT date_trunc('day', e.ts) AS day, count(*) AS events,
       sum(CASE WHEN l.bot THEN 1 ELSE 0 END) AS bot_events,
       sum(CASE WHEN l.bot THEN 1 ELSE 0 END) / count(*) AS bot_share
FROM ev e JOIN labels l USING (user_agent)
WHERE e.ts IS NOT NULL GROUP BY ALL"""


_WS = "' \t\n\r' || chr(12) || chr(11)"


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


def _instant(col: str) -> str:
    """DuckDB expression for the request-time grammar: date; date-time with
    1-9 fraction digits (kept to the microsecond) and optional zone (none is
    UTC); or Unix seconds."""
    s = _trim(col)
    base = f"try_strptime(substr({s}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    frac = f"regexp_extract({s}, '\\.(\\d{{1,9}})', 1)"
    micros = f"TRY_CAST(CASE WHEN {frac} = '' THEN '0' ELSE rpad(substr({frac}, 1, 6), 6, '0') END AS BIGINT)"
    zone = "'([+-])(\\d{2}):(\\d{2})$'"
    sign = f"regexp_extract({s}, {zone}, 1)"
    hh = f"TRY_CAST(regexp_extract({s}, {zone}, 2) AS BIGINT)"
    mm = f"TRY_CAST(regexp_extract({s}, {zone}, 3) AS BIGINT)"
    minutes = f"(CASE WHEN {sign} = '' THEN 0 ELSE ({hh} * 60 + {mm}) * (CASE WHEN {sign} = '-' THEN -1 ELSE 1 END) END)"
    dt_shape = "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})?'"
    epoch = f"TRY_CAST({s} AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({s}, {dt_shape}) AND {base} IS NOT NULL "
        f"THEN {base} + to_microseconds({micros}) - to_minutes({minutes}) "
        f"WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS TIMESTAMP) "
        f"WHEN regexp_full_match({s}, '\\d+') AND {epoch} BETWEEN -62135596800 AND 253402300799 "
        f"THEN CAST(to_timestamp({epoch}) AT TIME ZONE 'UTC' AS TIMESTAMP) END)"
    )


def _whole(col: str) -> str:
    t = _trim(col)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _whole_bad(col: str) -> str:
    return f"({col} <> '' AND {_whole(col)} IS NULL)"


def _int32_bad(value: str) -> str:
    return f"({value} IS NOT NULL AND {value} NOT BETWEEN -2147483648 AND 2147483647)"


def _prepared(table: str, ip: str, agent: str, method: str, time: str, url: str,
              start_value: str, end_value: str, start_bad: str, end_bad: str, keep: str) -> str:
    """Rows of a raw log after the denylist, with cleaned fields and reason."""
    return f"""
r AS ({LOAD_IP_RANGES}),
a AS (
  SELECT {keep} AS kept, {ip} AS ip, {_quad_number(ip)} AS n,
         {_trim(f"coalesce({agent}, '')")} AS user_agent, {_trim(method)} AS http_method,
         {_instant(time)} AS timestamp, {_trim(f"CAST({url} AS VARCHAR)")} AS episode_id,
         {start_value} AS byte_range_start, {end_value} AS byte_range_end,
         {start_bad} AS start_bad, {end_bad} AS end_bad
  FROM {table}),
v AS (SELECT * FROM a WHERE n IS NULL OR NOT EXISTS (SELECT 1 FROM r WHERE a.n BETWEEN r.lo AND r.hi)),
c AS (
  SELECT *, CASE
      WHEN ip IS NULL OR ip = '' THEN 'ip'
      WHEN http_method IS NULL OR http_method = '' THEN 'http_method'
      WHEN timestamp IS NULL THEN 'timestamp'
      WHEN episode_id IS NULL OR episode_id = '' THEN 'episode_id'
      WHEN start_bad OR {_int32_bad('byte_range_start')} THEN 'byte_range_start'
      WHEN end_bad OR {_int32_bad('byte_range_end')} THEN 'byte_range_end'
    END AS reason
  FROM v)"""


_ACCESS = _prepared("access_log", "ipAddress", "userAgent", "method", "startedAt", "enclosureUrl",
                    "byteRangeStart", "byteRangeEnd", "false", "false", "eventId")
_CSV = _prepared("csv_log", "IPAddress", "UserAgent", "HTTPMethod", "Timestamp", "EnclosureURL",
                 _whole("ByteRangeStart"), _whole("ByteRangeEnd"), _whole_bad("ByteRangeStart"),
                 _whole_bad("ByteRangeEnd"), "RequestID")
_EVENT_OUT = """md5(ip || '|test') AS encoded_ip, user_agent, http_method, timestamp, episode_id,
       byte_range_start, byte_range_end"""

PREPARE_ACCESS_LOG = f"WITH {_ACCESS}\nSELECT {_EVENT_OUT} FROM c WHERE reason IS NULL"
PREPARE_CSV_LOG = f"WITH {_CSV}\nSELECT {_EVENT_OUT} FROM c WHERE reason IS NULL"
INVALID_LOG_ROWS = f"WITH {_CSV}\nSELECT kept AS request_id, reason FROM c WHERE reason IS NOT NULL"

USER_AGENT_LOOKBACK = """
WITH e AS (
  SELECT encoded_ip, user_agent, http_method, timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) AS timestamp,
         episode_id, CAST(byte_range_start AS BIGINT) AS byte_range_start, CAST(byte_range_end AS BIGINT) AS byte_range_end
  FROM prepared_events),
t AS (SELECT *, CAST(floor(epoch(timestamp)) AS BIGINT) AS u FROM e WHERE timestamp IS NOT NULL)
SELECT x.encoded_ip, x.user_agent, x.http_method, x.timestamp, x.episode_id, x.byte_range_start, x.byte_range_end,
       coalesce((SELECT list(struct_pack(user_agent := y.user_agent, unix := y.u) ORDER BY y.u DESC)
                 FROM t y
                 WHERE y.encoded_ip = x.encoded_ip AND y.user_agent IS DISTINCT FROM x.user_agent
                   AND NOT contains(y.user_agent, 'okhttp') AND NOT contains(y.user_agent, 'AppleCoreMedia')
                   AND y.u > x.u - 300 AND y.u < x.u), []) AS ip_user_agents
FROM t x"""

TOP_USER_AGENT_PAIRS = f"""
WITH p AS ({USER_AGENT_PAIRS})
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, user_agent_a, user_agent_b) AS INT) AS rank, *
FROM p WHERE user_agent_a < user_agent_b
ORDER BY pairs DESC, user_agent_a, user_agent_b LIMIT 20"""

IP_AGENT_FANOUT = _GROUPS + """,
per_ip AS (
  SELECT encoded_ip, count(*) AS events, count(DISTINCT coalesce(user_agent, '')) AS agents,
         count(DISTINCT episode_id) AS episodes
  FROM prepared_events WHERE encoded_ip IS NOT NULL GROUP BY encoded_ip)
SELECT p.*, coalesce((SELECT count(*) FROM dl WHERE dl.encoded_ip = p.encoded_ip), 0) AS downloads FROM per_ip p"""


DOWNLOADS_BY_USER_AGENT = _GROUPS + "\nSELECT user_agent, count(*) AS downloads FROM dl GROUP BY ALL"
DOWNLOADS_BY_DAY = _GROUPS + "\nSELECT window_start, count(*) AS downloads FROM dl GROUP BY ALL"
DOWNLOADS_BY_APP_DAY = _GROUPS + "\nSELECT app, window_start, count(*) AS downloads FROM dl GROUP BY ALL"

FILTER_BOTS = "WITH " + _LABELS.format(events="prepared_events") + """
SELECT p.* FROM prepared_events p JOIN labels l ON coalesce(p.user_agent, '') = l.user_agent WHERE NOT l.bot"""

UNRECOGNIZED_USER_AGENTS = "WITH " + _LABELS.format(events="prepared_events") + """
SELECT l.user_agent, count(*) AS events
FROM labels l JOIN prepared_events p ON coalesce(p.user_agent, '') = l.user_agent
WHERE NOT l.bot AND l.app = 'Unknown' AND l.os = 'Unknown' GROUP BY l.user_agent"""

UNRECOGNIZED_AGENT_SHARE = "WITH " + _LABELS.format(events="agent_shares") + """
SELECT s.user_agent, TRY_CAST(s.percent AS DOUBLE) AS percent
FROM agent_shares s JOIN labels l ON coalesce(s.user_agent, '') = l.user_agent
WHERE NOT l.bot AND l.app = 'Unknown' AND l.os = 'Unknown'"""

LOAD_UA_RULES = "WITH " + _RULES + """
SELECT CAST(row_number() OVER (ORDER BY rule_pos, pattern_pos) - 1 AS INT) AS priority, rule_pos, pattern,
       app, device, os, bot
FROM rules"""

SHADOWED_RULES = "WITH " + _RULES + """,
agents AS (SELECT DISTINCT coalesce(user_agent, '') AS user_agent FROM prepared_events
           WHERE NOT regexp_full_match(coalesce(user_agent, ''), '[ \\t\\n\\r\\f\\v]*')),
hits AS (SELECT a.user_agent, r.rule_pos, r.pattern_pos, r.pattern,
                row_number() OVER (PARTITION BY a.user_agent ORDER BY r.rule_pos, r.pattern_pos) AS k
         FROM agents a JOIN rules r ON regexp_matches(a.user_agent, r.pattern))
SELECT rule_pos, CAST(pattern_pos AS INT) AS pattern_pos, pattern, count(*) AS agents_matched
FROM hits GROUP BY rule_pos, pattern_pos, pattern HAVING sum(CASE WHEN k = 1 THEN 1 ELSE 0 END) = 0"""

OVERLAPPING_IP_RANGES = f"""
WITH v AS ({LOAD_IP_RANGES}),
d AS (SELECT range_start, range_end, provider, lo, hi, count(*) AS copies FROM v GROUP BY ALL),
o AS (SELECT a.range_start, a.range_end, a.provider, count(*) AS overlaps
      FROM d a JOIN d b ON (a.range_start, a.range_end, a.provider) <> (b.range_start, b.range_end, b.provider)
                       AND a.lo <= b.hi AND b.lo <= a.hi
      GROUP BY ALL)
SELECT d.range_start, d.range_end, d.provider, d.copies, coalesce(o.overlaps, 0) AS overlaps
FROM d LEFT JOIN o USING (range_start, range_end, provider)
WHERE d.copies > 1 OR coalesce(o.overlaps, 0) > 0"""

NORMALIZE_COLUMNS = """
SELECT IPAddress AS ip, UserAgent AS user_agent, HTTPMethod AS http_method, Timestamp AS timestamp,
       EnclosureURL AS episode_id, ByteRangeStart AS byte_range_start, ByteRangeEnd AS byte_range_end
FROM csv_log"""

LOOKBACK_APP_HINTS = _GROUPS + """,
t AS (SELECT encoded_ip, user_agent, CAST(floor(epoch(ts)) AS BIGINT) AS u FROM ev WHERE ts IS NOT NULL),
g AS (SELECT *, CAST(floor(epoch(timestamp)) AS BIGINT) AS u FROM dl
      WHERE contains(user_agent, 'AppleCoreMedia') OR contains(user_agent, 'okhttp')),
h AS (SELECT g.id, g.window_start, g.user_agent, g.app,
             (SELECT y.user_agent FROM t y
              WHERE y.encoded_ip = g.encoded_ip AND y.user_agent <> g.user_agent
                AND NOT contains(y.user_agent, 'okhttp') AND NOT contains(y.user_agent, 'AppleCoreMedia')
                AND y.u > g.u - 300 AND y.u < g.u
              ORDER BY y.u DESC, y.user_agent LIMIT 1) AS hint_user_agent
      FROM g)
SELECT h.*, CASE WHEN l.app <> 'Unknown' THEN l.app ELSE l.device || '.' || l.os END AS hint_app
FROM h LEFT JOIN labels l ON l.user_agent = h.hint_user_agent"""


EPISODE_LAUNCH_CURVE = _GROUPS + """,
d AS (SELECT episode_id, window_start, count(*) AS downloads FROM dl GROUP BY ALL)
SELECT episode_id, date_diff('day', (SELECT min(window_start) FROM d f WHERE f.episode_id = d.episode_id), window_start) AS day_number,
       downloads, (SELECT sum(downloads) FROM d b WHERE b.episode_id = d.episode_id AND b.window_start <= d.window_start) AS cumulative
FROM d"""

HANDOFF_DOUBLE_COUNTS = _GROUPS + """,
d AS (SELECT *, CAST(floor(epoch(timestamp)) AS BIGINT) AS t,
             contains(user_agent, 'AppleCoreMedia') OR contains(user_agent, 'okhttp') AS generic FROM dl),
h AS (SELECT d.episode_id, d.generic AND EXISTS (
        SELECT 1 FROM d y WHERE NOT y.generic AND y.encoded_ip = d.encoded_ip AND y.episode_id = d.episode_id
                            AND y.t > d.t - 300 AND y.t < d.t) AS handoff FROM d)
SELECT episode_id, count(*) AS downloads, count(*) FILTER (WHERE handoff) AS handoffs FROM h GROUP BY ALL"""

SHOW_AUDIENCE_OVERLAP = _GROUPS + """,
p AS (SELECT encoded_ip, user_agent, split_part(episode_id, '?', 1) AS plain FROM dl),
s AS (SELECT DISTINCT encoded_ip, user_agent,
             CASE WHEN contains(plain, '/') THEN string_split(plain, '/')[-2]
                  WHEN regexp_full_match(plain, 'ep-.+-[0-9]+') THEN regexp_extract(plain, '^ep-(.+)-[0-9]+$', 1) END AS title
      FROM p),
n AS (SELECT title, count(*) AS listeners FROM s GROUP BY title)
SELECT a.title AS show_a, b.title AS show_b,
       (SELECT listeners FROM n WHERE n.title = a.title) AS listeners_a,
       (SELECT listeners FROM n WHERE n.title = b.title) AS listeners_b, count(*) AS shared
FROM s a JOIN s b ON a.encoded_ip = b.encoded_ip AND a.user_agent = b.user_agent AND a.title < b.title
GROUP BY ALL"""

RELATED_SHOWS = f"""
WITH o AS ({SHOW_AUDIENCE_OVERLAP}),
b AS (SELECT show_a AS "show", show_b AS related_show, shared / (sqrt(CAST(listeners_a AS DOUBLE) * listeners_b) + 10) AS score FROM o
      UNION ALL SELECT show_b, show_a, shared / (sqrt(CAST(listeners_a AS DOUBLE) * listeners_b) + 10) FROM o)
SELECT "show", row_number() OVER (PARTITION BY "show" ORDER BY score DESC, related_show) AS rank, related_show, score
FROM b QUALIFY rank <= 10"""

DOWNLOAD_DELAY_QUANTILES = _GROUPS + """,
p AS (SELECT date_trunc('hour', timestamp) AS hour, split_part(episode_id, '?', 1) AS plain FROM dl),
e AS (SELECT hour, CASE WHEN contains(plain, '/') THEN string_split(plain, '/')[-2:]
                        WHEN regexp_full_match(plain, 'ep-.+-[0-9]+') THEN regexp_extract_all(plain, '^ep-(.+)-[0-9]+$', 1) || [string_split(plain, '-')[-1]] END AS title
      FROM p),
d AS (SELECT title[1] AS "show", date_diff('hour', min(hour) OVER (PARTITION BY title), hour) AS delay FROM e WHERE title IS NOT NULL)
SELECT "show", count(*) AS downloads, quantile_cont(delay, 0.5) AS median_hours, quantile_cont(delay, 0.9) AS p90_hours
FROM d GROUP BY ALL"""

RECONCILE_DOWNLOAD_FILES = """
WITH f AS (
  SELECT DISTINCT side, id, timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) AS timestamp, encoded_ip, user_agent, episode_id, app
  FROM (SELECT 'host' AS side, * FROM host_downloads UNION ALL BY NAME SELECT 'prefix' AS side, * FROM prefix_downloads)
)
SELECT f.*, (SELECT min(o.timestamp) FROM f o WHERE o.side <> f.side AND o.id = f.id
                AND date_trunc('day', o.timestamp) = date_trunc('day', f.timestamp)) AS other_timestamp
FROM f WHERE f.timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM f o WHERE o.side <> f.side AND o.id = f.id AND o.timestamp = f.timestamp)"""


# Events that can be counted and aren't bots', with whether each makes a download.
_HEARD = "WITH RECURSIVE " + _EVENTS + "," + _LABELS.format(events="ev") + """,
heard AS (
  SELECT e.encoded_ip, e.user_agent, e.episode_id, e.ts,
         coalesce(lower(e.http_method) = 'get' AND (coalesce(e.byte_range_end, 0) = 0 OR
                  (e.byte_range_end <> 1 AND e.byte_range_end IS DISTINCT FROM e.byte_range_start)), false) AS ok
  FROM ev e JOIN labels l USING (user_agent)
  WHERE NOT l.bot AND e.encoded_ip IS NOT NULL AND e.episode_id IS NOT NULL AND e.ts IS NOT NULL
)"""

LISTENING_SESSIONS = _HEARD + """,
begun AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM heard WINDOW w AS (PARTITION BY encoded_ip, user_agent, episode_id ORDER BY ts)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY encoded_ip, user_agent, episode_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM begun)
SELECT encoded_ip, user_agent, episode_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, bool_or(ok) AS accepted
FROM numbered GROUP BY encoded_ip, user_agent, episode_id, n"""

FIXED_AND_ROLLING_DAYS = _HEARD + """,
opened AS (
  SELECT encoded_ip, user_agent, episode_id, min(ts) AS start FROM heard GROUP BY ALL
  UNION ALL
  SELECT * FROM (
    SELECT o.encoded_ip, o.user_agent, o.episode_id,
           (SELECT min(h.ts) FROM heard h WHERE h.encoded_ip = o.encoded_ip AND h.user_agent = o.user_agent
               AND h.episode_id = o.episode_id AND h.ts >= o.start + INTERVAL 1 DAY) AS start
    FROM opened o) WHERE start IS NOT NULL),
rolling AS (
  SELECT episode_id, count(*) AS n FROM opened o
  WHERE EXISTS (SELECT 1 FROM heard h WHERE h.encoded_ip = o.encoded_ip AND h.user_agent = o.user_agent
                  AND h.episode_id = o.episode_id AND h.ok AND h.ts >= o.start AND h.ts < o.start + INTERVAL 1 DAY)
  GROUP BY episode_id),
fixed AS (
  SELECT episode_id, count(*) AS n
  FROM (SELECT DISTINCT encoded_ip, user_agent, episode_id, date_trunc('day', ts) FROM heard WHERE ok) GROUP BY episode_id)
SELECT episode_id, coalesce(fixed.n, 0) AS fixed_downloads, coalesce(rolling.n, 0) AS rolling_downloads
FROM fixed FULL JOIN rolling USING (episode_id)"""

LOG_OUTAGES = """
WITH f AS (
  SELECT DISTINCT provider, id, timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) AS ts
  FROM (SELECT 'host' AS provider, id, timestamp FROM host_downloads UNION ALL SELECT 'prefix', id, timestamp FROM prefix_downloads)),
h AS (SELECT provider, date_trunc('hour', ts) AS hour, count(*) AS n FROM f WHERE ts IS NOT NULL GROUP BY ALL),
span AS (SELECT provider, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY provider),
every AS (SELECT provider, hour, coalesce(n, 0) AS n FROM span LEFT JOIN h USING (provider, hour)),
usual AS (SELECT provider, extract('hour' FROM hour) AS clock, median(n) AS expected FROM every GROUP BY ALL),
judged AS (
  SELECT e.*, u.expected, e.n < 0.5 * u.expected AS low
  FROM every e JOIN usual u ON u.provider = e.provider AND u.clock = extract('hour' FROM e.hour)),
runs AS (
  SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY provider ORDER BY hour) AS run FROM judged WHERE low)
SELECT provider, min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, sum(n) AS downloads, sum(expected) AS expected
FROM runs GROUP BY provider, run HAVING sum(expected) - sum(n) >= 15"""

# The show of an episode id: the folder of its URL, or the name in a short id.
_SHOW = """(CASE WHEN contains(string_split(episode_id, '?')[1], '/') THEN string_split(string_split(episode_id, '?')[1], '/')[-2]
       ELSE nullif(regexp_extract(string_split(episode_id, '?')[1], '^ep-(.+)-[0-9]+$', 1), '') END)"""

LISTENER_RETENTION = _GROUPS + f""",
weekly AS (SELECT DISTINCT {_SHOW} AS title, encoded_ip, user_agent, date_trunc('week', window_start) AS week FROM dl),
won AS (SELECT title, encoded_ip, user_agent, min(week) AS cohort_week FROM weekly WHERE title IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT title, cohort_week, count(*) AS listeners FROM won GROUP BY ALL),
every AS (
  SELECT c.*, unnest(range(0, 1 + date_diff('week', cohort_week, (SELECT max(week) FROM weekly WHERE title IS NOT NULL)))) AS later
  FROM cohorts c)
SELECT e.title AS show, e.cohort_week, CAST(e.later AS INT) AS weeks_later, e.listeners, count(w.week) AS returned, count(w.week) / e.listeners AS share
FROM every e
LEFT JOIN won o ON o.title = e.title AND o.cohort_week = e.cohort_week
LEFT JOIN weekly w ON w.title = o.title AND w.encoded_ip = o.encoded_ip AND w.user_agent = o.user_agent
     AND w.week = e.cohort_week + to_days(CAST(7 * e.later AS INT))
GROUP BY e.title, e.cohort_week, e.later, e.listeners"""

DOWNLOADS_BY_MARKET = "WITH " + _prepared(
    "access_log", "ipAddress", "userAgent", "method", "startedAt", "enclosureUrl", "byteRangeStart", "byteRangeEnd", "false", "false",
    "struct_pack(country := country, region := region, city := city)",
) + ", p AS (SELECT *, md5(ip || '|test') AS encoded_ip FROM c WHERE reason IS NULL)," + _LABELS.format(events="p") + """,
placed AS (
  SELECT encoded_ip, user_agent, episode_id,
         first(kept ORDER BY timestamp, kept.country NULLS LAST, kept.region NULLS LAST, kept.city NULLS LAST) AS place
  FROM p GROUP BY encoded_ip, user_agent, episode_id, date_trunc('day', timestamp)
  HAVING bool_or(lower(http_method) = 'get' AND (coalesce(byte_range_end, 0) = 0 OR
                 (byte_range_end <> 1 AND byte_range_end IS DISTINCT FROM byte_range_start)))),
d AS (
  SELECT place.country AS country, place.region AS region, place.city AS city, encoded_ip, user_agent
  FROM placed JOIN labels l USING (user_agent) WHERE NOT l.bot)
SELECT CASE grouping(country, region, city) WHEN 7 THEN 'all' WHEN 3 THEN 'country' WHEN 1 THEN 'region' ELSE 'city' END AS level,
       country, region, city, count(*) AS downloads, count(DISTINCT (encoded_ip, user_agent)) AS listeners
FROM d GROUP BY ROLLUP (country, region, city)"""

SUGGEST_DATACENTER_RANGES = f"""
WITH r AS ({LOAD_IP_RANGES}),
a AS (
  SELECT DISTINCT eventId, {_quad_number('ipAddress')} AS n, {_trim("coalesce(userAgent, '')")} AS user_agent FROM access_log),
u AS (SELECT * FROM a WHERE n IS NOT NULL AND NOT EXISTS (SELECT 1 FROM r WHERE a.n BETWEEN r.lo AND r.hi)),""" + _LABELS.format(events="u") + """,
b AS (
  SELECT n // 256 AS block, count(*) AS requests, count(*) FILTER (l.bot) AS bots, count(DISTINCT n) AS addresses
  FROM u JOIN labels l USING (user_agent) GROUP BY 1 HAVING count(*) >= 5 AND 2 * count(*) FILTER (l.bot) > count(*)),
i AS (SELECT *, block - row_number() OVER (ORDER BY block) AS run FROM b),
s AS (
  SELECT min(block) AS lo, max(block) AS hi, sum(requests) AS requests, sum(bots) AS bot_requests, sum(addresses) AS addresses
  FROM i GROUP BY run)
SELECT concat_ws('.', lo // 65536, lo // 256 % 256, lo % 256, 0) AS range_start,
       concat_ws('.', hi // 65536, hi // 256 % 256, hi % 256, 255) AS range_end, requests, bot_requests, addresses
FROM s"""


def oracle_queries() -> dict[str, str]:
    """Map job names to their SQL text."""
    return {
        "downloads": DOWNLOADS,
        "rejected_groups": REJECTED_GROUPS,
        "group_verdicts_by_day": GROUP_VERDICTS_BY_DAY,
        "rejected_groups_by_app": REJECTED_GROUPS_BY_APP,
        "total_downloads": TOTAL_DOWNLOADS,
        "downloads_by_hour": DOWNLOADS_BY_HOUR,
        "downloads_by_episode": DOWNLOADS_BY_EPISODE,
        "downloads_by_app": DOWNLOADS_BY_APP,
        "downloads_by_episode_day": DOWNLOADS_BY_EPISODE_DAY,
        "classify_user_agents": CLASSIFY_USER_AGENTS,
        "rule_hits": RULE_HITS,
        "user_agent_pairs": USER_AGENT_PAIRS,
        "pseudonymize_ip": PSEUDONYMIZE_IP,
        "load_ip_ranges": LOAD_IP_RANGES,
        "filter_ip_denylist": FILTER_IP_DENYLIST,
        "denylist_hits_by_provider": DENYLIST_HITS_BY_PROVIDER,
        "clean_byte_ranges": CLEAN_BYTE_RANGES,
        "clean_timestamps": CLEAN_TIMESTAMPS,
        "repeated_log_rows": REPEATED_LOG_ROWS,
        "bot_share_by_day": BOT_SHARE_BY_DAY,
        "prepare_access_log": PREPARE_ACCESS_LOG,
        "prepare_csv_log": PREPARE_CSV_LOG,
        "invalid_log_rows": INVALID_LOG_ROWS,
        "user_agent_lookback": USER_AGENT_LOOKBACK,
        "top_user_agent_pairs": TOP_USER_AGENT_PAIRS,
        "ip_agent_fanout": IP_AGENT_FANOUT,
        "downloads_by_user_agent": DOWNLOADS_BY_USER_AGENT,
        "downloads_by_day": DOWNLOADS_BY_DAY,
        "downloads_by_app_day": DOWNLOADS_BY_APP_DAY,
        "filter_bots": FILTER_BOTS,
        "unrecognized_user_agents": UNRECOGNIZED_USER_AGENTS,
        "unrecognized_agent_share": UNRECOGNIZED_AGENT_SHARE,
        "load_ua_rules": LOAD_UA_RULES,
        "shadowed_rules": SHADOWED_RULES,
        "overlapping_ip_ranges": OVERLAPPING_IP_RANGES,
        "normalize_columns": NORMALIZE_COLUMNS,
        "lookback_app_hints": LOOKBACK_APP_HINTS,
        "episode_launch_curve": EPISODE_LAUNCH_CURVE,
        "handoff_double_counts": HANDOFF_DOUBLE_COUNTS,
        "show_audience_overlap": SHOW_AUDIENCE_OVERLAP,
        "related_shows": RELATED_SHOWS,
        "download_delay_quantiles": DOWNLOAD_DELAY_QUANTILES,
        "reconcile_download_files": RECONCILE_DOWNLOAD_FILES,
        "listening_sessions": LISTENING_SESSIONS,
        "fixed_and_rolling_days": FIXED_AND_ROLLING_DAYS,
        "log_outages": LOG_OUTAGES,
        "listener_retention": LISTENER_RETENTION,
        "downloads_by_market": DOWNLOADS_BY_MARKET,
        "suggest_datacenter_ranges": SUGGEST_DATACENTER_RANGES,
    }
