"""Hash keys and labels: address pseudonyms, download ids, app labels, shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
SHORT_ID = r"(?s)\Aep-(.+)-([0-9]+)\z"


def pseudonym(ip: Column, salt: str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``ip || '|' || salt``.

    The address is hashed exactly as given (untrimmed); null or ``''`` gives
    null.  The salt is a literal fixed on the driver, so every row and every
    task uses the same one."""
    return F.when(
        ip.isNotNull() & (ip != ""), F.md5(F.concat(ip, F.lit("|"), F.lit(salt)))
    )


def download_id(encoded_ip: Column, user_agent: Column, episode_id: Column) -> Column:
    """Lower-case hex MD5 of ``encoded_ip^user_agent^episode_id``.

    The id has no day in it; a download's key is (id, window start)."""
    return F.md5(F.concat_ws("^", encoded_ip, user_agent, episode_id))


def app_label(app: Column, device: Column, os: Column) -> Column:
    """The app name, or ``device.os`` when the app is unknown."""
    return F.when(app != F.lit(UNKNOWN), app).otherwise(F.concat_ws(".", device, os))


def show_and_episode(episode_id: Column) -> Column:
    """A struct ``show, episode``; null for a null id.

    An episode appears under several ids: with a tracking prefix before its
    URL, with a query string behind it, or as a short id.  Without its query string, a URL ends in ``<show>/<episode>`` and a short id
    reads ``ep-<show>-<number>``.  Any other id is an episode without a show."""
    plain = F.substring_index(episode_id, "?", 1)
    parts = F.split(plain, "/")
    short = plain.rlike(SHORT_ID)
    show = F.when(plain.contains("/"), F.get(parts, F.size(parts) - 2)).when(short, F.regexp_extract(plain, SHORT_ID, 1))
    episode = (
        F.when(plain.contains("/"), F.get(parts, F.size(parts) - 1)).when(short, F.regexp_extract(plain, SHORT_ID, 2)).otherwise(plain)
    )
    return F.when(episode_id.isNotNull(), F.struct(show.alias("show"), episode.alias("episode")))
