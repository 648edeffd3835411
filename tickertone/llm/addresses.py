"""Column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.llm.frames import ascii_lower

# Common second-level labels under country-code TLDs, as in example.co.uk.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased authority, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_name(url: Column | str) -> Column:
    """Extract the hostname without user info, port or trailing dot; null if absent."""
    return F.nullif(F.regexp_replace(url_host(url), r"^.*@|\.?(:\d*)?$", ""), F.lit(""))


def host_suffix(host: Column) -> Column:
    """Extract the top-level domain (last label) of a hostname."""
    return F.substring_index(host, ".", -1)


def host_domain(host: Column) -> Column:
    """Extract the registered domain: the last two labels, or three under a country-code second-level domain."""
    has_country_sld = host.rlike(rf"\.({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z][a-z]$")
    return F.when(has_country_sld, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )
