"""Expressions for parsing cluster and host names.

A cluster's *raw name* (``LS1-db-east``) is its *base name* (``LS1``), a hyphen and a *suffix* (``db-east``).
Base names are not unique. A host's *short name* is its lowercase name without the domain.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    split,
    substring,
    substring_index,
    when,
)

OTHER_SITE = "other"


def base_name(cluster: Column | str) -> Column:
    """Return the substring before the first hyphen."""
    return substring_index(cluster, "-", 1)


def name_suffix(cluster: Column | str) -> Column:
    """Return the substring after the first hyphen, or null if there is no hyphen."""
    return get(split(cluster, "-", 2), 1)


def build_cluster_name(base_col: str = "Cluster", suffix_col: str = "extra") -> Column:
    """Rebuild the raw cluster name from its base name and optional suffix."""
    return coalesce(concat(base_col, lit("-"), suffix_col), base_col)


def name_prefix(cluster: Column | str) -> Column:
    """Return the first two characters, which identify the cluster's location."""
    return substring(cluster, 1, 2)


def cluster_site(cluster: Column | str, sites: Sequence[str]) -> Column:
    """Return the name's prefix if it is in ``sites``, otherwise ``other``."""
    prefix = name_prefix(cluster)
    return when(prefix.isin(list(sites)), prefix).otherwise(OTHER_SITE)


def short_host(host: Column | str) -> Column:
    """Return the lowercase hostname before the first dot, the join key between inventory and warehouse."""
    return substring_index(lower(host), ".", 1)


def host_domain(host: Column | str) -> Column:
    """Return the lowercase domain after the first dot, or null if there is no dot."""
    return get(split(lower(host), r"\.", 2), 1)
