"""URL filtering by explicit rules and host reputation, using only DataFrame operations.

Bad-page rates use hierarchical beta priors: a host's prior is centred on the rate of its registered
domain, a domain's on its suffix, and a suffix's on the global rate. The prior strength at each
level is estimated from the variance between groups. A host with many labelled pages is therefore
scored on its own data, while one with few or none is shrunk towards its parent's rate.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from gaugeline.llm.batches import temp_column_name
from gaugeline.operators.joins import ROW_BYTES, hot_key_join, salted_lookup_join
from gaugeline.workspace import materialize_with_metrics

# Common two-label public suffixes. For any other host name, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *("com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk"),
)
# Upper bound on the effective page count that a host or domain contributes to its parent level.
MAX_VOTE = 20
# Limits the prior strength to between roughly 2 and 1,000 pages.
_CORRELATION_LIMITS = (1 / 1000, 1 / 3)


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalized_host(url: Column) -> Column:
    """Return the host without user info, port or trailing dot, which do not identify a site."""
    return regexp_replace(
        substring_index(url_host(url), "@", -1), r"\.?(:[0-9]*)?$", ""
    )


def _with_domain_and_suffix(
    sites: DataFrame, two_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain and has an empty suffix."""
    last_labels = {count: substring_index("site", ".", -count) for count in (1, 2, 3)}
    is_ip = col("site").rlike(r"^([0-9.]+|\[.*\])$")
    has_two_label_suffix = last_labels[2].isin(*two_label_suffixes)
    return sites.withColumns(
        {
            "domain": when(is_ip, col("site"))
            .when(has_two_label_suffix, last_labels[3])
            .otherwise(last_labels[2]),
            "suffix": when(is_ip, "")
            .when(has_two_label_suffix, last_labels[2])
            .otherwise(last_labels[1]),
        }
    )


def _aggregate_counts(counts: DataFrame, *keys: str) -> DataFrame:
    weight = MAX_VOTE / (col("pages") + MAX_VOTE)
    weighted_sums = (F.sum(weight * col(name)).alias(name) for name in ("pages", "bad"))
    return counts.groupBy(*keys).agg(*weighted_sums)


class Posteriors(NamedTuple):
    """A table of beta posteriors (``mean``, and ``weight`` in pages) and its estimated size."""

    rows: DataFrame
    size_bytes: int


def _with_priors(
    counts: DataFrame, key: str, parents: Posteriors, parent_key: str
) -> DataFrame:
    priors = parents.rows.select(parent_key, "mean", "weight")
    return salted_lookup_join(
        counts, priors, [parent_key], key, lookup_bytes=parents.size_bytes
    )


def _compute_posteriors(groups: DataFrame, key: str) -> Posteriors:
    """Update each group's inherited prior ``mean`` and ``weight`` with its own page counts.

    The intraclass correlation is estimated by the method of moments. Combined with the uncertainty
    of the parent's estimate, it determines the prior strength in pages.
    """
    groups, metrics = materialize_with_metrics(
        groups,
        excess="sum(if(pages > 1, pow(bad - pages * mean, 2) - pages * mean * (1 - mean), 0))",
        scale="sum(if(pages > 1, pages * (pages - 1) * mean * (1 - mean), 0))",
        size_bytes=f"sum(octet_length({key}) + {ROW_BYTES})",
    )
    min_correlation, max_correlation = _CORRELATION_LIMITS
    estimate = (
        metrics["excess"] / metrics["scale"] if metrics["scale"] else max_correlation
    )
    correlation = min(max(estimate, min_correlation), max_correlation)
    prior_strength = 1 / (correlation + (1 - correlation) / (col("weight") + 1)) - 1
    weight = prior_strength + col("pages")
    mean = (prior_strength * col("mean") + col("bad")) / weight
    posteriors = groups.withColumns({"mean": mean, "weight": weight})
    return Posteriors(posteriors, metrics["size_bytes"] or 0)


def compute_host_reputations(
    urls: DataFrame,
    outcomes: DataFrame,
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> Posteriors:
    """Compute the posterior bad-page rate of every ``site`` in either table's ``url`` column.

    Each row of ``outcomes`` is one labelled page, unless its boolean ``bad`` is null. A site's
    ``row_count`` is its number of rows in ``urls``.
    """
    all_urls = outcomes.select("url", col("bad").cast("boolean")).unionByName(
        urls.selectExpr("url", "true AS asked"), allowMissingColumns=True
    )
    counts = all_urls.groupBy(_normalized_host(col("url")).alias("site")).agg(
        F.count("bad").alias("pages"),
        count_if("bad").alias("bad"),
        F.count("asked").alias("row_count"),
    )
    sites, metrics = materialize_with_metrics(
        _with_domain_and_suffix(counts, two_label_suffixes),
        votes=f"coalesce(sum(pages * {MAX_VOTE} / (pages + {MAX_VOTE})), 0)",
        bad_votes=f"coalesce(sum(bad * {MAX_VOTE} / (pages + {MAX_VOTE})), 0)",
    )
    weight = metrics["votes"] + 2
    prior = {"mean": lit((metrics["bad_votes"] + 1) / weight), "weight": lit(weight)}
    domains = _aggregate_counts(sites, "domain", "suffix")
    by_suffix = _compute_posteriors(
        _aggregate_counts(domains, "suffix").withColumns(prior), "suffix"
    )
    by_domain = _compute_posteriors(
        _with_priors(domains, "domain", by_suffix, "suffix"), "domain"
    )
    return _compute_posteriors(_with_priors(sites, "site", by_domain, "domain"), "site")


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    result_type = "struct<name: string, verdict: string>"
    best_match = lit(None).cast(result_type)
    for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), rule)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}")
        rule_host = rule.host.lower()
        matches = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(lit(rule_host + rule.path), lit(rule.verdict)).cast(
            result_type
        )
        best_match = when(matches, rule_struct).otherwise(best_match)
    return best_match


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    sigmas: float = 1.645,
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Mark each page's ``url`` as allowed or blocked, given ``outcomes`` with ``url`` and ``bad``.

    Adds or replaces ``host``, ``path``, ``rule``, ``verdict``, the host's posterior ``bad_rate``
    and ``bad_rate_bound``, which is ``sigmas`` standard deviations below it. The longest matching
    rule applies, and ``block`` takes precedence in a tie. If none matches, ``rule`` is null and the
    page is blocked if the bound exceeds ``max_bad_rate``, so blocking requires strong evidence.

    Null and malformed URLs share the empty host. Without outcomes, only rules block. Duplicate rows
    are preserved. Pages are counted per host before any shuffle, and those of a hot host are never
    shuffled.
    """
    reputations = compute_host_reputations(pages, outcomes, two_label_suffixes)
    join_key = temp_column_name(pages)
    keyed_pages = pages.withColumn(join_key, _normalized_host(col("url"))).drop(
        "bad_rate", "bad_rate_bound"
    )
    lower_bound = expr(
        f"greatest(mean - {sigmas} * sqrt(mean * (1 - mean) / (weight + 1)), 0)"
    )
    lookup = reputations.rows.select("site", "mean", lower_bound, "row_count")
    lookup = lookup.toDF(join_key, "bad_rate", "bad_rate_bound", "row_count")
    scored_pages = hot_key_join(
        keyed_pages, lookup, join_key, extra_bytes=f"octet_length({join_key})"
    ).drop(join_key)

    rule = _longest_matching_rule(col("host"), col("path"), rules)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    ).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )
