"""Filter URLs by explicit rules, falling back to an empirical-Bayes host reputation.

Reputation is estimated from pages labeled good or bad. A host's share of bad pages has a beta prior centered on the
estimate for its registered domain. A domain's prior is likewise centered on its public suffix, and a suffix's on the
global estimate. Prior strengths are fitted from the variance between siblings. Hosts with few labeled pages shrink
toward their domain, hosts with many are dominated by their own data, and unseen hosts inherit the parent estimate.
A host is blocked only when its posterior lower bound exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Collection
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.beta_distribution import beta_quantile
from unitledger.llm.corpus import ascii_lower, sanitize_text
from unitledger.operators.joins import join_skewed, join_prefixes
from unitledger.operators.picks import aggregate_by_key
from unitledger.session import configure
from unitledger.sources.scratch import materialize_for_join, materialize

# Common second-level labels under country-code TLDs, as in com.mx or gov.uk. Used when no suffix rule matches.
COUNTRY_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
    "sch",
)

# Fallback prior strength, as a pseudo-count of pages, when it cannot be estimated from siblings.
DEFAULT_PRIOR_STRENGTH = 10.0

# Replaces a prior strength of zero, for which the beta distribution is undefined.
_EPSILON = 1e-9

# Maps each hierarchy level to its parent level.
_PARENT_LEVELS = {"suffix": "root", "domain": "suffix", "site": "domain"}
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the path, query or fragment; empty if absent."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def compute_host_reputation(
    hosts: DataFrame, outcomes: DataFrame, suffix_rules: Collection[str] = ()
) -> DataFrame:
    """Return each distinct host's domain, labeled and bad page counts, and posterior alpha and beta for its bad share.

    ``outcomes`` has one (url, bad) row per label. Rows with a missing host or label are ignored.
    """
    labeled = outcomes.select(
        extract_host(sanitize_text("url")).alias("host"), F.col("bad").cast("boolean")
    ).where("host <> ''")
    host_counts = aggregate_by_key(
        labeled.unionByName(hosts.select("host"), allowMissingColumns=True),
        ["host"],
        "count(bad) AS judged",
        "count_if(bad) AS bad",
    )
    host_counts = materialize(_with_domain_hierarchy(host_counts, suffix_rules))
    posteriors = aggregate_by_key(
        host_counts,
        ["root"],
        "sum(bad) + 0.5D AS alpha",
        "sum(judged - bad) + 0.5D AS beta",
    )
    for level, parent in _PARENT_LEVELS.items():
        node_counts = aggregate_by_key(
            host_counts, [parent, level], "sum(judged) AS judged", "sum(bad) AS bad"
        )
        prior_strength = estimate_prior_strength(node_counts, parent)
        posteriors = join_skewed(
            node_counts, posteriors.select(parent, "alpha", "beta"), [parent]
        ).drop(parent)
        if prior_strength < inf:
            scale = (prior_strength or _EPSILON) / F.expr("alpha + beta")
            alpha = scale * F.col("alpha") + F.col("bad")
            beta = scale * F.col("beta") + F.expr("judged - bad")
            posteriors = posteriors.withColumns({"alpha": alpha, "beta": beta})
    return join_skewed(
        host_counts.select("host", "site", "domain"), posteriors, ["site"]
    ).drop("site")


def estimate_prior_strength(node_counts: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the parent prior, as a pseudo-count of pages, using the method of moments.

    The variance of siblings around their pooled share is compared with the expected binomial variance. The
    overdispersion gives the intraclass correlation, which is ``1 / (s + 1)`` for a beta prior of strength ``s``.
    With no overdispersion the strength is infinite, and children inherit their parent's posterior.
    """
    sibling_stats = aggregate_by_key(
        node_counts.where("judged > 0"),
        [parent_col],
        "count(*) - 1 AS freedom",
        "sum(judged) AS pages",
        "sum(bad) / sum(judged) AS share",
        "sum(pow(bad, 2) / judged) AS squares",
        "sum(pow(judged, 2)) / sum(judged) AS typical_size",
    ).where("freedom > 0")
    excess_variance, max_excess_variance = sibling_stats.selectExpr(
        "sum(squares - pages * pow(share, 2) - freedom * share * (1 - share))",
        "sum((pages - typical_size - freedom) * share * (1 - share))",
    ).first()
    if not max_excess_variance or max_excess_variance <= 0:
        return DEFAULT_PRIOR_STRENGTH
    return (
        max(max_excess_variance / excess_variance - 1, 0)
        if excess_variance > 0
        else inf
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule and its verdict for each distinct (host, path) that has a match.

    A rule (host, path, verdict) matches its host and all subdomains by path prefix. Ties go to the longer host, then
    to block over allow. A null rule path matches all paths; rules without a host or verdict never match.
    """
    rules = rules.select(
        ascii_lower(F.col("host")).alias("rule_host"),
        sanitize_text("path").alias("rule_path"),
        "verdict",
    ).dropna()
    max_labels = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    candidates = urls.select("host", "path", F.explode(suffixes).alias("rule_host"))
    matches = join_prefixes(
        candidates, "path", rules.distinct(), "rule_path", ["rule_host"]
    )
    priority = "length(rule_host || rule_path), length(rule_host), verdict"
    best = aggregate_by_key(
        matches,
        ["host", "path"],
        f"max(struct({priority}, rule_host || rule_path AS rule)) AS best",
    )
    return best.select("host", "path", "best.rule", "best.verdict")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffix_rules: Collection[str] = (),
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns one row per page: page_id, host, path, rule, verdict, domain, judged_pages, bad_share and bad_share_bound.
    The verdict comes from ``match_url_rules``. If no rule matches, the page is blocked when the posterior lower bound
    on its host's bad share, at the given ``confidence``, exceeds ``max_bad_share``, and is allowed otherwise.
    For a production crawl, pass the lines of the Public Suffix List as ``suffix_rules``.

    A URL that is null or lacks ``://`` gets an empty host and path, and the reputation of an unseen host. With no
    outcomes, nothing is blocked by reputation. Pages are not deduplicated, and empty input produces empty output.
    """

    def compute_lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(1 - confidence, alpha.to_numpy(), beta.to_numpy())
        )

    configure(pages.sparkSession)
    url = sanitize_text(url_col)
    parsed_urls = pages.select(
        F.col(id_col).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    posterior_mean = F.expr("alpha / (alpha + beta)")
    lower_bound = F.arrow_udf(compute_lower_bound, "double")("alpha", "beta")
    reputation = compute_host_reputation(parsed_urls, outcomes, suffix_rules).select(
        "host",
        "domain",
        F.col("judged").alias("judged_pages"),
        posterior_mean.alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return (
        join_skewed(parsed_urls, match_url_rules(parsed_urls, rules), ["host", "path"])
        .join(materialize_for_join(reputation), "host", "left")
        .withColumn("verdict", F.coalesce("verdict", reputation_verdict))
        .select(*parsed_urls.columns, "rule", "verdict", *reputation.columns[1:])
    )


def _with_domain_hierarchy(
    hosts: DataFrame, suffix_rules: Collection[str]
) -> DataFrame:
    """Add site (the host without userinfo, port or trailing dot), domain, suffix and root columns.

    Rules use Public Suffix List syntax: ``*.`` marks a wildcard and ``!`` an exception. Exceptions take precedence;
    otherwise the longest match wins. Each IP address is its own domain, under a shared empty suffix.
    """
    site = F.col("site")
    is_ip_address = site.rlike(r"^([0-9.]++|\[.*\])$")

    def matches_rule(prefix: str, n_labels: int) -> Column:
        suffixes = [
            rule.removeprefix(prefix)
            for rule in suffix_rules
            if rule.startswith(prefix)
        ]
        return F.substring_index(site, ".", -n_labels).isin(
            [name for name in suffixes if name.count(".") == n_labels - 1]
        )

    label_counts = range(
        max((rule.count(".") + 1 for rule in suffix_rules), default=1), 0, -1
    )
    suffix_labels = F.coalesce(
        *[F.when(matches_rule("!", n), n - 1) for n in label_counts],
        *[
            F.when(matches_rule(prefix, n), n + extra)
            for n in label_counts
            for prefix, extra in (("*.", 1), ("", 0))
        ],
        F.when(
            site.rlike(
                rf"(^|\.)({'|'.join(COUNTRY_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}$"
            ),
            2,
        ).otherwise(1),
    )
    sites = hosts.withColumn(
        "site",
        F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*+)?$", ""),
    )
    ancestors = {
        "domain": F.when(is_ip_address, site).otherwise(
            F.expr("substring_index(site, '.', -suffix_labels - 1)")
        ),
        "suffix": F.when(is_ip_address, "").otherwise(
            F.expr("substring_index(site, '.', -suffix_labels)")
        ),
        "root": F.lit(""),
    }
    return (
        sites.withColumn("suffix_labels", suffix_labels)
        .withColumns(ancestors)
        .drop("suffix_labels")
    )
