"""All hosts and logins in these tests are synthetic."""

from collections import defaultdict
from math import comb, inf

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_duckdb_connection, with_clashing_columns
from tests.support.tables import bag
from unitledger.llm import queries, settings
from unitledger.llm.beta_distribution import beta_quantile
from unitledger.llm.statements import LONGEST_URL_RULES
from unitledger.llm.url_filter import (
    DEFAULT_PRIOR_STRENGTH,
    compute_host_reputation,
    classify_urls,
    estimate_prior_strength,
)

RULE_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, outcomes=(), rules=()):
    return (
        classify_urls(
            with_clashing_columns(
                spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
            ),
            with_clashing_columns(
                spark.createDataFrame(outcomes, "url string, bad boolean")
            ),
            spark.createDataFrame(rules, RULE_SCHEMA),
        )
        .orderBy("page_id")
        .collect()
    )


def test_query_rule_verdicts_match_reference_sql(spark, sample_dir):
    db = create_duckdb_connection(sample_dir, "pages")
    db.register(
        "rules",
        pa.table(list(zip(*settings.URL_RULES)), names=["host", "path", "verdict"]),
    )
    rows = queries.url_filter(spark, sample_dir).collect()

    assert bag((*row[:4], row.rule and row.verdict) for row in rows) == bag(
        db.execute(LONGEST_URL_RULES).fetchall()
    )
    assert {row.verdict for row in rows} == {"allow", "block"} and max(
        row.judged_pages for row in rows
    ) > 0


def compute_reference_posteriors(
    outcomes: dict[str, list[bool]],
) -> dict[str, np.ndarray]:
    """Compute posterior (alpha, beta) for three-label hosts, estimating prior strength from variance among siblings."""
    pooled = sum(outcomes.values(), [])
    posteriors = {"": np.array([pooled.count(True), pooled.count(False)]) + 0.5}
    for depth in (1, 2, 3):
        children_by_parent = defaultdict(lambda: defaultdict(list))
        for host, pages in outcomes.items():
            node = ".".join(host.split(".")[-depth:])
            children_by_parent[node.partition(".")[2]][node] += pages
        excess_variation = max_excess = 0
        for siblings in children_by_parent.values():
            sizes, shares = np.array(
                [(len(pages), np.mean(pages)) for pages in siblings.values()]
            ).T
            pooled_share = np.average(shares, weights=sizes)
            dof = len(sizes) - 1
            excess_variation += sizes @ (
                shares - pooled_share
            ) ** 2 - dof * pooled_share * (1 - pooled_share)
            max_excess += (
                (sizes.sum() - sizes @ sizes / sizes.sum() - dof)
                * pooled_share
                * (1 - pooled_share)
            )
        for parent, siblings in children_by_parent.items():
            prior = (
                (max_excess / excess_variation - 1)
                * posteriors[parent]
                / posteriors[parent].sum()
            )
            posteriors |= {
                node: prior + (pages.count(True), pages.count(False))
                for node, pages in siblings.items()
            }
    return posteriors


def test_query_blocks_hosts_with_sampled_posterior_lower_bound_above_threshold(
    spark, tmp_path
):
    rng, outcomes = np.random.default_rng(4), {}
    for suffix, prior_mean in (("org", 0.15), ("info", 0.5), ("biz", 0.8)):
        for domain, domain_share in enumerate(
            rng.beta(5 * prior_mean, 5 * (1 - prior_mean), 4)
        ):
            for site, host_share in enumerate(
                rng.beta(5 * domain_share, 5 * (1 - domain_share), 4)
            ):
                outcomes[f"s{site}.d{domain}.{suffix}"] = (
                    rng.random(rng.integers(1, 40)) < host_share
                ).tolist()
    pages = [
        (host, int(is_bad)) for host, labels in outcomes.items() for is_bad in labels
    ]
    rows = [
        (n, f"http://{host}/{n}", n, 1, toxic) for n, (host, toxic) in enumerate(pages)
    ]
    rows = spark.createDataFrame(
        rows, "page_id long, url string, doc_id long, quality int, toxic int"
    )
    rows.select("page_id", "url").write.parquet(f"{tmp_path}/pages.parquet")
    rows.select("doc_id", "quality", "toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    posteriors = compute_reference_posteriors(outcomes)
    lower_bounds = {
        host: np.quantile(rng.beta(*posteriors[host], 200_000), 0.05)
        for host in outcomes
    }

    actual = queries.url_filter(spark, str(tmp_path)).orderBy("page_id").collect()

    assert {row.host: row.bad_share_bound for row in actual} == pytest.approx(
        lower_bounds, abs=0.005
    )
    assert [row.verdict == "block" for row in actual] == [
        lower_bounds[host] > 0.5 for host, _ in pages
    ]
    assert {(row.rule, row.verdict) for row in actual} == {
        (None, "allow"),
        (None, "block"),
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.com/en/a?b=/c#d": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/"
        + "x"
        * 99_999: (
            "a.b.example.com",
            "/en/" + "x" * 99_999,
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://Ü.net:80/es/": ("Ü.net:80", "/es/", None, "allow"),
        "x://tie.org/\n": ("tie.org", "/\n", "tie.org", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *settings.URL_RULES * 2,
        ("tie.org", None, "allow"),
        ("TIE.org", "", "block"),
        (None, "/", "block"),
    ]
    assert [row[1:5] for row in judged(spark, [*cases] * 2, rules=rules)] == [
        *cases.values()
    ] * 2


def test_hosts_with_few_observations_shrink_toward_domain_prior(spark):
    def make_outcomes(host: str, num_bad: int, num_good: int):
        return [(f"http://{host}/", n < num_bad) for n in range(num_bad + num_good)]

    history = [
        (None, True),
        ("http://new.fine.org/", None),
        *make_outcomes("once.fine.org", 1, 0),
    ]
    history += make_outcomes("hacked.fine.org", 60, 10)
    for n in range(40):
        history += make_outcomes(f"h{n}.fine.org", 1, 30) + make_outcomes(
            f"h{n}.spam.co.uk", 28, 2
        )
        history += make_outcomes(f"shop{n}.co.uk", 1, 40)
    verdicts = {
        "once.fine.org": "allow",
        "hacked.fine.org": "block",
        "me@hacked.fine.org.:8080": "block",
        "new.fine.org": "allow",
        "new.spam.co.uk": "block",
        "new.co.uk": "allow",
        "10.0.0.1": "allow",
        "h0.spam.co.uk": "allow",
    }
    rows = judged(
        spark,
        [f"https://{host}/page" for host in verdicts],
        history,
        [("h0.spam.co.uk", "/", "allow")],
    )

    assert {row.host: row.verdict for row in rows} == verdicts
    assert all(0 <= row.bad_share_bound < row.bad_share < 1 for row in rows)


def test_posteriors_use_hierarchical_priors(spark):
    outcomes_df = spark.createDataFrame(
        [("http://a.b.org/", n < 3) for n in range(4)], "url string, bad boolean"
    )
    hosts_df = spark.createDataFrame([("c.b.org",)], "host string")
    share = 3.5 / 5
    for _ in ("suffix", "domain"):
        share = (DEFAULT_PRIOR_STRENGTH * share + 3) / (DEFAULT_PRIOR_STRENGTH + 4)

    posteriors = {
        row.host: (row.alpha, row.beta)
        for row in compute_host_reputation(hosts_df, outcomes_df).collect()
    }
    assert posteriors["c.b.org"] == pytest.approx(
        (DEFAULT_PRIOR_STRENGTH * share, DEFAULT_PRIOR_STRENGTH * (1 - share))
    )
    assert posteriors["a.b.org"] == pytest.approx(np.add(posteriors["c.b.org"], (3, 1)))


@pytest.mark.parametrize("strength", [0.2, 3, 30, 400])
def test_recovers_prior_strength_from_samples(spark, strength):
    rng = np.random.default_rng(int(strength))
    domain_ids = np.arange(6000) % 50
    page_counts = rng.integers(1, max(60, 2 * strength), 6000)
    prior_means = 0.1 + domain_ids / 100
    bad_counts = rng.binomial(
        page_counts, rng.beta(strength * prior_means, strength * (1 - prior_means))
    )
    nodes_df = spark.createDataFrame(
        pa.table({"domain": domain_ids, "judged": page_counts, "bad": bad_counts})
    )

    assert estimate_prior_strength(nodes_df, "domain") == pytest.approx(
        strength, rel=0.15
    )


def test_empty_input_returns_no_verdicts(spark):
    assert judged(spark, []) == []


def test_siblings_without_overdispersion_are_fully_pooled(spark):
    nodes_df = spark.createDataFrame(
        [("a", 10, 3)] * 5, "domain string, judged long, bad long"
    )
    assert estimate_prior_strength(nodes_df, "domain") == inf


def test_domain_extraction_uses_suffix_rules_with_second_level_fallback(spark):
    expected_domains = {
        "www.a.com.mx": "a.com.mx",
        "b.com.mx": "b.com.mx",
        "x.tax.gov.uk": "tax.gov.uk",
        "a.b.example.de": "example.de",
        "x.me.pages.example": "me.pages.example",
        "a.b.c.ck": "b.c.ck",
        "a.www.ck": "www.ck",
    }
    hosts_df = spark.createDataFrame(
        [(host,) for host in expected_domains], "host string"
    )
    empty_outcomes_df = spark.createDataFrame([], "url string, bad boolean")

    result_df = compute_host_reputation(
        hosts_df, empty_outcomes_df, ["example", "pages.example", "*.ck", "!www.ck"]
    )

    assert dict(result_df.select("host", "domain").collect()) == expected_domains


def test_beta_quantiles_match_binomial_tail_sums():
    shapes = [(1, 1), (1, 9), (2, 1), (3, 40), (61, 11), (500, 500), (1, 1)]

    quantiles = beta_quantile(0.05, *np.array(shapes, float).T).tolist()

    for (a, b), x in zip(shapes, quantiles):
        n = a + b - 1
        assert sum(
            comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1)
        ) == pytest.approx(0.05, abs=1e-7)
    extremes = beta_quantile(
        0.05, np.array([0.5, 1e-27, 1, 1e8]), np.array([1, 1e-9, 1e-9, 1e8])
    )
    assert extremes == pytest.approx(
        [0.05**2, 0, 1, 0.5 - 1.644854 * 0.5 / 2e8**0.5], abs=1e-8
    )
