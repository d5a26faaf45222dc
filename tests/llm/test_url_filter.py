"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import sorted_rows, read_rows, table
from tillhouse.llm import queries
from tillhouse.llm.url_filter import classify_pages, propagate_trust, build_rule_table

SCHEMA = "page_id long, url string, html string"
RULES = dict.fromkeys(queries.ALLOWED_URLS, "allow") | dict.fromkeys(
    queries.BLOCKED_URLS, "block"
)


def expected_verdict(page_id: int | None, url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    host_rules = (
        rule for rule in RULES if f".{host}".endswith("." + rule.split("/")[0])
    )
    matching_rules = (
        rule for rule in host_rules if path.startswith(rule[rule.index("/") :])
    )
    rule = max(matching_rules, key=len, default=None)
    return page_id, host, path, rule, RULES.get(rule)


def verdict_rows(classified: list) -> list[tuple]:
    assert {row.verdict for row in classified} <= {"allow", "block"}
    return sorted_rows(
        (*row[:4], row.verdict if row.rule else None) for row in classified
    )


def test_rule_matching_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "HTTP://WWW.Example.ORG/es/x",
    ]
    urls += ["x://org/", "x://É.com/", "x://a.com?/de/", "x://a.com/de"]
    urls += [
        "x://badexample.org/es/",
        "x://example.org/en/12?a=/b#c",
        "x://example.org/EN/1",
    ]
    urls += [
        "x://a.com:80/de/",
        "x://a.com/fr/y://b.org/",
        "x://a.com/de/\n1",
        f"x://{'a.' * 50_000}com/de/",
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)] + [
        (None, urls[5], "<a " * 100_000)
    ] * 2
    rules = build_rule_table(spark, queries.ALLOWED_URLS, queries.BLOCKED_URLS)
    classified = classify_pages(table(spark, rows, SCHEMA), rules).collect()
    assert verdict_rows(classified) == sorted_rows(
        expected_verdict(page_id, url) for page_id, url, _ in rows
    )
    assert all(row.verdict == "allow" for row in classified if not row.host)


def test_unmatched_hosts_are_classified_by_link_graph(spark):
    links = {
        "good": ["critic"],
        "spam": ["victim"],
        "scam": [],
        "critic": ["scam"],
        "accomplice": ["scam"],
        "feeder": ["SPAM", "spam", "feeder"],
        "outer": ["feeder"],
        "victim": [],
        "tie": [],
        "casino-7": [],
        "cassino": [],
        "tout": ["casino-7"],
    }
    pages = [
        (
            n,
            f"https://{name}.test/",
            "".join(f"<A class=x HREF='//{dst}.test/page'>link</a>" for dst in targets),
        )
        for n, (name, targets) in enumerate(links.items())
    ]
    rules = build_rule_table(
        spark, ["good.test/", "tie.test/"], ["spam.test/", "scam.test/", "tie.test/"]
    )
    classified = classify_pages(
        table(spark, pages, SCHEMA), rules, blocked_words=["casino"]
    ).collect()
    blocked = {
        row.host.removesuffix(".test") for row in classified if row.verdict == "block"
    }
    assert blocked == {
        "spam",
        "scam",
        "tie",
        "accomplice",
        "feeder",
        "outer",
        "casino-7",
        "tout",
    }


@pytest.mark.parametrize("feeders", [1, 2000])
def test_unrelated_trusted_hosts_do_not_affect_verdicts_regardless_of_fan_out(
    spark, feeders
):
    feeder_urls = [f"https://feeder{n}.net/" for n in range(feeders)]
    links = {"https://outer.net/": feeder_urls, "https://spam.com/de/": []}
    links |= dict.fromkeys(feeder_urls, ["https://spam.com/de/"])
    pages = [
        (n, url, "".join(f"<a href='{dst}'>" for dst in targets))
        for n, (url, targets) in enumerate(links.items())
    ]
    trusted_pages = [(len(pages) + n, f"https://site{n}.org/", "") for n in range(5000)]
    rules = build_rule_table(spark, ["org/"], ["com/de/"])
    for crawl in (pages, pages + trusted_pages):
        classified = {
            row.host: row
            for row in classify_pages(table(spark, crawl, SCHEMA), rules).collect()
        }
        assert classified["outer.net"].distrust == pytest.approx(0.85**2)
        blocked = {host for host, row in classified.items() if row.verdict == "block"}
        assert blocked == {"spam.com", "outer.net"} | (
            {"feeder0.net"} if feeders == 1 else set()
        )


def test_total_trust_is_within_tolerance_with_high_seed_fan_in(spark):
    seeds = table(
        spark,
        [(n, 1.0, 0.0) for n in range(2, 1002)],
        "host long, trust double, distrust double",
    )
    edges = table(
        spark, [(0, 1), (1, 0), *((n, 0) for n in range(2, 1002))], "src long, dst long"
    )
    actual = propagate_trust(seeds, edges, damping=0.6, tolerance=0.1).collect()
    assert sum(row.trust for row in actual) == pytest.approx(1000 / (1 - 0.6), abs=0.1)


def test_scores_match_linear_system_solution(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(30), min(rng.randrange(45), 29)) for _ in range(90)]
    seeds = np.array([[n < 3, (n > 26) / 2] for n in range(30)])
    adjacency = np.zeros((30, 30))
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)

    seeds_df = table(
        spark,
        zip(range(30), *seeds.T.tolist()),
        "host long, trust double, distrust double",
    )
    actual = propagate_trust(
        seeds_df, table(spark, edges, "src long, dst long"), damping=0.5, tolerance=1e-4
    ).collect()
    for column, (name, weights) in enumerate(
        {"trust": adjacency, "distrust": adjacency.T}.items()
    ):
        transitions = 0.5 * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        scores = {row.host: row[name] for row in actual}
        exact = np.linalg.solve(np.eye(30) - transitions.T, seeds[:, column])
        assert [scores.get(host, 0) for host in range(30)] == pytest.approx(
            exact, abs=3e-4
        )


def test_empty_tables(spark):
    assert (
        classify_pages(
            table(spark, [], SCHEMA), build_rule_table(spark, ["org/"])
        ).collect()
        == []
    )
    classified = classify_pages(
        table(spark, [(1, "x://a.org/", "")], SCHEMA), build_rule_table(spark)
    ).collect()
    assert sorted_rows(classified) == [(1, "a.org", "/", None, "allow", 0.0, 0.0)]


def test_job_applies_rules_to_every_page(spark, medium_sample):
    expected = [
        expected_verdict(*page)
        for page in read_rows(medium_sample, "pages", "page_id", "url")
    ]
    assert verdict_rows(
        queries.url_verdicts(spark, medium_sample).collect()
    ) == sorted_rows(expected)
