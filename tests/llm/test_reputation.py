"""Tests for URL parsing, allow/block rules and host reputation on synthetic crawl data."""

import numpy as np
import pytest

from loamflow.llm import jobs, reputation
from loamflow.llm.frames import create_literal_df
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    read_rows,
    with_colliding_columns,
)

OUTCOME_SCHEMA = "url string, bad boolean"


def labelled(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (
            "https://WWW.Example.NET/en/A?q=/de/#x",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://example.com/de/a://b.org/fr/",
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("http://É.org/fr/#top", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[
            (url, "", "", None, "allow")
            for url in ("example.net/", "", "://", None, None)
        ],
    ]
    pages_df = with_colliding_columns(
        create_literal_df(spark, [case[:1] for case in cases], "url string")
    )
    classified_df = reputation.classify_urls(
        pages_df, create_literal_df(spark, [], OUTCOME_SCHEMA), jobs.URL_RULES
    )
    assert to_sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_sorted_tuples(cases)
    assert (
        list(classified_df.first()[1 : len(COLLIDING_COLUMN_NAMES) + 1])
        == COLLIDING_COLUMN_NAMES
    )


def test_extracts_registered_domain_and_suffix_from_host(spark):
    expected = [
        ("a.b.shop.co.uk", "co.uk", "shop.co.uk"),
        ("user:word@www.example.com.:8080", "com", "example.com"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.7:80", "", "192.0.2.7"),
        ("[2001:db8::1]", "", "[2001:db8::1]"),
        ("", "", ""),
    ]
    hosts_df = create_literal_df(spark, [row[:1] for row in expected], "host string")
    assert to_sorted_tuples(
        reputation.with_domain_and_suffix(hosts_df)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("strength", [4, 40])
def test_estimates_prior_strength_from_sibling_variance(spark, strength):
    rng = np.random.default_rng(10)
    parent = np.arange(6000) % 20
    n = rng.integers(1, 80, 6000)
    mean = rng.uniform(0.1, 0.7, 20)[parent]
    n_bad = rng.binomial(n, rng.beta(strength * mean, strength * (1 - mean)))
    children_df = create_literal_df(
        spark,
        np.stack([parent, n, n_bad], axis=1).tolist(),
        "parent int, n double, bad double",
    )
    assert reputation.estimate_prior_strength(children_df, ["parent"]) == pytest.approx(
        strength, rel=0.12
    )


def test_single_host_posterior_matches_manual_calculation(spark):
    # With no siblings, every prior has a strength of 10 pages. Up the hierarchy, the host's 10 pages have effective counts of 5.5, 3.903 and 3.088.
    rate = (0.8 * 3.0882 + 1) / (3.0882 + 2)
    for n in (3.9032, 5.5, 10):
        rate = (0.8 * n + 10 * rate) / (n + 10)
    lower_bound = rate - 1.6449 * (rate * (1 - rate) / 21) ** 0.5
    result = reputation.compute_host_reputation(
        create_literal_df(spark, labelled("a.example.com", 8, 2), OUTCOME_SCHEMA)
    ).first()
    assert tuple(result) == (
        "a.example.com",
        10,
        8,
        pytest.approx(rate, abs=1e-4),
        pytest.approx(lower_bound, abs=1e-4),
    )


def test_priors_propagate_from_suffix_to_domain_to_host(spark, either_plan):
    outcomes = [
        row
        for d in range(12)
        for h in range(4)
        for row in labelled(f"h{h}.good{d}.example", h % 2, 20)
    ]
    outcomes += [
        row for h in range(8) for row in labelled(f"h{h}.spam.example", 19, h % 3)
    ]
    outcomes += [
        row for d in range(12) for row in labelled(f"www.farm{d}.invalid", 20, d % 2)
    ]
    outcomes += labelled("unlucky.good0.example", 1, 0) + labelled(
        "honest.spam.example", 2, 200
    )
    outcomes += labelled("hacked.good1.example", 3000, 10) + [
        (None, True),
        ("http://h0.good0.example/", None),
    ]
    expected = {
        "unlucky.good0.example": "allow",
        "hacked.good1.example": "block",
        "unseen.good1.example": "allow",
        "unseen.spam.example": "block",
        "honest.spam.example": "allow",
        "unseen.unseen.invalid": "block",
        "unseen.unseen.test": "allow",
    }
    pages_df = create_literal_df(
        spark, [(f"https://{host}/page",) for host in expected], "url string"
    )
    classified_df = reputation.classify_urls(
        pages_df, create_literal_df(spark, outcomes, OUTCOME_SCHEMA), confidence=0.8
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_propagates_document_labels_to_pages_with_matching_text(spark):
    def make_html(body):
        return f"<nav>Menu</nav><article><h1>Title</h1><p>{body}</p></article><footer>Foot</footer>"

    pages = [
        ("a", make_html("Fish &amp; <b>chips")),
        ("b", make_html("Junk")),
        ("c", make_html("Other")),
    ]
    pages += [("d", None), ("e", make_html("Rude"))]
    docs_df = documents(
        spark, [(1, "Fish &\nchips"), (2, "Junk"), (3, "Other"), (4, None), (5, "Rude")]
    )
    labels = [
        (1, 1, 0),
        (2, 0, None),
        (3, None, None),
        (4, 0, 0),
        (5, 1, 1),
        (None, 0, 1),
    ]
    outcomes_df = reputation.propagate_labels_to_pages(
        create_literal_df(spark, pages, "url string, html string"),
        docs_df,
        create_literal_df(spark, labels, "doc_id bigint, quality int, toxic int"),
    )
    assert to_sorted_tuples(outcomes_df) == [("a", False), ("b", True), ("e", True)]


def test_url_verdicts_job_classifies_every_page_using_labels(spark, sample_dir):
    results = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in results) == sorted(
        row[0] for row in read_rows(sample_dir, "pages")
    )
    assert {row.verdict for row in results} == {"allow", "block"}
    assert all(0 <= row.bad_rate_low <= row.bad_rate <= 1 for row in results)
    assert max(row.n_labelled for row in results) > 5
