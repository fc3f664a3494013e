"""URL filtering by the reputation of hosts, with built-in functions alone.

Each host has an unknown rate of bad pages, drawn from a beta distribution around the rate of its registered domain;
a domain's is drawn around its suffix's, and a suffix's around that of the whole crawl. How tightly is estimated from
the labelled pages, level by level (empirical Bayes). A host with few labels is thus judged mostly by its
neighbours and one with many by itself, and it is blocked only if even the low end of its posterior is too high.

Pages are reduced to one row per host first. Only a few sums per level are gathered.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamflow.llm.frames import left_join_lookup, unique_column_name
from loamflow.llm.texts import lower_ascii, text_or_empty
from loamflow.sources.folders import stage

LEVELS = ("suffix", "domain", "host")
# Common public suffixes of more than one label. Any last label is a suffix too.
SUFFIXES = tuple(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr edu.au gov.au gov.uk "
    "net.au org.au org.uk".split()
)
# How many labelled pages a prior may be worth, and its worth where the data cannot tell.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 200.0
DEFAULT_PRIOR = 10.0
_URL = r"://([^/?#]*)([^?#]*)"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


class UrlRule(NamedTuple):
    """A standing ``verdict``, allow or block, for a host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str


def _url_part(group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), _URL, group
    )


def with_domain_and_suffix(
    hosts: DataFrame, suffixes: Sequence[str] = SUFFIXES
) -> DataFrame:
    """Add the ``suffix`` and registered ``domain`` of ``host``. A numeric address is its own domain, with no suffix."""
    name = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    labels = F.col("labels")

    def last(count: Column | int) -> Column:
        count = F.least(F.lit(count), F.size(labels))
        return F.array_join(F.slice(labels, -count, count), ".")

    lengths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    length = F.coalesce(
        *[F.when(last(count).isin(list(suffixes)), count) for count in lengths],
        F.lit(1),
    )
    numeric = name.rlike(r"^(\[.*\]|[\d.]+)\z")
    ancestors = {
        "suffix": F.when(numeric, "").otherwise(last(length)),
        "domain": F.when(numeric, name).otherwise(last(length + 1)),
    }
    return (
        hosts.withColumn("labels", F.split(name, r"\."))
        .withColumns(ancestors)
        .drop("labels")
    )


def estimate_prior_strength(children: DataFrame, parent: Sequence[str]) -> float:
    """Alpha plus beta of the prior that explains how the rates ``bad / n`` of siblings differ (Kleinman, 1973).

    Siblings scatter around their parent's rate by chance alone; the excess measures their real differences.
    """
    n, bad = F.col("n"), F.col("bad")
    families = (
        children.filter(n > 0)
        .groupBy(*parent)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n)).alias("scatter"),
            (F.sum(bad) * F.sum(n - bad) / F.sum(n) ** 2).alias("variance"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("leverage"),
        )
    )
    by_chance = F.col("variance") * F.col("freedom")
    excess, scale = families.agg(
        F.sum(F.col("scatter") - by_chance),
        F.sum(F.col("variance") * F.col("leverage") - by_chance),
    ).first()
    if not scale or scale < 1e-9:
        return DEFAULT_PRIOR
    return (
        round(min(max(scale / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR), 6)
        if excess > 0
        else STRONGEST_PRIOR
    )


def _aggregate_to_parent(
    children: DataFrame, parent: Sequence[str], strength: float
) -> DataFrame:
    """The children's evidence on their parent. However many pages one has, it is a single draw from the prior."""
    worth = (strength + 1) / (strength + F.col("n"))
    return children.groupBy(*parent).agg(
        *[F.sum(worth * F.col(count)).alias(count) for count in ("n", "bad")]
    )


def compute_host_reputation(
    outcomes: DataFrame, confidence: float = 0.95, suffixes: Sequence[str] = SUFFIXES
) -> DataFrame:
    """Per ``host`` of the rows ``(url, bad)``: ``n_labelled``, ``n_bad``, ``bad_rate`` and ``bad_rate_low``.

    ``bad_rate`` is the posterior mean. The true rate is above ``bad_rate_low`` with the given ``confidence``, by the
    normal approximation to the beta posterior. A null ``bad`` only asks for the host's reputation.
    """
    bad = F.col("bad").cast("boolean")
    counts = outcomes.groupBy(lower_ascii(_url_part(1)).alias("host")).agg(
        F.count(bad).cast("double").alias("n"),
        F.count_if(bad).cast("double").alias("bad"),
    )
    evidence = with_domain_and_suffix(counts, suffixes)
    levels = []
    for depth in reversed(range(len(LEVELS))):
        nodes = stage(evidence)
        levels.insert(0, (nodes, estimate_prior_strength(nodes, LEVELS[:depth])))
        evidence = _aggregate_to_parent(nodes, LEVELS[:depth], levels[0][1])

    n, bad = evidence.first()
    overall = round(((bad or 0) + 1) / ((n or 0) + 2), 12)
    rated = None
    for depth, (nodes, strength) in enumerate(levels):
        if depth:
            priors = stage(
                rated.select(*LEVELS[:depth], F.col("bad_rate").alias("prior"))
            )
            nodes = left_join_lookup(nodes, priors, LEVELS[:depth], LEVELS[depth])
        else:
            nodes = nodes.withColumn("prior", F.lit(overall))
        rated = nodes.withColumn(
            "bad_rate",
            (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength),
        )

    rate = F.col("bad_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + levels[-1][1] + 1))
    return rated.select(
        "host",
        F.col("n").cast("bigint").alias("n_labelled"),
        F.col("bad").cast("bigint").alias("n_bad"),
        rate,
        F.greatest(
            rate - NormalDist().inv_cdf(confidence) * deviation, F.lit(0.0)
        ).alias("bad_rate_low"),
    )


def _match_url_rule(rules: Sequence[UrlRule]) -> Column:
    """The ``rule`` and ``verdict`` of the longest rule that fits; of equally long ones, one that blocks."""
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule must allow or block, not {', '.join(sorted(unknown))}"
        )
    dotted = F.concat(F.lit("."), "host")
    ruling = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        fits = dotted.endswith(f".{rule.host.lower()}") & F.col("path").startswith(
            rule.path
        )
        decided = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        ruling = ruling.when(fits, decided)
    return ruling


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    **options,
) -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, the columns of ``host_reputation``, ``rule`` and ``verdict``.

    ``outcomes`` has the ``url`` of labelled pages and whether each was ``bad``. The host follows the first ``://`` up
    to ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path follows up to ``?`` or ``#``. The longest of the
    ``rules`` that fits decides. Without one, a page is blocked if ``bad_rate_low`` is above ``max_bad_rate``.

    A null url, or one without ``://``, has an empty host and path and is judged by that host. Urls of any length
    count whole. Repeated outcomes each count, and with none, only rules block. A bound equal to the limit allows. New
    columns replace any namesakes, and other columns stay. No pages give no rows.
    """
    asked = pages.select("url", F.lit(None).cast("boolean"))
    hosts = stage(
        compute_host_reputation(
            outcomes.select("url", F.col("bad").cast("boolean")).union(asked), **options
        )
    )
    located = pages.withColumns(
        {"host": lower_ascii(_url_part(1)), "path": _url_part(2)}
    )
    ruling = unique_column_name(pages, "ruling")
    by_reputation = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return (
        left_join_lookup(
            located, hosts, ["host"], "page_id" if "page_id" in pages.columns else "url"
        )
        .withColumn(ruling, _match_url_rule(rules))
        .withColumns(
            {
                "rule": F.col(ruling)["rule"],
                "verdict": F.coalesce(F.col(ruling)["verdict"], by_reputation),
            }
        )
        .drop(ruling)
    )


def propagate_labels_to_pages(
    pages: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Carry labels back from documents to the pages that they were taken from, as rows ``(url, bad)``.

    A page and a document belong together if the page's ``<article>``, without headline and markup, has the same
    letters and digits as the text. A label is bad if its ``quality`` is 0 or its ``toxic`` 1, and a page is bad if at
    least half of the labels of its text are. Pages without a labelled text are left out.
    """

    def content(text: Column) -> Column:
        return F.unhex(
            F.sha2(F.regexp_replace(text, _NON_ALPHANUMERIC, ""), 256)
        ).alias("content")

    article = F.substring_index(
        F.regexp_extract("html", r"(?s)<article\b[^<>]*>(.*)", 1), "</article>", 1
    )
    body = F.regexp_replace(article, r"<h1\b[^<>]*+>[^<]*+</h1>|<[^<>]*+>|&#?\w++;", "")
    bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    votes = (
        labels.groupBy("doc_id")
        .agg(F.count(bad).alias("n"), F.count_if(bad).alias("n_bad"))
        .filter("n > 0")
    )
    texts = stage(docs.select("doc_id", content(text_or_empty()))).filter(
        F.col("content") != content(F.lit(""))
    )
    verdicts = (
        texts.join(votes, "doc_id")
        .groupBy("content")
        .agg((2 * F.sum("n_bad") >= F.sum("n")).alias("bad"))
    )
    matched = left_join_lookup(
        stage(pages.select("url", content(body))), stage(verdicts), ["content"], "url"
    )
    return matched.filter(F.col("bad").isNotNull()).select("url", "bad")
