"""Judge URLs by fixed rules first, then by the reputation of their host.

A host's reputation is the share of its labelled pages that turned out good.
Few hosts have enough labelled pages to be judged by these alone, so each share
is shrunk towards what is known above the host: a beta-binomial prior leads
from all pages to the suffix (``org``), from there to the registered domain
(``example.org``) and on to the host (``blog.example.org``).  How strongly each
level pulls is estimated from how much the shares below it differ.  A host is
blocked only if even the upper bound of its posterior share is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockscope.llm.storage import cut_lineage
from dockscope.sources.feed import read_table

#: (host, start of the path, verdict).  A rule fits its host and all subdomains; the longest fitting rule wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: A host is blocked when its share of good pages is below this with high probability.
MIN_GOOD = 0.5
#: Posterior standard deviations between the expected share and its upper bound.
BOUND_DEVIATIONS = 1.645
#: Suffixes of two parts below which domains are registered; any other suffix has one part.
TWO_PART_SUFFIXES = (
    "ac.jp", "ac.nz", "ac.uk", "co.id", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.th", "co.uk", "co.za", "com.ar", "com.au", "com.br",
    "com.cn", "com.hk", "com.mx", "com.my", "com.sg", "com.tr", "com.tw", "com.ua", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")
#: Words of its own that a good page has at least.
MIN_PAGE_WORDS = 50
#: Trades that a good page's host does not name.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "escort", "pills", "poker", "porn", "slots", "spam", "warez", "xxx")
#: Range for the weight of a prior, in pages.
PRIOR_PAGES = (1.0, 1000.0)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    plain = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(plain, "/", 1)
    return F.translate(host, _UPPER, _LOWER), F.substring(plain, F.length(host) + 1, F.length(plain))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null."""
    chosen = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _prior_weight(counts: DataFrame) -> float:
    """The weight, in pages, of the priors in ``(n, good, prior)``.

    It is the one at which the spread of the shares around their priors is
    what a beta-binomial distribution would give (method of moments).
    """
    row = counts.filter("n > 0").agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2).alias("spread"),
        F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior"))).alias("binomial"),
        F.sum("n").alias("pages"), F.count("*").alias("groups")).first()
    if not row["pages"]:
        return PRIOR_PAGES[0]
    spread, binomial = row["spread"] / row["pages"], row["binomial"] / row["pages"]
    chance = binomial * row["groups"] / row["pages"]
    weight = (binomial - spread) / (spread - chance) if spread > chance else PRIOR_PAGES[1]
    return min(max(weight, PRIOR_PAGES[0]), PRIOR_PAGES[1])


def _posterior(weight: float) -> Column:
    """Expected share of good pages after ``n`` pages under a prior of ``weight`` pages."""
    return (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)


def suffix_and_domain(host: Column, two_part: tuple[str, ...] = TWO_PART_SUFFIXES) -> tuple[Column, Column]:
    """Public suffix and registered domain of a host; both are the host itself if it has no more parts."""
    long = F.substring_index(host, ".", -2).isin(*two_part)
    return (F.when(long, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)),
            F.when(long, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)))


def host_reputation(pages: DataFrame, two_part_suffixes: tuple[str, ...] = TWO_PART_SUFFIXES) -> DataFrame:
    """``(host, expected, upper)`` from ``pages(host, good)``, where ``good`` is 1, 0 or, without a label, null.

    A host without labelled pages takes its domain's share.  If no page is
    labelled at all, both numbers are null.
    """
    suffix, domain = suffix_and_domain(F.col("host"), two_part_suffixes)
    hosts = cut_lineage(
        pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", domain).withColumn("suffix", suffix))
    sums = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(*sums).first()
    overall = total["good"] / total["n"] if total["n"] else None
    suffixes = hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall).cast("double"))
    suffixes = suffixes.select("suffix", _posterior(_prior_weight(suffixes)).alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix")
    domains = domains.select("domain", _posterior(_prior_weight(domains)).alias("prior"))
    judged = hosts.join(domains, "domain")
    weight = _prior_weight(judged)
    expected = _posterior(weight)
    deviation = F.sqrt(expected * (1 - expected) / (F.col("n") + weight + 1))
    return judged.select("host", expected.alias("expected"), (expected + BOUND_DEVIATIONS * deviation).alias("upper"))


def judge(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES,
          two_part_suffixes: tuple[str, ...] = TWO_PART_SUFFIXES) -> DataFrame:
    """``(id, host, path, rule, verdict, expected_good)`` per row of ``pages``.

    ``outcomes(id, good)`` labels some pages; where a page has several labels,
    one bad label makes it bad.  ``rule`` is null where the host's reputation
    decides, which allows everything as long as nothing is labelled.  URLs that
    are null or have no ``://`` share the empty host and are judged like it.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    labels = outcomes.groupBy("id").agg(F.min("good").alias("good"))
    reputation = host_reputation(rows.join(labels, "id", "left").select("host", "good"), two_part_suffixes)
    blocked = F.coalesce(F.col("upper") < MIN_GOOD, F.lit(False))
    return (
        rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).join(reputation, "host", "left")
        .select("id", "host", "path", "fit.rule",
                F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), F.col("expected").alias("expected_good"))
    )


def page_outcomes(pages: DataFrame, min_words: int = MIN_PAGE_WORDS, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """``(id, good)`` for every row of ``pages(page_id, url, html)``.

    A page is good (1) if it has at least ``min_words`` words outside of
    scripts, styles, navigation and tags, and its host has no part, between
    dots and hyphens, that names an unwanted trade.  A page without HTML is bad.
    """
    host, _ = host_and_path(F.col("url"))
    own = F.regexp_replace("html", "(?is)<(script|style|nav)\\b.*?</\\1>|<[^>]*>", " ")
    words = F.size(F.split(F.trim(F.regexp_replace(own, "\\s+", " ")), " "))
    named = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, unwanted)))
    return pages.select(F.col("page_id").alias("id"), (F.coalesce(words >= min_words, F.lit(False)) & ~named).cast("int").alias("good"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every row of ``pages``: ``page_id, host, path, rule, verdict, expected_good``."""
    pages = read_table(spark, tables_dir, "pages")
    return judge(pages, page_outcomes(pages)).withColumnRenamed("id", "page_id")
