"""Filtering urls by rules and by the reputation of their hosts.

Rules decide first. Other urls are judged by labelled outcomes of pages from
the same host. Most hosts have few, so their rate of bad pages is shrunk by
empirical Bayes: a host's beta prior is centred on its registered domain, the
domain's on its suffix, and that on all pages. How far each level is trusted
is estimated from how much rates really differ on it. A host is blocked when
its rate is high even at the lower bound of its posterior.

Pages are counted per host before anything else, so a host of any size is one
row, and pages are joined with hosts only for the verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift.llm.storage import stored

#: (host and path, verdict); a rule fits its host, all subdomains of it, and
#: urls whose path starts with the rule's.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
MOST_BAD = 0.3      # share of bad pages above which a host is blocked
DEVIATIONS = 1.645  # lower bound: so many posterior deviations below the mean
LEVELS = ("suffix", "domain", "host")
#: Common suffixes of two labels, under which others register their domains.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx",
                      "com.sg", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower
    case (A-Z only); empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fit = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def host_reputations(pages: DataFrame) -> DataFrame:
    """Reputation of every host in ``pages`` (``host``, and ``bad``: 1, 0 or
    null where unlabelled): ``pages``, ``bad_pages``, ``rate`` (posterior mean)
    and ``lower_bound``. Hosts without labelled pages get what their domain
    suggests. A registered domain is its suffix and one label more."""
    named = pages.select(F.coalesce("host", F.lit("")).alias("host"), "bad").groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_pages"))
    last = lambda labels: F.substring_index("host", ".", -labels)
    long = last(2).isin(*TWO_LABEL_SUFFIXES)
    level = stored(named.withColumns({"domain": F.when(long, last(3)).otherwise(last(2)), "suffix": F.when(long, last(2)).otherwise(last(1))}), "host-counts")
    overall = level.agg(F.sum("bad_pages") / F.greatest(F.sum("pages"), F.lit(1))).first()[0] or 0.0
    parents, above = None, []
    for name in LEVELS:
        own = level.groupBy(*above, name).agg(F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages"))
        own = own.withColumn("prior", F.lit(overall)) if parents is None else own.join(parents, above)
        strength = _strength(own)
        mean = (F.col("bad_pages") + strength * F.col("prior")) / (F.col("pages") + strength)
        above = [*above, name]
        parents = own.select(*above, mean.alias("prior"))
    spread = F.sqrt(mean * (1 - mean) / (F.col("pages") + strength + 1))
    return own.select("host", "pages", "bad_pages", mean.alias("rate"), F.greatest(F.lit(0.0), mean - DEVIATIONS * spread).alias("lower_bound"))


def _strength(level: DataFrame) -> float:
    """Weight of a level's priors, in pages. Rates that differ no more than by
    chance give a large weight, rates far from their priors a small one
    (method of moments for the beta-binomial)."""
    p, n = F.col("prior"), F.col("pages")
    chance = p * (1 - p)
    off, expected, room = level.where("pages > 0").agg(
        F.sum(n * (F.col("bad_pages") / n - p) ** 2), F.sum(chance), F.sum(chance * (n - 1))).first()
    overlap = (off - expected) / room if room else 0.0
    return 1 / min(max(overlap, 1e-3), 0.5) - 1


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_bad: float = MOST_BAD,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (null where
    none fits), ``verdict`` (allow or block) and the host's ``lower_bound``.

    ``outcomes`` has ``url`` and ``bad`` (1 or 0) of labelled pages. A null url
    or one without ``://`` has an empty host, which has a reputation like any
    other. Without outcomes every url that no rule blocks is allowed.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    seen = parts.select("host", F.lit(None).cast("int").alias("bad")).union(
        outcomes.select(url_host(F.col("url")), F.col("bad").cast("int")))
    reputations = stored(host_reputations(seen).select("host", "lower_bound"), "reputations")
    judged = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)).join(reputations, "host")
    own = F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", own).alias("verdict"), "lower_bound")


def page_verdicts(spark, folder: str) -> DataFrame:
    """Verdict on every page of ``folder``. A page's path names the document
    made from it; the page was bad if that is labelled toxic or of no quality."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    made = pages.select("url", F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})", 1).try_cast("long").alias("doc_id"))
    outcomes = made.join(labels, "doc_id").select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return judge_urls(pages, outcomes)
