"""URL filtering: house rules first, then the reputation of the host."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.frames import stored
from liftlens.operators.skew import skew_safe_join

#: A host is blocked when it is this sure that more than this share of its pages is bad.
MOST_BAD = 0.5
SURE = 0.95
#: Suffixes of two labels under which anyone can register a domain; all others are taken to have one label.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr", "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "com.tw", "com.hk", "com.sg", "co.in", "co.za", "co.il")
#: Up to this many blocked hosts are copied to every task.
BROADCAST_HOSTS = 200_000
#: Correlation of outcomes within a group: what is assumed for weighting and without data, and the range of estimates.
CORRELATION, LEAST, MOST = 0.1, 1e-4, 0.5


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``, or null.

    A rule is a verdict and a text like ``example.org/en/``: a host with all its subdomains, and the beginning of the
    path. Of equally long rules the one listed first wins.
    """
    fitting = F.lit(None)
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting if rules else F.lit(None).cast("struct<verdict: string, rule: string>")


def beta_cdf(x: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability that a beta variable is at most ``x``, by the continued fraction of the incomplete beta function."""
    flipped = x > (a + 1) / (a + b + 2)
    a, b, at = np.where(flipped, b, a), np.where(flipped, a, b), np.where(flipped, 1 - x, x)
    gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(gamma(a + b) - gamma(a) - gamma(b) + a * np.log(at) + b * np.log1p(-at)) / a
    tiny = 1e-300
    c, d = np.ones_like(at), 1 / (1 - (a + b) * at / (a + 1))
    fraction, step = d.copy(), 1
    while True:
        change = np.ones_like(at)
        for top in (step * (b - step) * at / ((a + 2 * step - 1) * (a + 2 * step)), -(a + step) * (a + b + step) * at / ((a + 2 * step) * (a + 2 * step + 1))):
            d = 1 / np.where(np.abs(1 + top * d) < tiny, tiny, 1 + top * d)
            c = np.where(np.abs(1 + top / c) < tiny, tiny, 1 + top / c)
            change = c * d
            fraction = fraction * change
        if (np.abs(change - 1) < 1e-12).all() or step > 100_000:
            break
        step += 1
    return np.where(flipped, 1 - front * fraction, front * fraction)


def _shrunk(groups: DataFrame, parent: Column) -> DataFrame:
    """Add ``strength`` and ``mean``: the share of bad pages of each group, drawn towards its parent's share.

    The prior is a beta distribution around the parent's share. Its strength, counted in pages, follows from how much
    further the groups lie from their parents than chance alone would take them.
    """
    n, bad = F.col("n"), F.col("bad")
    rows = groups.withColumn("_parent", parent)
    spread = (bad - n * F.col("_parent")) ** 2 / (n * F.col("_parent") * (1 - F.col("_parent")))
    weight = (n - 1) / (1 + (n - 1) * CORRELATION) ** 2
    excess, pairs = rows.where("n > 1").agg(F.sum(weight * (spread - 1)), F.sum(weight * (n - 1))).first()
    correlation = min(MOST, max(LEAST, excess / pairs)) if pairs else CORRELATION
    strength = 1 / correlation - 1
    mean = (bad + strength * F.col("_parent")) / (n + strength)
    return rows.withColumns({"strength": F.lit(strength), "mean": mean})


def host_reputation(pages: DataFrame, most_bad: float = MOST_BAD) -> DataFrame:
    """The posterior share of bad pages of every host, from pages of which some are labelled.

    Needs ``url`` and ``bad`` (null where unknown). Hosts are drawn towards their registered domain, domains towards
    their suffix, and suffixes towards all pages, each as far as its own labelled pages leave room. Addresses and names
    without a dot have no domain and are drawn towards all pages. Returns ``host``,
    ``domain``, ``suffix``, ``n`` (labelled pages), ``bad`` (how many of them are), ``mean`` (the expected share) and
    ``risk``: the probability that more than ``most_bad`` of the host's pages are bad.
    """
    bare = F.regexp_replace(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.+$", "")
    labels = F.split(bare, r"\.")
    doubled = F.array_join(F.slice(labels, -2, 2), ".").isin(*DOUBLE_SUFFIXES) & (F.size(labels) > 2)
    length = F.when(doubled, 2).otherwise(1)
    single = (F.size(labels) < 2) | bare.rlike(r"^[\d.]+$|^\[")
    counted = pages.select(url_host(F.col("url")).alias("host"), "bad").groupBy("host")
    hosts = counted.agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad")).withColumns({
        "suffix": F.when(single, bare).otherwise(F.array_join(F.slice(labels, -length, length), ".")),
        "domain": F.when(single, bare).otherwise(F.array_join(F.slice(labels, -length - 1, length + 1), ".")),
    })
    hosts = stored(hosts, "hosts")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = stored(hosts.groupBy("domain", "suffix").agg(*sums), "domains")
    suffixes = domains.groupBy("suffix").agg(*sums)
    n, bad = suffixes.agg(*sums).first()
    whole = ((bad or 0) + 0.5) / ((n or 0) + 1)
    suffixes = _shrunk(suffixes, F.lit(whole)).select("suffix", F.col("mean").alias("_above"))
    domains = _shrunk(domains.join(suffixes, "suffix"), F.col("_above")).select("domain", "suffix", F.col("mean").alias("_above"))
    hosts = _shrunk(hosts.join(domains, ["domain", "suffix"]), F.col("_above"))

    def above(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array(1 - beta_cdf(most_bad, a.to_numpy(), b.to_numpy()))

    prior = F.col("strength") * F.col("_above")
    a, b = F.col("bad") + prior, F.col("n") - F.col("bad") + F.col("strength") - prior
    risk = F.arrow_udf(above, "double", F.ArrowUDFType.SCALAR_ITER)(a, b)
    return hosts.select("host", "domain", "suffix", "n", "bad", "mean", risk.alias("risk"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), most_bad: float = MOST_BAD, sure: float = SURE) -> DataFrame:
    """Allow or block every page by its url.

    Needs ``url`` and ``bad`` (the known outcome of a labelled page, else null); other columns are carried along. Adds
    ``host``, ``path``, ``rule`` (the longest of ``rules`` that fits, else null) and ``verdict``: the rule's, else
    ``block`` for hosts that have more than ``most_bad`` bad pages with a probability of at least ``sure``, else
    ``allow``. A host with few labelled pages is judged mostly by its domain's and suffix's.

    Urls that are null or have no ``://`` have an empty host and path, and are judged together. Repeated rows each count.
    Without any labelled page, only rules block. Result columns replace columns of the same name.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.select(*kept, host.alias("host"), path.alias("path"))
    placed = placed.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    distrusted = stored(host_reputation(pages, most_bad).where(F.col("risk") >= sure).select("host"), "blocked-hosts")
    blocked = distrusted.withColumn("_blocked", F.lit(True))
    if distrusted.count() <= BROADCAST_HOSTS:
        judged = placed.join(F.broadcast(blocked), "host", "left")
    else:
        judged = skew_safe_join(placed, blocked, ["host"], "left")
    verdict = F.coalesce("_fit.verdict", F.when(F.col("_blocked"), "block"), F.lit("allow"))
    return judged.select(*kept, "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"))
