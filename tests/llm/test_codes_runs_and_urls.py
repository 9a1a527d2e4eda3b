"""Vector codes, periodic runs and the url filter against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftlens.llm.periodic import collapse_runs, summarise_runs
from liftlens.llm.url_filter import beta_cdf, host_reputation, judge_urls
from liftlens.llm.vector_codes import compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _nearest(part, entries):
    return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(entries))


def _compressed(rows, parts, entries, rounds):
    """The definition, one row after the other."""
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for _, v, _ in rows] for p in range(parts)]
    books = [own[:entries] for own in cut]
    for _ in range(rounds):
        for book, own in zip(books, cut, strict=True):
            joined = defaultdict(list)
            for part in own:
                joined[_nearest(part, book)[1]].append(part)
            for k, members in joined.items():
                book[k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = [[_nearest(part, book) for part in own] for book, own in zip(books, cut, strict=True)]
    errors = [sum(near[i][0] for near in found) for i in range(len(rows))]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors, strict=True):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = ["".join(f"{near[i][1]:02x}" for near in found) for i in range(len(rows))]
    return [(i, c, e, by_label[label], digest) for (i, _, label), c, e in zip(rows, codes, errors, strict=True)]


@pytest.mark.parametrize("rows", [3, 120])
def test_codes_equal_their_definition(spark, rows):
    pick = np.random.default_rng(5)
    good = [(i, [float(x) for x in pick.normal(size=8).astype(np.float32)], None if i % 3 else i % 2) for i in range(rows)]
    good += [(rows, good[1][1], 1), (rows + 1, good[1][1], None), (rows + 2, [0.0] * 8, 1)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None] * 4, 1), (903, [math.inf] * 8, 1), (904, [1.0] * 4, 1), (905, [1e9] * 8, 1)]
    frame = spark.createDataFrame([(*r, "x") for r in good + odd], VECTORS)
    got = compress_vectors(frame, parts=4, entries=10).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
    assert sorted(map(tuple, got.collect())) == _compressed(good, 4, 10, 2)


def test_codes_of_nothing(spark):
    assert compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def _runs(words, shortest):
    """All maximal runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + period >= max(shortest, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _sequences():
    """Word sequences made up for the test: few different words, planted repetitions, and known hard cases."""
    pick = random.Random(2)
    texts = []
    for _ in range(150):
        words = [str(pick.randrange(pick.choice([1, 2, 3, 9]))) for _ in range(pick.randint(0, 80))]
        if len(words) > 20:
            start, period = pick.randrange(10), pick.randint(1, 20)
            words = [words[i if i < start else min(start + (i - start) % period, len(words) - 1)] for i in range(len(words))]
        texts.append(words)
    short, long, turns = ["a"], ["a", "b"], ["0"]
    for _ in range(9):
        short, long = long, long + short
        turns = turns + ["1" if w == "0" else "0" for w in turns]
    return [*texts, long, turns, ["x"] * 3000, (["a"] * 60 + ["b"]) * 5 + ["c"] + (["a"] * 60 + ["b"]) * 5]


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_equal_brute_force(spark, shortest):
    texts = _sequences()
    rows = [(i, "\n".join(words) if i % 2 else "  ".join(words), "x") for i, words in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (5000, None, "x"), (5001, " \t ", "x")], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(frame, shortest).collect()}
    assert len(got) == len(rows) + 2 and got[5000].text is None and got[5001].text == ""
    for i, words in enumerate(texts):
        expected = _runs(words, shortest)
        again = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == expected
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in again)
        assert got[i].n_runs == len(expected)


def test_summary_names_the_longest_run(spark):
    text = " ".join(["a"] * 14 + ["b", "c"] * 7 + ["d"])
    frame = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = sorted(summarise_runs(collapse_runs(frame)).collect())
    lines, left = hashlib.sha256(b"0,14,1\n14,14,2\n").hexdigest(), hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(one) == (1, 2, 0, 14, 1, 14000, lines, left)
    assert tuple(none)[:6] == (2, 0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_beta_probabilities_equal_binomial_sums():
    for a, b, x in [(3, 5, 0.4), (1, 1, 0.3), (40, 7, 0.9), (200, 100, 0.5)]:
        total = a + b - 1
        exact = sum(math.comb(total, k) * x**k * (1 - x) ** (total - k) for k in range(a, total + 1))
        assert float(beta_cdf(x, np.array([a]), np.array([b]))[0]) == pytest.approx(exact, abs=1e-12)


#: Hosts made up for the test: name, pages, and how many of each ten are bad.
HOSTS = [("a.good.com", 300, 0), ("b.bad.com", 300, 8), ("c.bad.com", 90, 9), ("one.good.com", 1, 10), ("e.shop.co.uk", 200, 3), ("10.0.0.1:80", 40, 9)]


def _pages(spark):
    rows = [(f"http://{host.upper()}/en/{i}?x=/#y", None if i % 4 == 3 else i % 10 < bad, "x") for host, n, bad in HOSTS for i in range(n)]
    rows += [("https://new.bad.com", None, "x")] * 2 + [(None, None, "x"), ("no url", True, "x"), ("http://", False, "x")]
    return spark.createDataFrame(rows, "url string, bad boolean, verdict string")


def test_reputation_draws_few_pages_towards_their_domain(spark):
    found = {r.host: r for r in host_reputation(_pages(spark)).collect()}
    assert (found["e.shop.co.uk"].domain, found["e.shop.co.uk"].suffix) == ("shop.co.uk", "co.uk")
    assert (found["10.0.0.1:80"].domain, found["10.0.0.1:80"].suffix) == ("10.0.0.1", "10.0.0.1")
    assert found["new.bad.com"].n == 0 and found["new.bad.com"]["mean"] > 0.7
    assert found["one.good.com"].bad == 1 and found["one.good.com"]["mean"] < 0.5
    assert abs(found["b.bad.com"]["mean"] - 0.8) < 0.05


def test_urls_are_judged_by_rules_then_reputation(spark):
    rules = [("allow", "bad.com/en/1"), ("block", "good.com/en/"), ("allow", "a.good.com/en/2"), ("block", "uk/")]
    judged = judge_urls(_pages(spark), rules)
    assert judged.count() == sum(n for _, n, _ in HOSTS) + 5
    for r in judged.distinct().collect():
        address = (r.url or "").partition("://")[2]
        host, path = address.split("/")[0].lower(), "/" + address.partition("/")[2].split("?")[0] if "/" in address else ""
        assert (r.host, r.path) == (host, path)
        fits = [(len(t), t, v) for v, t in rules if f".{host}".endswith("." + t.split("/")[0]) and path.startswith("/" + t.partition("/")[2])]
        blocked = host.endswith("bad.com") or host.startswith("10.")
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "block" if blocked else "allow"))
    unlabelled = judge_urls(_pages(spark).withColumn("bad", F.lit(None).cast("boolean")))
    assert unlabelled.where("verdict = 'block'").count() == 0
    assert judge_urls(_pages(spark).limit(0), rules).count() == 0
