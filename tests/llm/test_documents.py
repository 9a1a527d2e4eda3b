"""Document operators against brute force and laws, on small made-up texts with odd rows among them."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from liftlens.llm import curriculum, language, line_dedup, near_dedup, packing, repeats, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
OPERATORS = {
    "mix": lambda d: curriculum.mix_sources(d),
    "shard": lambda d: sharding.assign_shards(d, 4),
    "pack": lambda d: packing.pack_documents(d),
    "language": lambda d: language.identify_language(d, language.fit_languages(d)),
    "lines": lambda d: line_dedup.remove_repeated_lines(d),
    "near": lambda d: near_dedup.keep_one_of_each_group(d),
    "repeats": lambda d: repeats.remove_repeats(d),
}


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abdefgiklmnoprstu") for _ in range(pick.randint(2, 7))) for _ in range(n)]


def _rows() -> list[tuple]:
    """Texts made up for the tests: copies, near copies, shared passages, nulls, empty and very long ones."""
    rows = []
    for i in range(24):
        words = _words(i, 140)
        rows.append((i, "\n".join(" ".join(words[k : k + 20]) for k in range(0, 140, 20)), "xa", f"s{i % 3}", 1))
    base = rows[3][1].split(" ")
    rows += [(100 + i, " ".join([*base[: 10 + i], "changed", *base[11 + i :]]), "xa", "s0", 1) for i in range(6)]
    rows += [(200 + i, rows[5][1], "xa", None, 1) for i in range(5)]
    rows += [(300, " ".join(_words(50, 60) + rows[7][1].split()[30:95] + _words(51, 9)), "xa", "s1", 1)]
    rows += [(400, None, None, None, None), (401, "", "xa", "s1", 0), (402, " \n\t ", "xa", "s1", 3), (None, "no id here", None, "s2", 10)]
    rows += [(403, " ".join(_words(60, 9000)), "xa", "s2", 1), (404, "one", "xa", "s1", 3), (404, "one", "xa", "s1", 3), (405, "123 456", "xa", "s1", 7)]
    short = ["one", "read more", "more read", "a b c d", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 9 10", "1 2 3 4 5 6 7 8"]
    rows += [(500 + i, "\n".join([*short[i:], "", " ".join(_words(70 + i, 12)), *short[:i]]), "xa", "s2", 1) for i in range(3)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).persist()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, documents, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    clashing = documents.where("doc_id < 8").withColumns({c: F.lit("x") for c in ("size", "position", "shard", "score", "n", "group", "n_removed", "bundle", "key")})
    assert OPERATORS[name](clashing).count() >= 5


def test_mix_comes_near_its_targets_in_schedule_order(documents):
    rows = curriculum.mix_sources(documents).collect()
    assert {r.doc_id for r in rows} == {r[0] for r in _rows()}
    taken, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        if not r["pass"]:
            taken[r.source] += r.taken
            targets[r.source] = r.target
            largest[r.source] = max(largest[r.source], r["size"])
        assert r.taken <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(sum(len((t or "").split()) for _, t, *_ in _rows()))
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)
    placed = [r.position for r in rows if r.position is not None]
    assert placed == sorted(placed) and 0 <= placed[0] and placed[-1] <= 1


def test_time_inverts_the_integrated_schedule(spark):
    schedule = ((0.0, 1.0), (0.25, 3.0), (1.0, 0.0))
    demand = spark.createDataFrame([(0.0, 0.0), (0.5, 0.25), (1.625, 1.0)], "demand double, time double")
    for r in demand.withColumn("got", curriculum._time_of(F.col("demand"), curriculum._as_literal(schedule))).collect():
        assert r.got == pytest.approx(r.time)


def test_shards_are_balanced_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, " ".join(_words(i // 2, 30)), None, None, None) for i in range(4000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 4).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_hot_text_leaves_shards_balanced(spark):
    rows = [(i, " ".join(_words(i if i % 3 else 7, 12)), None, None, None) for i in range(1000)] + [(2000 + i, None, None, None, None) for i in range(3)]
    got = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 8).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == 1003 and len(sizes) == 8 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_is_an_exact_round_trip(documents):
    pieces, used = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents).collect():
        pieces[r.doc_id].append((r.piece, r.text))
        used[r.sequence, r.capacity].append((r.offset, r.n_words + 1))
    texts = {d: t for d, t, *_ in _rows()}
    for d, parts in pieces.items():
        if d != 404:  # There are two rows of this id.
            assert texts[d] is None or "".join(t for _, t in sorted(parts)) == texts[d]
    for (_, capacity), spans in used.items():
        end = 0
        for offset, n in sorted(spans):
            assert offset == end
            end += n
        assert end <= capacity and (capacity == min(packing.CAPACITIES) or end > capacity // 2)


def test_packed_sequences_keep_the_training_order(spark):
    docs = spark.createDataFrame([(i, " ".join(_words(i, 60)), "xa", f"s{i % 3}", 1) for i in range(900)], SCHEMA)
    times = defaultdict(list)
    for r in curriculum.mix_sources(docs).where("pass is not null").collect():
        times[r.doc_id].append(r.position)
    packed = sorted(corpus_pipeline.pack(spark, corpus_pipeline.mix(spark, docs, ""), "").collect(), key=lambda r: r.sequence)
    assert len(packed) == sum(map(len, times.values())) > len(times)
    assert len({(r.sequence, r.doc_id) for r in packed}) == len(packed)
    latest = 0.0
    for r in packed:
        if len(times[r.doc_id]) == 1:
            assert times[r.doc_id][0] > latest - 0.15
            latest = max(latest, times[r.doc_id][0])


def test_a_language_left_out_of_training_is_rejected(spark):
    # Three languages made up of syllables of their own over the same letters.
    def text(seed, lang, words):
        pick = random.Random(seed)
        syllables = [a + b for k, a in enumerate("bdfglmnprst") for j, b in enumerate("aeiou") if (k + j) % 3 == lang]
        return " ".join("".join(pick.choice(syllables) for _ in range(3)) for _ in range(words))

    rows = [(i, text(i, i % 3, 15 + i % 90), f"x{i % 3}", None, None) for i in range(600)]
    model = language.fit_languages(spark.createDataFrame([r for r in rows[:450] if r[2] != "x2"], SCHEMA))
    got = language.identify_language(spark.createDataFrame(rows[450:], SCHEMA), model).collect()
    assert not any(r.accepted for r in got if r.lang == "x2")
    assert sum(r.accepted for r in got if r.lang != "x2") >= 98


def test_languages_are_told_apart_and_foreign_text_is_rejected(spark):
    def text(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(letters) for _ in range(5)) for _ in range(30))

    rows = [(i, text(i, "abcdefgh" if i % 2 else "stuvwxyz"), "first" if i % 2 else "second", None, None) for i in range(80)]
    model = language.fit_languages(spark.createDataFrame(rows[:60], SCHEMA))
    odd = [(900, "это другой язык", None, None, None), (901, "12 + 3", None, None, None), (902, None, None, None, None)]
    got = {r.doc_id: r for r in language.identify_language(spark.createDataFrame(rows[60:] + odd, SCHEMA), model).collect()}
    assert all(got[i].lang_pred == lang and got[i].accepted and 0 < got[i].score <= 1 for i, _, lang, *_ in rows[60:])
    assert not got[900].accepted
    assert [(got[i].lang_pred, got[i].score) for i in (901, 902)] == [("und", 0.0)] * 2


def test_estimates_miss_fewer_pairs_than_bands():
    share, n = near_dedup.PERCENT / 100, near_dedup.MINIMA
    chance = 0.5**near_dedup.BITS
    alike = share + (1 - share) * chance
    missed = sum(math.comb(n, k) * alike**k * (1 - alike) ** (n - k) for k in range(n + 1) if (k / n - chance) / (1 - chance) < share - near_dedup.MARGIN)
    assert missed < (1 - share**near_dedup.BAND) ** (n // near_dedup.BAND)


def test_near_duplicates_equal_brute_force(documents):
    rows = [(d, (t or "").lower().split()) for d, t, *_ in _rows() if d is not None]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    want = {(d, len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group, strict=True)}
    found = near_dedup.near_duplicates(documents).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    left = [r.doc_id for r in near_dedup.keep_one_of_each_group(documents).collect()]
    assert len(left) == len(set(left)) == len({c for _, _, c in want}) + 1


def test_repeated_passages_equal_brute_force(documents):
    rows = [(d, (t or "").split()) for d, t, *_ in _rows() if d is not None]
    first: dict[tuple, int] = {}
    for d, w in rows:
        for i in range(len(w) - 49):
            first[tuple(w[i : i + 50])] = min(first.get(tuple(w[i : i + 50]), d), d)
    got = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    for d, w in rows:
        covered = {k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < d for k in range(i, i + 50)}
        assert (got[d].n_words, got[d].n_removed, got[d].text) == (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))


def test_repeated_lines_equal_brute_force(documents):
    lines = [((d, i), set(x.split())) for d, t, *_ in _rows() if d is not None for i, x in enumerate((t or "").split("\n"))]
    lines = sorted((x for x in lines if x[1]), key=lambda x: x[0])
    want = defaultdict(int)
    for place, a in {p: a for p, a in lines}.items():
        want[place[0]] += any(100 * len(a & b) >= 90 * len(a | b) for p, b in lines if p < place)
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert {d: r.n_removed for d, r in got.items() if r.n_removed} == {d: n for d, n in want.items() if n}
    assert got[0].text == _rows()[0][1] and got[400].text is None
    assert got[502].text == "\n" + " ".join(_words(72, 12))


def test_the_pipeline_keeps_unlabelled_texts_and_one_of_each_copy(spark, documents, tmp_path):
    def packed(docs, name):
        folder = tmp_path / name
        docs.write.parquet(f"{folder}/documents.parquet")
        rows = corpus_pipeline.run(spark, str(folder)).collect()
        found = defaultdict(set)
        for r in rows:
            found[r.doc_id].add(r.text)
        return found

    labelled, unlabelled = packed(documents, "labelled"), packed(documents.withColumn("lang", F.lit(None).cast("string")), "unlabelled")
    for found in (labelled, unlabelled):
        assert sum(d in found for d in range(24)) >= 15  # Each document stands for itself; the mix may pass some over.
        assert len(found.keys() & {5, *range(200, 205)}) <= 1 and len(found.keys() & {3, *range(100, 106)}) <= 1
