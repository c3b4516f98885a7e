"""Near copies found by the signature forest against a brute-force comparison, on made-up texts."""

import random
import re

import numpy as np
import pytest

from vitrina.llm import signature_forest

SCHEMA = "doc_id long, text string, id string, component long, tree string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def some_words(rng, count):
    return ["".join(rng.choices(("ra", "to", "li", "mon", "ke", "su"), k=rng.randint(2, 4))) for _ in range(count)]


def near_and_odd_texts():
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "a b c d e", "a b c d E", "x " * 5000]
    passage = some_words(rng, 60)
    for _ in range(30):  # copies with up to three changed words, and texts that share a passage only
        base = some_words(rng, 120)
        texts.append(" ".join(base))
        for changes in range(1, 5):
            copy = list(base)
            for place in rng.sample(range(120), changes):
                copy[place] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(some_words(rng, 30) + passage + some_words(rng, 10)))
    return texts


def groups(found):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()}


def test_groups_equal_brute_force(spark):
    texts = near_and_odd_texts()
    assert groups(signature_forest.near_copies(table(spark, texts))) == brute_groups(texts)


def test_crowded_regions_and_large_families(spark, monkeypatch):
    monkeypatch.setattr(signature_forest, "PART_SETS", 25)
    rng = random.Random(12)
    base = some_words(rng, 300)
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 2)]  # 150 copies of one text
    texts += [" ".join(base[:120] + some_words(rng, 180)) for _ in range(20)]
    assert groups(signature_forest.near_copies(table(spark, texts))) == brute_groups(texts)


def test_borders_between_ranges(spark):
    texts = near_and_odd_texts()
    settings = {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert groups(signature_forest.near_copies(table(spark, texts))) == brute_groups(texts)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = " ".join(some_words(random.Random(13), 50))
    rows = [(3, text), (5, text), (5, "other words"), (None, text), (None, "alone"), (None, None), (9, None)]
    found = signature_forest.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=str) == sorted(
        [(3, 46, 3, True), (5, 46, 3, False), (5, 1, 5, True), (None, 46, 3, False), (None, 1, None, True),
         (None, 0, None, True), (9, 0, 9, True)], key=str)
    assert signature_forest.near_copies(table(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_first_of_component(seed):
    rng = np.random.default_rng(seed)
    one, other = rng.integers(0, 60, (2, 45))
    want = list(range(60))
    for a, b in zip(one.tolist(), other.tolist()):
        low, high = sorted((want[a], want[b]))
        want = [low if g == high else g for g in want]
    assert signature_forest.first_of_component(60, one, other).tolist() == want
