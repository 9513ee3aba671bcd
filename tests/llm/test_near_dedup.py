import random

import numpy as np

from costweave.llm import near_dedup
from costweave.llm.components import connected_components

SCHEMA = "doc_id long, text string, component string, set_key string"


def brute_force(rows, width, percent):
    """Smallest reachable id per id, comparing every pair of shingle sets."""
    sets = {}
    for doc_id, text, *_ in rows:
        w = (text or "").encode().lower().split()
        n = min(width, len(w))
        sets[doc_id] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[b] < low[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low[a], changed = low[b], True
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


def test_equal_minima_estimate_similarity():
    draw = np.random.default_rng(5)
    family = near_dedup.hash_family(300)
    for size, share in ((50, 0.8), (3000, 0.8), (3000, 0.3)):
        errors = []
        for _ in range(30):
            items = draw.integers(0, 2**64, size, np.uint64)
            common = round(2 * size * share / (1 + share))
            other = np.concatenate([items[:common], draw.integers(0, 2**64, size - common, np.uint64)])
            same = near_dedup.minima(items, *family) == near_dedup.minima(other, *family)
            errors.append(same.mean() - common / (2 * size - common))
        # 300 independent functions have a standard error of at most 0.029 a pair.
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.045


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(5, 5), (7, 6), (None, 3), (500, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200, 202: 200, 500: 0}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    rows = [(1000, None, "x", None), (1001, "", None, "y"), (1002, " \n", None, None), (1003, "one", "", ""),
            (1004, "ONE", None, None), (1005, "a b", None, None), (1006, "a  b c", None, None)]
    for i in range(150):  # near copies at very different distances, drifting into chains
        base = list(base)
        if i % 10 == 0:
            base = [f"g{i}x{k}" for k in range(60)]
        for _ in range(rng.randint(0, 3)):
            base[rng.randrange(60)] = f"e{rng.randrange(10**6)}"
        rows.append((i, " ".join(base), None, None))
    rows += [(300 + i, "the same short text again", None, None) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(df, 2, 80).collect()}
    assert found == brute_force(rows, 2, 80)


def test_hot_group_of_near_copies_is_one_component(spark):
    text = [f"t{i}" for i in range(200)]
    rows = [(i, " ".join([*text[:i % 200], f"n{i}", *text[i % 200 + 1:]]), None, None) for i in range(600)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), 5, 80)
    assert [r.doc_id for r in kept.collect()] == [0] and kept.columns == ["doc_id", "text", "component", "set_key"]


def test_empty_table(spark):
    assert near_dedup.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
