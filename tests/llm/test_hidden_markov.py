import itertools
import random
from math import log10

import numpy as np
from pyspark.sql import functions as F

from costweave.llm import hidden_markov as hmm
from costweave.session import stash


def small_model(states=3, symbols=4, seed=0):
    draw = np.random.default_rng(seed)
    return hmm.Model(draw.dirichlet(np.ones(states)), draw.dirichlet(np.ones(states), states),
                     draw.dirichlet(np.ones(symbols), states).T)


def path_sums(model, sequence):
    """Probability and state counts of a sequence, adding up every path of states."""
    k, total = len(model.first), 0.0
    emitting, changes = np.zeros((len(sequence), k)), np.zeros((k, k))
    for path in itertools.product(range(k), repeat=len(sequence)):
        p = model.first[path[0]] * model.emit[sequence[0], path[0]]
        for a, b, s in zip(path, path[1:], sequence[1:], strict=False):
            p *= model.change[a, b] * model.emit[s, b]
        total += p
        for t, state in enumerate(path):
            emitting[t, state] += p
        for a, b in itertools.pairwise(path):
            changes[a, b] += p
    return total, emitting / total, changes / total


def test_likelihood_and_counts_equal_sums_over_all_paths():
    model, sequences = small_model(), [[0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0, 2, 2, 1, 0]]
    flat, lengths = np.concatenate(sequences).astype(np.uint16), np.array([len(s) for s in sequences])
    brute = [path_sums(model, s) for s in sequences]
    assert np.allclose(hmm.log_likelihoods(model, flat, lengths), np.log([b[0] for b in brute]))
    first, changes, symbols, emitting = hmm.expected_counts(model, flat, lengths)
    assert np.allclose(first, sum(b[1][0] for b in brute))
    assert np.allclose(changes, sum(b[2] for b in brute))
    for symbol in range(4):
        expected = sum(b[1][t] for b, s in zip(brute, sequences, strict=True) for t, x in enumerate(s) if x == symbol)
        assert np.allclose(emitting[symbols == symbol].sum(axis=0), expected)


def test_shares_of_repeated_symbols_add_up_over_many_blocks():
    draw = np.random.default_rng(1)
    symbols, shares = draw.integers(0, 50, 30000).astype(np.uint32), draw.random((30000, 3), np.float32)
    total = np.ones((51, 3))
    hmm.add_shares(total, symbols, shares)
    assert np.allclose(total[:50], [1 + shares[symbols == s].sum(axis=0, dtype=float) for s in range(50)], rtol=1e-12)
    assert (total[50] == 1).all()


def test_scores_beat_counts_on_held_out_texts_and_odd_rows_have_scores(spark):
    rng = random.Random(5)
    kinds = [[f"a{i}" for i in range(25)], [f"b{i}" for i in range(25)]]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=rng.randint(3, 60))), i % 5 == 0, 1.0) for i in range(400)]
    rows += [(None, None, False, None), (900, "", True, None), (900, " A1  new ", True, None), (901, "a1 " * 30000, False, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, test boolean, score double").repartition(3)
    found = hmm.score_texts(df, F.col("test"), states=4, rounds=8).collect()
    counts = {}
    for _, text, test, _ in rows:
        for word in [*(text or "").lower().split(), None]:
            if not test:
                counts[word] = counts.get(word, 0) + 1
    n, v = sum(counts.values()), len(counts)
    bases = sorted((i if i is not None else -1, len((t or "").split()) + 1,
                    sum(w in counts for w in [*(t or "").lower().split(), None]),
                    round(sum(log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in [*(t or "").lower().split(), None]), 6))
                   for i, t, *_ in rows)
    assert bases == sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found)
    assert all(r.train_tokens == n and r.score < 0 for r in found)
    tests = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in tests) > sum(r.base_score for r in tests) + 0.2 * sum(r.n_tokens for r in tests)


def test_rare_words_learn_their_own_states(spark):
    """Words seen twice, beside thousands of commoner ones: each fits where its own kind stands, not just any rare word."""
    rng, rows = random.Random(6), []
    for kind in "ab":
        rare = [f"{kind}{i}" for i in range(2000)] * 2
        rng.shuffle(rare)
        rows += [(0, " ".join(f"{kind}-{rng.randrange(3)} {w}" for w in rare[at:at + 20]), False) for at in range(0, len(rare), 20)]
    common = [f"c{i}" for i in range(17000)] * 3
    rows += [(0, " ".join(common[at:at + 500]), False) for at in range(0, len(common), 500)]
    for i in range(0, 1000, 20):
        rows += [(k, " ".join(f"a-{j % 3} {kind}{j}" for j in range(i, i + 20)), True) for k, kind in ((1, "a"), (2, "b"))]
    df = spark.createDataFrame(rows, "doc_id long, text string, test boolean")
    found = hmm.score_texts(df, F.col("test")).where("held_out").groupBy("doc_id").agg(F.sum("score"), F.sum("base_score")).collect()
    (_, fitting, base), (_, other, other_base) = sorted(found)
    assert abs(base - other_base) < 1e-6 and fitting > other + 0.1 * 1000


def test_first_states_come_from_the_starts_of_texts_alone(spark):
    text = "a " * 256 + "b " * 256
    df = spark.createDataFrame([(i, False, text.encode()) for i in range(40)], "doc_id long, held_out boolean, text binary")
    model = hmm.baum_welch(stash(hmm.encode(df), "texts"), states=2)
    assert model.first.max() > 0.9


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert hmm.score_texts(df, F.lit(False)).count() == 0
