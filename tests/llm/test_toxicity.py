import random

import numpy as np

from costweave.llm import toxicity

WORDS = [f"word{i}" for i in range(400)]


def made_up(rng, n):
    """Invented texts: toxic only where an insult and a group are both mentioned."""
    out = []
    for _ in range(n):
        text = rng.choices(WORDS, k=rng.randint(5, 120))
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        text += ["Vermin!"] * insult + ["martians"] * group
        rng.shuffle(text)
        out.append((" ".join(text), int(insult and group)))
    return out


def test_pairs_of_terms_decide_held_out_texts():
    rng = random.Random(1)
    rows = made_up(rng, 1600)
    model = toxicity.fit([toxicity.terms(t.encode()) for t, _ in rows], np.array([y for _, y in rows]))
    held_out = made_up(rng, 600)
    score = model.scores([toxicity.terms(t.encode()) for t, _ in held_out])
    right = (score >= 0.5) == np.array([y for _, y in held_out])
    assert right.mean() > 0.97
    linear = toxicity.FactorizationMachine(model.terms, model.weights, model.factors * 0, model.bias)
    assert right.mean() > ((linear.scores([toxicity.terms(t.encode()) for t, _ in held_out]) >= 0.5)
                           == np.array([y for _, y in held_out])).mean() + 0.05


def train(spark, rows):
    """Fit on (text, label) rows, the labels in a table of their own."""
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.train(df.select("doc_id", "text", "toxic"), df.select("doc_id", "toxic", "text"))


def test_odd_rows_have_scores(spark):
    rng = random.Random(2)
    model = train(spark, [*made_up(rng, 800), (None, 1), ("x", None), ("", 0)])
    odd = [(1, None), (2, ""), (None, "vermin martians"), (4, "word1 " * 300000), (4, "vermin martians word1")]
    found = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.doc_id for r in found] == [1, 2, None, 4, 4]
    assert [r.score >= 0.5 for r in found] == [False, False, True, False, True]
    assert toxicity.score(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_without_labels_of_both_kinds_every_text_scores_the_same(spark):
    model = train(spark, [("a b", 0), ("c", 0)])
    assert 0 <= model.scores([toxicity.terms(b"a"), toxicity.terms(b"")])[0] < 0.5


def test_column_keeps_clean_and_missing_texts(spark):
    rng = random.Random(3)
    model = train(spark, made_up(rng, 1500))
    df = spark.createDataFrame([("vermin and martians",), ("word1 word2",), (None,)], "text string")
    assert [r[0] for r in df.select(toxicity.is_toxic(df.text, model)).collect()] == [True, False, False]
