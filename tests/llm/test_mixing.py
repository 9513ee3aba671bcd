from math import log

import pytest
from pyspark.sql import functions as F

from costweave.llm import mixing

TOKENS = {"big": 80_000, "mid": 15_000, "low": 5_000, "none": 0}


def test_exponent_meets_the_target():
    for target in (1.09, 0.8, 0.62):
        found = mixing.entropy(mixing.weights(TOKENS, mixing.find_exponent(TOKENS, target_entropy=target)))
        assert found == pytest.approx(target, abs=1e-6)
    assert mixing.find_exponent(TOKENS, target_entropy=log(3) + 1e-9) == 0
    shares = mixing.weights(TOKENS, mixing.find_exponent(TOKENS, max_repetition=3))
    assert max(mixing.repetitions(TOKENS, shares).values()) == pytest.approx(3, abs=1e-6)
    assert sum(shares.values()) == pytest.approx(1)


def test_stream_meets_the_weights_throughout(spark):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 10 else "small", "clash") for i in range(12_000)]
    rows += [(None, None, None, None), (20_001, "", "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, position string").repartition(4)
    mixed = mixing.mix(df, max_repetition=2.5).cache()
    assert mixed.where("pass_no = 0").select("doc_id", "text").exceptAll(df.select("doc_id", "text")).count() == 0
    assert mixed.where("pass_no = 0").count() == len(rows)
    words = F.size(F.split(F.trim("text"), " "))
    sizes = {r[0]: r[1] for r in df.where("source != ''").groupBy("source").agg(F.sum(words)).collect()}
    read = {r[0]: r[1] for r in mixed.where("source != ''").groupBy("source").agg(F.sum(words)).collect()}
    assert read["big"] == sizes["big"] and 0 <= 2.5 * sizes["small"] - read["small"] < 10
    half = {r[0]: r[1] for r in mixed.where("position < 0.5 and source != ''").groupBy("source").agg(F.sum(words)).collect()}
    assert all(half[s] == pytest.approx(read[s] / 2, rel=0.03) for s in read)
    assert mixing.mix(df.limit(0)).count() == 0
