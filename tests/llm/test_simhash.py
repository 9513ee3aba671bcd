import random

from pyspark.sql import functions as F

from costweave.llm import simhash

SCHEMA = "doc_id long, next_id long, text string, edited string"


def bits(array):
    return "".join(f"{v & (1 << 64) - 1:064b}" for v in array)


def test_search_finds_every_print_within_the_radius(spark):
    rng = random.Random(8)
    prints = [[rng.getrandbits(64) - 2**63 for _ in range(4)] for _ in range(60)]
    for own in list(prints):
        near = list(own)
        for _ in range(rng.randint(0, 6)):
            k, bit = rng.randrange(4), rng.randrange(63)
            near[k] ^= 1 << bit
        prints.append(near)
    prints = [list(p) for p in {tuple(p) for p in prints}]
    df = spark.createDataFrame([(p,) for p in prints], "print array<long>")
    for radius, fixed in ((3, 1), (5, 2)):
        found = {(tuple(r.query), tuple(r.match)) for r in simhash.within_radius(df, df, radius, fixed).collect()}
        assert found == {(tuple(a), tuple(b)) for a in prints for b in prints
                         if sum(x != y for x, y in zip(bits(a), bits(b), strict=True)) <= radius}


def test_wide_search_finds_every_print_within_the_radius(spark):
    rng = random.Random(10)
    prints = {tuple(rng.getrandbits(64) - 2**63 for _ in range(4)) for _ in range(30)}
    for own in list(prints):
        for _ in range(4):
            near = list(own)
            for place in rng.sample(range(256), rng.randint(15, 30)):
                near[place // 64] ^= -2**63 if place % 64 == 63 else 1 << place % 64
            prints.add(tuple(near))
    df = spark.createDataFrame([(list(p),) for p in prints], "print array<long>")
    for radius, fixed, turns in ((25, 1, 1), (12, 1, 1)):
        found = [(tuple(r.query), tuple(r.match)) for r in simhash.within_radius(df, df, radius, fixed, turns).collect()]
        assert sorted(found) == sorted((a, b) for a in prints for b in prints
                                       if sum(x != y for x, y in zip(bits(a), bits(b), strict=True)) <= radius)


def test_keys_of_queries_are_never_broadcast(spark):
    df = spark.range(4).select(F.array("id", *[F.lit(0).cast("long")] * 3).alias("print"))
    found = simhash.within_radius(df, df, 25, turns=1)
    assert len(found.collect()) == 16
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_copies_with_one_word_replaced_are_near(spark):
    rng = random.Random(11)
    texts = [[f"w{rng.randrange(3000)}" for _ in range(200)] for _ in range(20)]
    rows = [(2 * i + k, 0, " ".join(t[:90] + ["other"] * k + t[90 + k:]), "") for i, t in enumerate(texts) for k in range(2)]
    found = simhash.compare_versions(spark.createDataFrame(rows, SCHEMA), every=1).collect()
    assert [r.near_documents for r in found] == [2] * 40


def test_edits_are_nearer_than_other_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randint(40, 300))) for _ in range(100)]
    rows = [(i, (i + 1) % 100, t, t[:len(t) * 3 // 4] + texts[(i + 1) % 100][:len(t) // 4]) for i, t in enumerate(texts)]
    rows += [(100, 101, "", ""), (101, 102, None, None), (102, 100, "one", "one")]
    found = {r.doc_id: r for r in simhash.compare_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 103 and all(found[i].near_edited > found[i].near_next + 0.2 for i in range(100))
    assert found[100].fingerprint == found[101].fingerprint == "0" * 64 and found[100].near_edited == 1
    assert found[50].near_documents == 1 and found[100].near_documents == 2 and found[51].near_documents is None
    assert simhash.compare_versions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    df = spark.createDataFrame([("A b  c",), ("a B c",)], "text string").select("text", F.lit(1).alias("k"))
    assert simhash.add_fingerprints(df, {"text": "print"}).select("print").distinct().count() == 1
