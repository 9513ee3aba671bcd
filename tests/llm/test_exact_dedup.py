import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from costweave.llm import exact_dedup

SCHEMA = "doc_id long, text string, sha string, keep_id string"


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 2**64 - 1), st.integers(1, 2**40), min_size=1, max_size=60), st.integers(0, 3))
def test_filter_returns_every_fingerprint_and_count(items, range_bits):
    prints = np.array(sorted(items), np.uint64)
    counts = np.array([items[int(p)] for p in prints], np.int64)
    for value in range(1 << range_bits):
        mine = prints >> np.uint64(64 - range_bits) == value if range_bits else np.ones(len(prints), bool)
        if mine.any():
            packed = exact_dedup.QuotientFilter.pack(prints[mine], counts[mine], range_bits)
            found, again = exact_dedup.QuotientFilter.unpack(packed, value, range_bits)
            assert (found == prints[mine]).all() and (again == counts[mine]).all()


def test_merged_counts_add_up():
    one = (np.array([1, 5, 9], np.uint64), np.array([1, 2, 1]))
    two = (np.array([5, 7], np.uint64), np.array([3, 1]))
    prints, counts = exact_dedup.merge_counts([one, two])
    assert prints.tolist() == [1, 5, 7, 9] and counts.tolist() == [1, 5, 1, 1]


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, sha) for i in ids]
    return sorted(out, key=str)


def test_groups_match_brute_force_on_odd_rows(spark):
    rows = [(7, "a  b", "x", None), (3, "a\t\nb", None, "y"), (5, "a b ", "", ""), (1, None, None, None), (2, "", None, None),
            (None, "only", None, None), (None, "a b", None, None), (9, "é" * 70000, None, None), (8, "é" * 70000, None, None),
            (4, " ", None, None), (4, " ", None, None), (6, "A b", None, None)]
    rows += [(100 + i, "hot copy", None, None) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_dedup.duplicate_groups(df)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = [(3, "a b", "x", "k3"), (1, "a  b", "y", "k1"), (1, "a  b", "y", "k1"), (2, "c", None, "k2"), (None, "d", None, None),
            (None, "d", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = exact_dedup.drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a  b", "y", "k1"), (2, "c", None, "k2"),
                                                           (None, "d", None, None)]


def test_documents_are_shuffled_once_to_drop_copies(spark):
    threshold = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    for key in threshold:
        spark.conf.set(key, "-1")
    try:
        kept = exact_dedup.drop_copies(spark.createDataFrame([(i, f"text {i % 40}", "s", None) for i in range(50)], SCHEMA))
        assert kept.count() == 40
        # One exchange for the documents, one for the ids of dropped copies.
        assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    finally:
        for key, value in threshold.items():
            spark.conf.set(key, value)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(df).count() == 0
    assert exact_dedup.drop_copies(df).count() == 0
