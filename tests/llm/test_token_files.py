import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costweave.llm import token_files
from costweave.llm.tokenizing import tokenizer_file
from costweave.session import scratch_path


@given(st.lists(st.integers(0, 65535), max_size=80), st.sampled_from([2, 3, 4]))
def test_codes_round_trip(ranks, wide):
    control, data = token_files.encode_ranks(np.array(ranks, np.uint32), wide)
    assert len(control) == -(-len(ranks) // 8)
    assert token_files.decode_ranks(control, data, len(ranks), wide).tolist() == ranks


def test_dataset_returns_every_document_in_order(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = {9: "One two", 3: None, 5: "", 4: "Zwei, drei! " * 3000, 8: "one two", 2: "long " * 40000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(None, "x", None), (9, "again", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(df, path, 2, folder)
    found = token_files.read_tokens(spark, folder).orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    at = 0
    for row in found:
        assert row.start == at and row.n_tokens == len(row.ids) // 4
        at += row.n_tokens
    assert [r.doc_id for r in found] == [None, 2, 3, 4, 5, 8, 9, 9]
    expected = sorted((i or -1, whole.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected


def test_empty_table(spark):
    folder = scratch_path(spark, "tokens")
    df = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(df, tokenizer_file("word_bpe_49k.json"), 2, folder)
    assert token_files.read_tokens(spark, folder).count() == 0
