import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costweave.llm import packing
from costweave.llm.tokenizing import PieceEncoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", "  a", "a ", "a\n\nb  c\t d\r\n", "it's we'll  I'd", "a  b", "a  ́b", "x\0 y", "é" * 300,
       "<|endoftext|> a <|endoftext|>", "a\x1c b", "Σας ΣΑΣ İ", "a ̈b", "日本 語 123 45", "a\x85\nb", "Élan, ÀÇß.\nThe end!", "a.\n b", "ÿ× ÷a", "it's, don't.", "ab***\nc%%%% d.. e|", "a<|endoftext|> b.<|endoftext|>"]


@pytest.fixture(scope="module", params=FILES)
def coder(request):
    path = tokenizer_file(request.param)
    return PieceEncoder(path, cache_chars=200), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.sampled_from(ODD), st.text(st.sampled_from("ab' \n\t.1 é́Σ\0"), max_size=40), st.text(max_size=60)))
def test_pieces_give_the_ids_of_the_whole_text(coder, text):
    pieces, whole = coder
    expected = whole.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(pieces.encode(text), "<u4").tolist() == expected


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_each_length_goes_to_the_tightest_window(lengths):
    windows, room = packing.OpenWindows(16), {}
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room.values() if r >= length]
        number, offset = windows.place(length)
        assert (room.get(number, 16) == min(fits)) if fits else number not in room
        assert offset == 16 - room.get(number, 16)
        room[number] = room.get(number, 16) - length


def test_pieces_cover_every_document_and_windows_have_no_gaps(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "one", "word " * 5000, *(" ".join(rng.choices(["ab", "cde", "f"], k=rng.randint(1, 400)))
                                                       for _ in range(200))]
    rows = [(i if i != 2 else None, t, "clash", 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, length long").repartition(4)
    path = tokenizer_file(FILES[0])
    packed = packing.pack(packing.token_pieces(df, path, 0, 64), 64).cache()
    whole = Tokenizer.from_file(path)
    parts = {}
    for row in packed.collect():
        parts.setdefault(row.doc_id, []).append(row)
        assert len(row.ids) == 4 * row.length
    for doc_id, text, *_ in rows:
        mine = sorted(parts[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in mine] == [64 * k for k in range(len(mine))] and mine[0].doc_tokens == len(ids)
    spans = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("s"))
    for row in spans.collect():
        at = 0
        for span in row.s:
            assert span.offset == at
            at += span.length
        assert at <= 64
    built = packing.sequences(packed)
    assert built.agg(F.sum("n_tokens")).first()[0] == packed.agg(F.sum("length")).first()[0]
    assert built.where(F.length("ids") != 4 * F.col("n_tokens")).count() == 0


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(df, tokenizer_file(FILES[0]), 0)).count() == 0
