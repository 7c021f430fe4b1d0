"""Token files against the tokenizer itself, and exact round trips of their blocks."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, sentence
from tollgate.llm import jobs
from tollgate.llm.token_files import Encoder, pack_block, read_token_files, unpack_block, write_token_files

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ids = st.integers(0, 2**32 - 1)


def plain_ids(text, path=BYTE_LEVEL, end=0):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.one_of(ids, st.integers(5, 40)), min_size=1, max_size=300), st.sampled_from([0.0, 0.5, 0.95, 1.0]))
def test_blocks_give_back_their_ids(values, share):
    block = np.array(values, np.uint32)
    assert unpack_block(b"before" + pack_block(block, share), 6).tolist() == values


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(alphabet=" \n\t\r\x0b\x1c\x1f\x85\xa0  　\0ab1.'sé世<|endoftext|>", max_size=30), max_size=5))
def test_words_have_the_ids_of_whole_texts(texts):
    got = list(encoder.encode(pa.array(texts, pa.string())))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


encoder = Encoder(Path(BYTE_LEVEL).read_text(encoding="utf-8"), remembered=50)


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_give_back_whole_texts(spark, tmp_path, tokenizer):
    texts = [(7, "seven seven"), (3, None), (None, "no id"), (5, ""), (4, "a  b\n\n\n c"), (4, "again four"), (9, sentence(1, 20_000)), (-2, "minus")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    docs = documents(spark, texts, {"start": F.lit("clash"), "place": F.lit(1), "ids": F.lit(2)}).coalesce(1)
    write_token_files(docs, f"{tmp_path}/tokens", Path(path).read_text(encoding="utf-8"), end_id=11, segment_ids=50, block_ids=16)
    got = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    expected = sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(got, expected, strict=True):
        wanted = plain_ids(text, path, 11)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(wanted))
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        start += len(wanted)


def test_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/tokens", Path(BYTE_LEVEL).read_text(encoding="utf-8"))
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0


def test_index_of_a_whole_table(spark, sf001):
    start = 0
    texts = {r.doc_id: r.text for r in jobs.table(spark, sf001, "documents").collect()}
    rows = sorted(jobs.token_file_index(spark, sf001).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows[:200]:
        wanted = np.array(plain_ids(texts[r.doc_id]), "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(wanted), zlib.crc32(wanted.tobytes()))
        start += len(wanted)
