"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import bpe
from ledgerline.llm.common import encoded, slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_equals_the_library_on_random_characters(library):
    rng, own = random.Random(1), bpe.WordBpe(bpe.vocabulary_text(PATH))
    pool = [*"abcdefthe inguABCΣσς'!?.,|123٣²½ ", "'s", "'LL", " ", "\x85", "\x1c", "é", "é", "́", "İ"]
    pool += ["ß", "日本", "ᄒ", "ᅡ", "👍🏽", "<|endoftext|>", "<|EndOfText|>", "\x00", "\n", "\r\n", "‍", "ﬁ"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(30))) for _ in range(3000)]
    for text in [*texts, "a" * 5001, "ab" * 700 + "!" * 999, "in" * 333 + "the" * 400]:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(own.encode(text.encode()), np.int32).tolist()
        assert ids == expected
        assert own.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py() == library.decode(expected, skip_special_tokens=False)


def test_fragments_are_cut_where_no_token_joins(library):
    own = bpe.WordBpe(bpe.vocabulary_text(PATH))
    assert "".join(f for f, _ in own.cut("thexqzzjing")) == "thexqzzjing"
    assert len(own.cut("qzxqjx")) > 1


def test_columns_of_whole_texts(spark, odd_docs, library):
    ids = odd_docs.select("text", bpe.encode(spark, F.col("text"), PATH).alias("ids"))
    for text, got, back in ids.select("text", "ids", bpe.decode(spark, F.col("ids"), PATH)).collect():
        assert got == library.encode(text or "", add_special_tokens=False).ids
        assert back == library.decode(got, skip_special_tokens=False)


def test_batches_in_slices(library):
    """Texts with white space at their ends, in arrays that begin inside others."""
    own = bpe.WordBpe(bpe.vocabulary_text(PATH))
    texts = pa.array(["left out", None, " two  words ", "", "\t\x0b\x0c", "one", "a long text " * 9, "the end\n"]).slice(1)
    parts = [encoded(some, own.chunks) for some in slices([texts], 10)]
    assert len(parts) > 2
    ids = pa.chunked_array(parts).combine_chunks()
    assert ids.to_pylist() == [library.encode(t or "", add_special_tokens=False).ids for t in texts.to_pylist()]
    lists = pa.concat_arrays([ids, pa.array([None], ids.type), ids]).slice(2)
    back = [text for some in slices([lists], 5) for text in own.decode(some).to_pylist()]
    assert back == [None if x is None else library.decode(x, skip_special_tokens=False) for x in lists.to_pylist()]


def test_null_ids_and_empty_table(spark, no_docs):
    nothing = spark.sql("select cast(null as array<int>) as ids")
    assert nothing.select(bpe.decode(spark, F.col("ids"), PATH)).first()[0] is None
    assert no_docs.select(bpe.encode(spark, F.col("text"), PATH)).count() == 0
