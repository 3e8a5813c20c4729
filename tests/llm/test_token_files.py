"""Token files: exact round trip, order and starts."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import token_files
from ledgerline.llm.bpe import vocabulary_text
from tests.llm.conftest import SCHEMA, row


def test_planes_round_trip():
    for ids in (np.zeros(0, "<u4"), np.arange(200_001, dtype="<u4") * 21_000, np.array([2**32 - 1], "<u4")):
        assert (token_files.ids_of(token_files.planes_of(ids)) == ids).all()


def test_files_hold_all_ids_in_order(spark, odd_docs, tmp_path, monkeypatch):
    extra = spark.createDataFrame([row(None, "no place"), row(1_000, "last"), row(-3, "first one")], SCHEMA)
    docs = odd_docs.unionByName(extra)
    token_files.write(docs, str(tmp_path / "t"))
    out = token_files.read(spark, str(tmp_path / "t"))
    rows = out.select("*", token_files.ids_crc32("ids").alias("crc")).orderBy("doc_id").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.ids) == (start, ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, no_docs, tmp_path):
    token_files.write(no_docs, str(tmp_path / "t"))
    assert token_files.read(spark, str(tmp_path / "t")).count() == 0


def test_pieces_are_encoded_as_by_the_library():
    """Every Latin letter and symbol, alone and within made-up words."""
    vocabulary = vocabulary_text(None)
    library, pieces = Tokenizer.from_str(vocabulary), token_files.worker_pieces(vocabulary)
    signs = [chr(c) for c in range(33, 0x260) if not 0x7F <= c <= 0xA0]
    for word in signs + [f"Ab{c}" for c in signs] + [f"{c}re{c}," for c in signs] + ["ΟΔΟΣ", "ПРИВЕТ", "İstanbul", "e\u0301te"]:
        ids = np.frombuffer(pieces[word.encode()], "<u4").tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids, word


def test_long_texts_are_encoded_a_few_megabytes_at_a_time(spark, tmp_path, monkeypatch):
    """Each document's only id here is the size of the batch that it was encoded with."""
    monkeypatch.setattr(token_files, "id_bytes", lambda texts, _: [np.array([texts.nbytes], "<u4").tobytes()] * len(texts))
    docs = spark.createDataFrame([row(i, "long " * 200_000) for i in range(20)], SCHEMA)
    token_files.write(docs, str(tmp_path / "t"))
    sizes = [r.ids[0] for r in token_files.read(spark, str(tmp_path / "t")).collect()]
    assert len(sizes) == 20 and max(sizes) < 8e6
