"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import word_arrays
from strata.llm.sentencepiece_stream import decode_ids, encode_texts
from strata.llm.token_files import pack, read_token_files, unpack, write_token_files


@pytest.fixture(scope="module")
def texts():
    source = random.Random(3)
    found = ["".join(source.choice("theandionreas  .\n1\té") for _ in range(source.randint(1, 300))) for _ in range(80)]
    found += [None, "", " ", "a  b", "日本語 🎉 ok", "x  y", "no_space_at_all" * 500, "one two three four"]
    found += ["end <|endoftext|> of", "<|endoftext|>", "a<|endoftext|>b  <|endoftext|>\n c"]  # end marks made up for the test
    return dict(enumerate(found))


def test_sentencepiece_ids_equal_the_library_and_decode(documents, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    encoded = encode_texts(documents(texts), model)
    assert {row.doc_id: row.ids for row in encoded.collect()} == {n: library.encode(t or "") for n, t in texts.items()}
    assert {row.doc_id: row.text for row in decode_ids(encoded, model).collect()} == {n: t or "" for n, t in texts.items()}


def test_token_files_hold_all_ids_in_document_order(documents, texts, spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(vocabulary), 0
    rows = {row.id: row for row in read_token_files(spark, write_token_files(documents(texts), vocabulary)).collect()}
    for key in sorted(texts):
        ids = [*library.encode(texts[key] or "", add_special_tokens=False).ids, 0]
        assert (rows[key].start, np.frombuffer(rows[key].tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    empty = documents(texts).where("doc_id < 0")
    assert read_token_files(spark, write_token_files(empty, vocabulary)).count() == 0


def test_packed_values_of_every_length_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = (np.frombuffer(part, np.uint8) for part in pack(values))
    assert unpack(control, data, len(values)).tolist() == values.tolist() and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1


def test_a_worker_lets_go_of_what_another_stage_kept(monkeypatch):
    made = []
    stage = 1
    monkeypatch.setattr(word_arrays, "_stage", lambda: stage)
    for _ in range(2):
        word_arrays.kept_in_stage("codec", lambda: made.append(stage) or "codec")
    assert made == [1] and word_arrays._kept
    stage = 2
    list(word_arrays.text_slices(pa.record_batch({"text": ["any"]})))
    assert not word_arrays._kept
