import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from corpreg.llm import packing, pieces
from corpreg.llm.vocabulary import ByteEncoder, tokenizer_folder
from llm.conftest import ODD_TEXTS

MORE = ["a  b   c ", " ▁ x", "\n\n a \t", "日本語 ß 🎉", "x" * 300, "ab" * 300 + " c", "\0",
        "<s> </s> <0x41>", "x <|endoftext|> y<|endoftext|>", "'s don't 's  's", "a \n b"]


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()
    return [text or "" for text in ODD_TEXTS[:-1] + MORE] + [r.text or "" for r in rows]


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(os.path.join(tokenizer_folder(None), pieces.MODEL))


def test_merge_ids_equal_the_library(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    assert [ids for ids, _ in pieces.MergeEncoder(model).encode(texts)] == library.encode(texts)


def test_a_word_that_differs_from_the_library_is_an_error(model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    encoder = pieces.MergeEncoder(model, library)
    assert [ids for ids, _ in encoder.encode(texts)] == library.encode(texts)
    encoder.merge_short = lambda words: [[5]] * len(words)
    with pytest.raises(ValueError, match="differ from the library"):
        encoder.encode(["unheardof"])


def test_unigram_counts_equal_the_library(model, texts):
    proto = pieces.model_format.ModelProto.FromString(model.serialized)
    library = Tokenizer(models.Unigram([(p.piece, p.score) for p in proto.pieces], 0, True))
    counter = pieces.UnigramCounter(model.scores)
    for text in texts:
        marked = pieces.MARKER + text.replace(" ", pieces.MARKER) if text else ""
        assert counter.count(text)[0] == len(library.encode(marked, add_special_tokens=False).ids)


def test_unigram_ties_go_to_the_longer_last_piece():
    counter = pieces.UnigramCounter({"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -2.0})
    assert counter.count_word("▁ab") == (2, -3.0)


def test_encoding_checks_and_keeps_ids(odd_docs, no_docs):
    rows = pieces.encode_documents(odd_docs, keep_ids=True, check=True).collect()
    for row in rows:
        assert row.n_tokens == len(row.ids) and row.decoded == (ODD_TEXTS[row.doc_id % 7] or "")
    assert pieces.encode_documents(no_docs).count() == pieces.count_tokens(no_docs).count() == 0


def test_byte_ids_equal_the_library(texts):
    folder = tokenizer_folder(None)
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = ByteEncoder(folder)
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_id_once(odd_docs, no_docs):
    cut = packing.cut_documents(odd_docs, keep_ids=True).toPandas()
    encoder = ByteEncoder(tokenizer_folder(None))
    for doc_id, rows in cut.sort_values("start").groupby("doc_id"):
        whole = [*encoder.encode(ODD_TEXTS[doc_id % 7] or "").tolist(), packing.SEPARATOR_ID]
        assert np.concatenate(rows["ids"].tolist()).tolist() == whole
        for row in rows.itertuples():
            assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    packed = packing.packed_documents(odd_docs).toPandas()
    assert len(packed) == len(cut)
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= packing.WINDOW
    assert packing.packed_documents(no_docs).count() == 0


def test_best_fit_takes_the_tightest_window():
    lengths = np.array([6, 5, 4, 3, 2])
    numbers, offsets = packing.best_fit_decreasing(lengths, 10)
    assert numbers.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]
    lengths = np.random.default_rng(0).integers(1, 101, 3000)
    numbers, _ = packing.best_fit_decreasing(lengths, 100)
    assert lengths.sum() > 0.97 * 100 * (numbers.max() + 1)
