import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpreg.llm import token_files
from corpreg.llm.vocabulary import ByteEncoder, tokenizer_folder, word_encoder
from llm.conftest import ODD_TEXTS

# Made-up texts that the encoders' own splitting could get wrong.
MORE = ["don't 'S  's", "é ́x", "ΑΣ ΑΣΑ", "x<|endoftext|>y <|startoftext|>", "a\xa0b c",
        "a\x1cb\x1fc", "İI ß Ǆ", "x" * 3000, "12 345 ٣٤", "日本語 🎉👩‍👩‍👧", "\0 \0", "a\u0085b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(tokenizer_folder(None), "word_bpe_49k.json"))


def test_word_ids_equal_the_library(spark, sf0001, library):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()
    encoder = word_encoder(tokenizer_folder(None))
    for text in MORE + [t or "" for t in ODD_TEXTS] + [r.text or "" for r in rows]:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u2")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" " * 1_000_000, "\t" * 600_000, "\n" * 1_000_000,
                                 "\r\n" * 10_000])
def test_byte_ids_of_long_blank_runs_equal_the_library(run):
    folder = tokenizer_folder(None)
    slow, fast = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), ByteEncoder(folder)
    for text in (run, f"a{run}b", f"{run}\n.", f"1{run} "):
        assert fast.encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids


def test_files_give_back_every_document_in_order(spark, odd_docs, no_docs, tmp_dir, library):
    more = odd_docs.unionByName(spark.createDataFrame(
        [(None, "no id", "x", 1), (3, "same id", "x", 1), (3, "same id", "x", 1)],
        odd_docs.schema)).repartition(5)
    written = token_files.write_token_files(more, f"file://{tmp_dir}/ids")
    rows = sorted(token_files.read_token_files(written).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 3, *range(4, 14)]
    start, texts = 0, {i: text for i, text in enumerate(ODD_TEXTS + ODD_TEXTS)} | {None: "no id"}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids[-1] == token_files.END_ID
        start += len(ids)
        if row.doc_id != 3:
            whole = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert ids == whole + [token_files.END_ID]

    some = token_files.read_token_files(written, only=[3, 12, 99]).collect()
    assert sorted(some) == sorted(r for r in rows if r.doc_id in (3, 12))
    assert token_files.read_token_files(written, only=[]).count() == 0
    empty = token_files.write_token_files(no_docs, f"file://{tmp_dir}/none")
    assert token_files.read_token_files(empty).count() == 0


def test_another_dictionary_is_refused(odd_docs, tmp_dir):
    written = token_files.write_token_files(odd_docs, f"file://{tmp_dir}/ids")
    other = token_files.TokenFiles(b"another dictionary", written.files)
    with pytest.raises(Exception, match="another dictionary"):
        token_files.read_token_files(other).collect()


def test_stored_corpus_has_the_checksums_of_its_ids(spark, sf0001, library):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
                 .where(F.length("text") < 2000).collect())
    rows = token_files.stored_corpus(spark, sf0001).collect()
    for row in rows:
        if row.doc_id in texts:
            ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
            ids.append(token_files.END_ID)
            assert (row.n_tokens, row.ids_crc32) == (
                len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
