"""Encoding with sentencepiece vocabularies: merge-type ids, and counts for unigram-type scores.

A text starts with a marker, and every blank in it becomes one. A word is a run of
markers and what follows it; no piece of the vocabulary reaches over the end of a
word, so a text's encoding is that of its words, and words seen before are looked up.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_format

from corpreg.llm.staging import table, text_chunks
from corpreg.llm.vocabulary import tokenizer_folder

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
# Words remembered by one Python worker, about 250 bytes each.
REMEMBERED = 700_000
# Texts encoded at a time. More new words are merged side by side in larger runs.
TEXT_BYTES = 4 << 20
# What an unknown character costs below the worst piece, as sentencepiece sets it.
UNKNOWN_PENALTY = 10.0
# Longer words get an agenda of their own.
SHORT_WORD = 40

_NORMAL, _BYTE = 1, 6
_NO_PIECE = np.iinfo(np.int32).max
_GONE = np.iinfo(np.int32).min
_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+$")


class PieceModel:
    """The pieces, scores and byte ids of a model file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.serialized = file.read()
        model = model_format.ModelProto.FromString(self.serialized)
        rules = model.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or model.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError("only models that leave texts as they are can be used")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == _BYTE]
        if len(self.bytes) != 256:
            raise ValueError("the model has no piece for every byte")
        if any(MARKER in piece.lstrip(MARKER) for piece in self.ids):
            raise ValueError("a piece reaches over the end of a word")


def split_words(text: str) -> list[str]:
    """The words of a text, whose blanks have become markers."""
    if not text:
        return []
    marked = MARKER + text.replace(" ", MARKER)
    if MARKER * 2 in marked or marked[-1] == MARKER:
        return _WORD.findall(marked)
    return [MARKER + word for word in marked[1:].split(MARKER)]


class MergeEncoder:
    """Merge-type encoding: the best-scored adjacent pair is joined first, the leftmost on ties.

    New words of a run of texts are merged side by side, those of one length in
    one matrix of symbols. ``order`` numbers the pieces from the best score down. With
    ``library``, every new word's ids must equal those that it gives.
    """

    def __init__(self, model: PieceModel,
                 library: sentencepiece.SentencePieceProcessor | None = None):
        self.model, self.library = model, library
        by_score = sorted(set(model.scores.values()), reverse=True)
        place = {score: i for i, score in enumerate(by_score)}
        self.order = {piece: place[score] for piece, score in model.scores.items()}
        self.known: dict[str, list[int]] = {}
        self.decimals: dict[str, str] = {}

        ids = model.ids
        pairs = {(ids[piece[:i]] << 32) + ids[piece[i:]]: piece for piece in ids
                 for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_order = np.array([self.order[pairs[k]] for k in sorted(pairs)], np.int32)
        self.piece_at = np.zeros(len(by_score), np.int32)
        self.piece_at[[self.order[piece] for piece in ids]] = list(ids.values())
        # Characters that are no piece stand for themselves, as negative numbers.
        self.symbol = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The order of the piece that each two symbols make, ``_NO_PIECE`` if none."""
        key = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.pair_order[at], _NO_PIECE)

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """The symbols of words of one length, without runs of markers."""
        length = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol[codes.reshape(-1, length)]
        out = np.full_like(symbols, _GONE)
        rows, columns = np.arange(len(words)), np.arange(length)
        pairs = np.full_like(symbols, _NO_PIECE)
        pairs[:, :-1] = self.joined(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            best = pairs.argmin(axis=1)
            order = pairs[np.arange(len(rows)), best]
            live = order != _NO_PIECE
            out[rows[~live]] = symbols[~live]
            rows, best, order = rows[live], best[live], order[live]
            # Close the gap behind the joined pair; the last column falls free.
            kept = np.minimum(columns + (columns > best[:, None]), length - 1)
            symbols = np.take_along_axis(symbols[live], kept, 1)
            pairs = np.take_along_axis(pairs[live], kept, 1)
            symbols[:, -1], pairs[:, -1] = _GONE, _NO_PIECE
            at = np.arange(len(rows))
            symbols[at, best] = self.piece_at[order]
            left, right = np.maximum(best - 1, 0), np.minimum(best + 1, length - 1)
            after = self.joined(symbols[at, best], symbols[at, right])
            before = self.joined(symbols[at, left], symbols[at, best])
            pairs[at, left] = before
            pairs[at, best] = np.where(right > best, after, _NO_PIECE)
        return [[s for s in row if s != _GONE] for row in out.tolist()]

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same with an agenda, whose cost grows little faster than the word."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        agenda: list[tuple[int, int, int, str]] = []

        def propose(i: int, j: int) -> None:
            if i >= 0 and j >= 0:
                joined = symbols[i] + symbols[j]
                if joined in self.order:
                    heapq.heappush(agenda, (self.order[joined], i, j, joined))

        for i in range(n - 1):
            propose(i, i + 1)
        while agenda:
            _, i, j, joined = heapq.heappop(agenda)
            if not symbols[i] or not symbols[j] or symbols[i] + symbols[j] != joined:
                continue  # one of the two has been joined to another since
            symbols[i], symbols[j] = joined, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            propose(before[i], i)
            propose(i, after[i])
        return [s for s in symbols if s]

    def learn(self, words: set[str]) -> None:
        """Encode new words and remember them."""
        short, symbols = defaultdict(list), {}
        for word in words:
            if 1 < len(word) <= SHORT_WORD and word[1] != MARKER:
                short[len(word)].append(word)
            else:
                pieces = self.merge_long(list(word))
                symbols[word] = [self.model.ids.get(p, -1 - ord(p[0])) for p in pieces]
        for alike in short.values():
            symbols.update(zip(alike, self.merge_short(alike)))
        for word, found in symbols.items():
            if min(found) < 0:
                found = [i for s in found for i in ([s] if s >= 0 else [
                    self.model.bytes[b] for b in chr(-1 - s).encode()])]
            self.known[word], self.decimals[word] = found, ",".join(map(str, found))
        if self.library:
            # The library puts a marker before a text and takes blanks for markers.
            texts = {word[1:].replace(MARKER, " "): word for word in words if word != MARKER}
            for (text, word), ids in zip(texts.items(),
                                         self.library.encode(list(texts), num_threads=1)):
                if ids != self.known[word]:
                    raise ValueError(f"the ids of {text[:50]!r} differ from the library's")

    def encode(self, texts: list[str]) -> list[tuple[list[int], str]]:
        """Each text's ids, as a list and as decimals with commas."""
        # Very many small lists are made and kept here, none in a circle: looking for circles among
        # them time and again would take a fifth of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            split = [split_words(text) for text in texts]
            if len(self.known) > REMEMBERED:
                self.known.clear()
                self.decimals.clear()
            self.learn(set().union(*split).difference(self.known))
            ids, decimals = self.known.__getitem__, self.decimals.__getitem__
            return [(list(chain.from_iterable(map(ids, words))), ",".join(map(decimals, words)))
                    for words in split]
        finally:
            if collecting:
                gc.enable()


class UnigramCounter:
    """Count-only Viterbi: how many pieces the best-scored segmentation of a text has.

    The automaton lists every piece that ends at a place, longest first. A later
    match replaces an earlier one only with a higher score, so ties go to
    the longer last piece, as in sentencepiece and ``tokenizers``. A character that
    is no piece costs ``UNKNOWN_PENALTY`` more than the worst piece and counts its bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known: dict[str, tuple[int, float]] = {}

    def count_word(self, word: str) -> tuple[int, float]:
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        matches = self.automaton.iter(word)
        end, match = next(matches, (len(word), None))
        for i, char in enumerate(word):
            while end == i:
                length, score = match
                if (total := best[i + 1 - length] + score) > best[i + 1]:
                    best[i + 1], count[i + 1] = total, count[i + 1 - length] + 1
                end, match = next(matches, (len(word), None))
            if char not in self.single and (total := best[i] + self.unknown) > best[i + 1]:
                best[i + 1], count[i + 1] = total, count[i] + len(char.encode())
        return count[-1], best[-1]

    def count(self, text: str) -> tuple[int, float]:
        words = split_words(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.count_word(word)
        found = [self.known[word] for word in words]
        return sum([n for n, _ in found]), math.fsum([score for _, score in found])


@lru_cache(maxsize=1)
def _merge_encoder(path: str):
    model = PieceModel(path)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    return MergeEncoder(model, library), library


@lru_cache(maxsize=1)
def _unigram_counter(path: str) -> UnigramCounter:
    return UnigramCounter(PieceModel(path).scores)


def encode_documents(docs: DataFrame, folder: str | None = None, keep_ids: bool = False,
                     check: bool = False) -> DataFrame:
    """Encode and decode each text: ``doc_id``, ``n_tokens``, two digests, ``ids``, ``decoded``.

    Null and empty texts have no ids; repeated rows are encoded each. ``ids`` and ``decoded`` are
    null unless ``keep_ids``. In every Arrow batch, the sentencepiece library checks the words
    that are new to the task, with ``check`` also the whole texts; a difference is an
    error. A very long text is handled alone. Other columns are ignored.
    """
    path = os.path.join(tokenizer_folder(folder), MODEL)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()),
                        ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _merge_encoder(path)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, raw in text_chunks(batch, "text", TEXT_BYTES):
                texts = [t.decode() for t in raw]
                encoded = encoder.encode(texts)
                if check and library.encode(texts, num_threads=1) != [ids for ids, _ in encoded]:
                    raise ValueError("these ids differ from the library's")
                decoded = [library.decode(ids) if ids else "" for ids, _ in encoded]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids[first:first + len(texts)],
                    "n_tokens": [len(ids) for ids, _ in encoded],
                    "ids_sha256": [hashlib.sha256(s.encode()).hexdigest() for _, s in encoded],
                    "decoded_sha256": [hashlib.sha256(s.encode()).hexdigest() for s in decoded],
                    "ids": [ids if keep_ids else None for ids, _ in encoded],
                    "decoded": [s if keep_ids else None for s in decoded]}, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, "
             "ids array<int>, decoded string")


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score`` of each text's best segmentation into pieces.

    Pieces and scores are the vocabulary file's. Null and empty texts have no tokens
    and score 0. Other columns are ignored.
    """
    path = os.path.join(tokenizer_folder(folder), MODEL)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _unigram_counter(path)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([score for _, score in found], pa.float64())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, score double")


def corpus_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Merge-type ids of all ``documents`` and their decoded texts, as digests."""
    return encode_documents(table(spark, root, "documents")).drop("ids", "decoded")


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Unigram token counts of all ``documents``."""
    return count_tokens(table(spark, root, "documents"))
