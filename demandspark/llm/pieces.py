"""SentencePiece encoding by a batched Viterbi search, and decoding.

The text is cut at spaces, which no piece of the vocabulary spans, and each distinct
word is segmented once.  Words of equal length advance together: for each end position,
the hashes of all substrings that end there are looked up in the sorted hashes of the
pieces, and the best predecessor of every word is found by one maximum.

A vocabulary of a unigram model has log-probabilities as scores.  One learned by merging
pairs has ranks; there a piece of rank r counts as one of probability 1/r, as frequencies
fall by rank.  The ids then are the likeliest segmentation by that rule, not the one that
repeated merging gives; both decode to the same text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.chunk_ids import ChunkIds
from demandspark.llm.common import documents, identified
from demandspark.llm.words import mixed, text_slices

SPACE = "▁"
MOST_CHUNKS = 500_000      # remembered at a time; together with their ids they take about 100 MB
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A chunk has all spaces before a word; a line end is never part of a longer piece.
_CHUNKS = re.compile(r"\n| *[^ \n]+| +")


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(len(texts), -1) + np.uint64(1)


class PieceVocabulary:
    """The pieces of a SentencePiece model file, their scores and the search for the best segmentation."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        raw = [b"" if model.is_control(i) or model.is_unknown(i) else
               bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
               model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.bytes = raw
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        plain = [i for i in ids if raw[i] and not model.is_byte(i)]
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[raw[i][0]] = i
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(2.0 - scores)
        texts = [raw[i].decode() for i in plain]
        if any(re.search(r"[^ ] |\n.|.\n", t) for t in texts):
            raise ValueError("a piece spans words, so words can't be segmented one by one")
        self.longest = max(map(len, texts))
        keys = np.array([self._key(t) for t in texts], np.uint64)
        order = np.argsort(keys)
        self._keys, self._scores, self._ids = keys[order], scores[order], np.array(plain, np.int32)[order]
        self._byte_score = scores.min() - 10.0

    @staticmethod
    def _key(text: str) -> int:
        key = 0
        for c in text:
            key = (key * int(_BASE) + ord(c) + 1) % 2**64
        return int(mixed(np.array([key + len(text)], np.uint64))[0])

    def segment(self, words: list[str]) -> list[np.ndarray]:
        """The ids of the best segmentation of each word; characters outside the vocabulary become their bytes."""
        result: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        lengths = np.array([len(w) for w in words])
        for length in np.unique(lengths[lengths > 0]):
            where = np.flatnonzero(lengths == length)
            most = max(1, (1 << 20) // int(length))
            for at in range(0, len(where), most):
                part = where[at:at + most]
                for k, ids in zip(part, self._equal_length([words[k] for k in part])):
                    result[k] = ids
        return result

    def _equal_length(self, words: list[str]) -> list[np.ndarray]:
        codes = _code_points(words)
        n, length = codes.shape
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((n, length + 1), np.int16)
        piece = np.full((n, length + 1), -1, np.int32)
        for end in range(1, length + 1):
            reach = min(end, self.longest)
            keys = np.zeros((n, reach), np.uint64)
            total, power = np.zeros(n, np.uint64), np.uint64(1)
            for size in range(1, reach + 1):
                total = total + codes[:, end - size] * power
                power = np.uint64(int(power) * int(_BASE) % 2**64)
                keys[:, size - 1] = mixed(total + np.uint64(size))
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            found = self._keys[at] == keys
            score = np.where(found, self._scores[at], -np.inf)
            score[:, 0] = np.where(found[:, 0], score[:, 0], self._byte_score)
            score += best[:, end - reach:end][:, ::-1]
            choice = score.argmax(axis=1)
            rows = np.arange(n)
            best[:, end] = score[rows, choice]
            back[:, end] = choice + 1
            piece[:, end] = np.where(found[rows, choice], self._ids[at[rows, choice]], -1)
        path = np.full((n, length), -2, np.int32)
        end, rows = np.full(n, length), np.arange(n)
        while len(rows):
            path[rows, end[rows] - 1] = piece[rows, end[rows]]
            end[rows] -= back[rows, end[rows]]
            rows = rows[end[rows] > 0]
        used = path != -2
        ids = np.split(path[used], np.cumsum(used.sum(axis=1))[:-1])
        for k in np.flatnonzero((path == -1).any(axis=1)):
            spots = np.flatnonzero(used[k])
            ids[k] = np.concatenate([self.byte_ids[list(words[k][s].encode())] if path[k, s] == -1 else path[k, s:s + 1]
                                     for s in spots])
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceVocabulary, ChunkIds]:
    vocabulary = PieceVocabulary(path)
    return vocabulary, ChunkIds(vocabulary.segment, MOST_CHUNKS)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, token_ids, n_tokens, restored)`` for every row with an id.

    ``restored`` says whether decoding the ids gives back the text.  Missing and empty
    texts have no ids.  ``model_path`` is a SentencePiece model file on the machine that
    starts the job; Spark takes it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chunk_ids = _encoder(SparkFiles.get(name))
        try:
            for part in text_slices(batches):
                texts = part.column("text").to_pylist()
                ids, starts = chunk_ids([_CHUNKS.findall(" " + t) if t else [] for t in texts])
                plain = ids.tolist()
                restored = [vocabulary.decode(plain[a:b]) == t for t, a, b in zip(texts, starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(starts.astype(np.int32), ids), np.diff(starts),
                     pa.array(restored)], ["id", "token_ids", "n_tokens", "restored"])
        finally:
            chunk_ids.forget()

    return identified(docs, id_col, text_col).mapInArrow(
        encode, "id long, token_ids array<int>, n_tokens long, restored boolean")


def _model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document and whether they decode to its text."""
    return encode_pieces(documents(spark, tables_dir), _model_path()).withColumnRenamed("id", "doc_id")


def encode_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of all documents of a cleaned corpus."""
    return encode_pieces(docs, _model_path()).withColumnRenamed("id", "doc_id")
