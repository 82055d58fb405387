"""Encoding and decoding with merge-type (BPE) vocabularies of the sentencepiece library.

A word starts as its characters. Its agenda holds the adjacent pairs whose union is in the
vocabulary; the pair of the highest score, leftmost first, is merged until none is left.
The agendas of all new words of an Arrow batch advance together, one merge a step, and the
library encodes the same words as a check. Very long words get a heap as their agenda.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_texts
from .pieces import PieceCodes, close_texts, space_cuts

MODEL = "piece_bpe_32k.model"

#: Words up to this many characters advance together; longer ones one by one.
_SHORT = 48
_WORDS_AT_ONCE = 20_000
_NEVER = np.iinfo(np.int32).max


class MergeVocabulary:
    """The merges of a vocabulary. Symbols are piece ids, then the other characters that pieces hold."""

    def __init__(self, processor):
        n = processor.vocab_size()
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) for i in range(n)]
        pieces = {processor.id_to_piece(i): i for i in range(n) if not special[i]}
        score = {i: processor.get_score(i) for i in pieces.values()}
        self.size, self.lengths = n, [len(processor.id_to_piece(i)) for i in range(n)]
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.symbols = dict(pieces)
        for letter in sorted({c for p in pieces for c in p} - pieces.keys()):
            self.symbols[letter] = n + len(self.symbols) - len(pieces)
        self.stray = n + len(self.symbols)  # any character that no piece holds
        order = {i: k for k, i in enumerate(sorted(score, key=lambda i: (-score[i], i)))}
        merges = [(self.symbols[p[:k]], self.symbols[p[k:]], order[i], i) for p, i in pieces.items()
                  for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols]
        table = np.array(sorted((a << 32 | b, rank, i) for a, b, rank, i in merges) or [(0, 0, 0)], np.int64)
        self.pairs, self.ranks = table[:, 0].copy(), table[:, 1].astype(np.int32)
        self.union = np.zeros(len(order) + 1, np.int64)
        self.union[table[:, 1]] = table[:, 2]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each pair is merged; ``_NEVER`` if its union isn't in the vocabulary."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)

    def ids(self, word: str, symbols: list[int]) -> list[int]:
        """Ids of a merged word; characters without a piece are written as bytes."""
        if max(symbols, default=0) < self.size:
            return symbols
        out, at = [], 0
        for s in symbols:
            letters = word[at:at + (self.lengths[s] if s < self.size else 1)]
            at += len(letters)
            out += [s] if s < self.size else [self.bytes[b] for b in letters.encode()]
        return out


def merge_together(vocabulary: MergeVocabulary, words: list[list[int]]) -> list[list[int]]:
    """Merge short words, all of them one merge a step."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = np.full((len(words), int(lengths.max()) + 1), -1, np.int64)
    symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = np.fromiter((s for w in words for s in w), np.int64, int(lengths.sum()))
    ranks = np.full((len(words), symbols.shape[1]), _NEVER, np.int32)
    inner = symbols[:, 1:] >= 0
    ranks[:, :-1][inner] = vocabulary.rank(symbols[:, :-1][inner], symbols[:, 1:][inner])
    active = np.arange(len(words))
    work, order, columns = symbols, ranks, np.arange(symbols.shape[1])
    while True:
        best = order.argmin(axis=1)
        rank = order[np.arange(len(order)), best]
        on = rank < _NEVER
        if not on.all():  # the agendas of the others are empty
            symbols[active[~on], :work.shape[1]] = work[~on]
            active, work, order, best, rank = active[on], work[on], order[on], best[on], rank[on]
        if not len(active):
            break
        row = np.arange(len(active))
        work[row, best] = vocabulary.union[rank]
        later = columns[:-1] > best[:, None]
        work[:, :-1] = np.where(later, work[:, 1:], work[:, :-1])
        order[:, :-1] = np.where(later, order[:, 1:], order[:, :-1])
        work[:, -1], order[:, -1] = -1, _NEVER
        after = work[row, np.minimum(best + 1, work.shape[1] - 1)]
        order[row, best] = np.where(after >= 0, vocabulary.rank(work[row, best], after), _NEVER)
        left = best > 0
        order[row[left], best[left] - 1] = vocabulary.rank(work[row[left], best[left] - 1], work[row[left], best[left]])
    return [r[:n] for r, n in zip(symbols.tolist(), (symbols >= 0).sum(axis=1).tolist(), strict=True)]


def merge_alone(vocabulary: MergeVocabulary, symbols: list[int]) -> list[int]:
    """Merge one word of any length with a heap of its pairs."""
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    ranks = vocabulary.rank(np.array(symbols[:-1], np.int64), np.array(symbols[1:], np.int64)).tolist()
    agenda = [(r, k, symbols[k], symbols[k + 1]) for k, r in enumerate(ranks) if r < _NEVER]
    heapq.heapify(agenda)
    known = {}

    def propose(k: int) -> None:
        pair = (symbols[k], symbols[after[k]])
        if pair not in known:
            known[pair] = int(vocabulary.rank(np.array(pair[:1]), np.array(pair[1:]))[0])
        if known[pair] < _NEVER:
            heapq.heappush(agenda, (known[pair], k, *pair))

    while agenda:
        rank, k, left, right = heapq.heappop(agenda)
        n = after[k]
        if symbols[k] != left or n < 0 or symbols[n] != right:
            continue  # one of the two has been merged meanwhile
        symbols[k], symbols[n] = int(vocabulary.union[rank]), -1
        after[k] = after[n]
        if after[n] >= 0:
            before[after[n]] = k
            propose(k)
        if before[k] >= 0:
            propose(before[k])
    return [s for s in symbols if s >= 0]


class PieceModel:
    """A model file's vocabulary with this module's encoder and the library's decoder."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.vocabulary = MergeVocabulary(self.library)
        self.coder = PieceCodes(self._encode_words, space_cuts, most=600_000)

    def merge(self, words: list[str]) -> list[list[int]]:
        """Ids of words that hold the space before them, as the library's mark for it."""
        symbol, stray = self.vocabulary.symbols.get, self.vocabulary.stray
        marked = [w.replace(" ", "▁") for w in words]
        letters = [[symbol(c, stray) for c in w] for w in marked]
        merged: list[list[int]] = [[]] * len(words)
        by_length = sorted(range(len(words)), key=lambda i: len(letters[i]))
        short = [i for i in by_length if 0 < len(letters[i]) <= _SHORT]
        for at in range(0, len(short), _WORDS_AT_ONCE):
            part = short[at:at + _WORDS_AT_ONCE]
            for i, ids in zip(part, merge_together(self.vocabulary, [letters[i] for i in part]), strict=True):
                merged[i] = ids
        for i in by_length:
            if len(letters[i]) > _SHORT:
                merged[i] = merge_alone(self.vocabulary, letters[i])
        return [self.vocabulary.ids(w, ids) for w, ids in zip(marked, merged, strict=True)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        ids = self.merge(words)
        # The library puts the first space itself, but not before an empty text.
        for word, own, wanted in zip(words, ids, self.library.encode([w[1:] for w in words], num_threads=1), strict=True):
            if own != wanted and word != " ":
                raise ValueError(f"the merges of {word[:80]!r} differ from the library's")
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts with begin and end ids, and where each text's ids end."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "▁", " ")  # the mark means a space
        spaced = pc.if_else(pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " "))
        return close_texts(*self.coder(spaced), self.library.eos_id(), self.library.bos_id())


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def model_bytes(tokenizer_dir: str | None = None, name: str = MODEL) -> bytes:
    """A model file's content; the folder may default to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Every document's ids and what they decode to: ``doc_id, ids, decoded``.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end ids. A null or empty
    text has only these two and decodes to an empty text. Repeated rows and null ``doc_id`` are
    kept as they are, other columns are ignored, an empty table gives no rows.
    """
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = piece_model(model)
        ids, ends = own.encode(batch["text"])
        edges = [0, *ends.tolist()]
        decoded = own.library.decode([ids[a:b].tolist() for a, b in zip(edges[:-1], edges[1:], strict=True)], num_threads=1)
        offsets = pa.py_buffer(4 * np.array(edges, np.int32))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.astype("<u4"))]),
             pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), each, "doc_id long, ids binary, decoded string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and checksums of every document's ids and of the text they decode to."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), model_bytes())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
