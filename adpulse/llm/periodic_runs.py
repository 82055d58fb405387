"""Finding passages that repeat one phrase over and over, and keeping the phrase once.

A run is a stretch of words with a period: words that far apart are the same all along. Runs are
found without suffix arrays:

1. Recompression turns a batch of texts into a run-length grammar. Levels alternate between block
   compression (a repeated symbol becomes one) and pair compression (two neighbours become one).
   Equal symbols stand for equal words.
2. A run of period q reaches over every stretch of 2q words once its length is 3q. So for each q
   only places on a grid are tried, together a harmonic sum over all periods.
3. At each such place the grammar tells how far the text equals itself shifted by q, in both
   directions, in large steps. That gives the run's exact ends.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_texts, text_bytes

#: The least length of a run, in words and in periods.
MIN_WORDS = 24
MIN_PERIODS = 3

#: Bytes of text that are compressed together.
COMPRESSED_BYTES = 1 << 19

#: Levels of the grammar. More would only make steps through very long repeats larger.
LEVELS = 24

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in a row, split at ASCII white space, and where each text's end."""
    data, starts = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    space = _SPACE[data]
    begin = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1]))
    end = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1
    # Words and the gaps between them alternate in one buffer; every second piece is a word.
    offsets = np.empty(2 * len(begin) + 1, np.int64)
    offsets[0:-1:2], offsets[1::2], offsets[-1] = begin, end, len(data)
    pieces = pa.Array.from_buffers(pa.large_string(), 2 * len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pieces.take(pa.array(np.arange(0, 2 * len(begin), 2))), np.searchsorted(begin, starts[1:])


@dataclass
class Level:
    """One level of the grammar: its symbols, their lengths in words, and how often each stands in a
    row from here on and up to here; and by places in the text, which symbol starts or ends there."""

    symbol: np.ndarray
    length: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    starting: np.ndarray
    ending: np.ndarray


def _level(symbols: np.ndarray, starts: np.ndarray, n: int) -> Level:
    starting, ending = np.full(n + 1, -1, np.int32), np.full(n + 1, -1, np.int32)
    numbers = np.arange(len(symbols), dtype=np.int32)
    starting[starts[:-1]], ending[starts[1:]] = numbers, numbers
    first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
    times = np.diff(first, append=len(symbols))
    behind = (numbers - np.repeat(first, times) + 1).astype(np.int32)
    ahead = (np.repeat(times, times) + 1 - behind).astype(np.int32)
    return Level(symbols.astype(np.int32), np.diff(starts).astype(np.int32), ahead, behind, starting, ending)


def _renamed(*parts: np.ndarray) -> np.ndarray:
    """A number from 0 on for each distinct tuple."""
    code = parts[0].astype(np.int64)
    for part in parts[1:]:
        code = np.unique(code, return_inverse=True)[1] * (int(part.max(initial=0)) + 1) + part
    return np.unique(code, return_inverse=True)[1]


def grammar(words: np.ndarray) -> list[Level]:
    """The levels of a text of word numbers, from the words up."""
    n, symbols, starts = len(words), words, np.arange(len(words) + 1)
    levels = [_level(symbols, starts, n)]
    while len(levels) < LEVELS and len(symbols) > 1:
        if len(levels) % 2:  # blocks: a symbol and how often it stands in a row
            first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            if len(first) < len(symbols):
                symbols = _renamed(symbols[first], np.diff(first, append=len(symbols)))
        else:  # pairs: a symbol of the left half of the alphabet before one of the right half
            right = ((symbols.astype(np.uint64) + np.uint64(len(levels))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63) == 1
            joined = np.concatenate([~right[:-1] & right[1:], [False]])
            first = np.flatnonzero(~np.concatenate([[False], joined[:-1]]))
            partner = np.where(joined, np.concatenate([symbols[1:], [0]]) + 1, 0)
            symbols = _renamed(symbols[first], partner[first])
        starts = np.append(starts[first], n)
        levels.append(_level(symbols, starts, n))
    return levels


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray, end: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, before either passes ``end``.

    Backward, the words before ``a`` and ``b`` are compared. Equal symbols are passed at once, with all
    that both places repeat of them, and the next level is tried then; unequal ones send the
    comparison a level down.
    """
    step = 1 if forward else -1
    passed, height, active = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), np.arange(len(a))
    while len(active):
        moved = np.zeros(len(active), bool)
        for k in np.unique(height[active]).tolist():
            mine = np.flatnonzero(height[active] == k)
            level, rows = levels[k], active[mine]
            at = level.starting if forward else level.ending
            x, y = at[a[rows] + step * passed[rows]], at[b[rows] + step * passed[rows]]
            in_a_row = level.ahead if forward else level.behind
            times = np.minimum(np.minimum(in_a_row[x], in_a_row[y]), (end[rows] - passed[rows]) // level.length[x])
            same = (x >= 0) & (y >= 0) & (level.symbol[x] == level.symbol[y]) & (times > 0)
            passed[rows[same]] += (times * level.length[x])[same]
            moved[mine] = same
        height[active] = np.where(moved, np.minimum(height[active] + 1, len(levels) - 1), height[active] - 1)
        active = active[height[active] >= 0]
    return passed


def likely_runs(words: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, period and place of every point on the grids that may lie in a run.

    A run reaches over a whole step of its grid, so beside a point in it at least half a step
    repeats too, on one side. A few words of that are tried.
    """
    sizes = np.where(ends - firsts >= MIN_WORDS, (ends - firsts) // MIN_PERIODS, 0)
    text = np.repeat(np.arange(len(ends)), sizes)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    grid = np.maximum(MIN_WORDS, MIN_PERIODS * period) - period
    places = -(-(ends[text] - firsts[text] - period) // grid)
    at = np.repeat(firsts[text] - grid * (np.cumsum(places) - places), places) + np.repeat(grid, places) * np.arange(places.sum())
    again = np.flatnonzero(words[at] == words[at + np.repeat(period, places)])
    row = np.repeat(np.arange(len(text)), places)[again]
    text, period, at = text[row], period[row], at[again]

    def repeats(step: int) -> np.ndarray:
        near = np.clip(at + step, 0, len(words) - 1)
        return words[near] == words[np.minimum(near + period, len(words) - 1)]

    tried = range(1, (MIN_WORDS - MIN_WORDS // MIN_PERIODS) // 4)
    likely = np.all([repeats(k) for k in tried], axis=0) | np.all([repeats(-k) for k in tried], axis=0)
    return text[likely], period[likely], at[likely]


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs of texts whose words end at ``ends``: rows of text, start, length and period, in order."""
    firsts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
    text, period, at = likely_runs(words, firsts, ends)
    if not len(at):
        return np.zeros((0, 4), np.int64)
    # Only texts with such places are compressed.
    some, own = np.unique(text, return_inverse=True)
    lengths = (ends - firsts)[some]
    last = np.cumsum(lengths)
    first = last - lengths
    levels = grammar(words[np.repeat(firsts[some] - first, lengths) + np.arange(last[-1])])
    at = at - firsts[text] + first[own]
    after = common_extension(levels, at, at + period, last[own] - at - period, True)
    before = common_extension(levels, at, at + period, at - first[own], False)
    start, length = at - before - first[own], before + after + period
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    found = np.unique(np.stack([text, start, length, period], axis=1)[long], axis=0)
    # Multiples of a run's smallest period give the same stretch again.
    found = found[np.concatenate([[True], (found[1:, :3] != found[:-1, :3]).any(axis=1)])[:len(found)]]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and smallest period in words, by start and period) and the
    text ``collapsed``: the words that are left when each run keeps its first period alone, joined by spaces.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A run has at least 24 words and
    three periods and ends where the period does. Words are split at ASCII white space and compared
    exactly. A null text, an empty one and one without words have no runs and collapse to nothing.
    Repeated rows give equal rows, a null ``doc_id`` is kept, an empty table gives no rows.
    """
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, ends = split_words(batch["text"])
        coded = words.dictionary_encode()
        runs = find_runs(coded.indices.to_numpy(), ends)
        firsts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, firsts[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
        np.add.at(change, firsts[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
        kept = np.cumsum(change[:-1]) == 0
        left = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
        runs_until = np.concatenate([[0], np.searchsorted(runs[:, 0], np.arange(len(ends)), side="right")])
        lists = pa.LargeListArray.from_arrays(pa.array(left.astype(np.int64)), words.filter(pa.array(kept)))
        spans = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], names=["start", "length", "period"])
        return pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.ListArray.from_arrays(pa.array(runs_until.astype(np.int32)), spans),
            pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        ], names=["doc_id", "runs", "collapsed"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), each, RUNS, most=COMPRESSED_BYTES)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods (ties: the first, then the
    shorter period), and checksums of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    # Of two runs the one with the greater length by period, compared as products of whole numbers.
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.call_function("div", 1000 * F.col("top.length"), F.col("top.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
