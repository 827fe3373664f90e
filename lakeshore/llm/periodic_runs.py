"""Find stretches of text that repeat themselves: loops, filler, broken exports.

A run is a stretch of words with a period, the same word every q words, over three
periods or more.  Such a run has, at a multiple of q inside it, a word that equals the
one q later, and so do the q words after it.  So each text is probed on the grid of all
multiples of all periods, n/1 + n/2 + n/3 + ... places for n words, and where a few
words agree, the agreement is followed in both directions to the ends of the run.

How far two places agree is answered without reading on.  Only the suffixes that start
at places of a difference cover are sorted, five of sixteen.  Any two places reach such
starts together within sixteen words; these are compared, and the rest is the least
common prefix between two neighbours of the sorted order, from a table of minima.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.words import words_of

MIN_WORDS = 24
MIN_PERIODS = 3
#: Every difference modulo CYCLE is one between two numbers of COVER.
CYCLE, COVER = 16, (0, 1, 2, 5, 8)
#: Words compared at each place of the grid before it is followed; see ``reach``.
PROBE_WORDS = MIN_WORDS // MIN_PERIODS
#: Texts up to this length share one grid; longer ones make theirs in blocks.
SHARED_GRID_WORDS = 4096
GRID_BLOCK = 1_000_000

RUNS = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, kept string"


@functools.cache
def steps_to_cover() -> np.ndarray:
    """For two places modulo CYCLE, how many words on both lie in the cover."""
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    return np.array([[next(k for k in range(CYCLE) if inside[i + k] and inside[j + k])
                      for j in range(CYCLE)] for i in range(CYCLE)])


class CommonPrefixes:
    """Answers how many words two suffixes of a text have in common.  The text is
    given as word numbers from 1 up; after its end come zeros."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.codes = np.concatenate([codes, np.zeros(2 * CYCLE, codes.dtype)])
        starts = np.flatnonzero(np.isin(np.arange(n + 1) % CYCLE, COVER))
        self.slot = np.full(n + 1, -1)
        self.slot[starts] = np.arange(len(starts))
        blocks = np.lib.stride_tricks.sliding_window_view(self.codes, CYCLE)[starts]
        rank = np.unique(np.ascontiguousarray(blocks.astype(">u4")).view(f"V{4 * CYCLE}").ravel(),
                         return_inverse=True)[1].ravel() + 1
        # Ranks by the first 16, 32, 64, ... words: the second half of a suffix's
        # words starts at another suffix of the cover.
        levels, width = [rank], CYCLE
        while rank.max() < len(starts):
            later = self._at(levels[-1], starts + width)
            rank = np.unique(rank.astype(np.int64) << 32 | later, return_inverse=True)[1] + 1
            levels.append(rank)
            width *= 2
        self.place = rank - 1
        order = starts[np.argsort(rank)]
        minima = [self._compare(order[:-1], order[1:], levels)]
        while 2 ** len(minima) <= len(minima[0]):
            half = 2 ** (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        self.minima = minima

    def _at(self, rank: np.ndarray, place: np.ndarray) -> np.ndarray:
        inside = place < len(self.slot)
        return np.where(inside, rank[self.slot[np.where(inside, place, 0)]], 0)

    def _compare(self, i: np.ndarray, j: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of neighbours in the sorted order, from the ranks: longest
        blocks first, then word by word."""
        common = np.zeros(len(i), np.int64)
        for level in reversed(range(len(levels))):
            a, b = (self._at(levels[level], x + common) for x in (i, j))
            common += np.where((a == b) & (a > 0), CYCLE << level, 0)
        return common + self._words(i + common, j + common, CYCLE)

    def _words(self, i: np.ndarray, j: np.ndarray, most: int | np.ndarray) -> np.ndarray:
        """Common words among the next ``most`` (at most CYCLE)."""
        common = np.zeros(len(i), np.int64)
        last = len(self.codes) - 1
        for k in range(CYCLE):
            common += (common == k) & (k < most) & (
                self.codes[np.minimum(i + k, last)] == self.codes[np.minimum(j + k, last)])
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from places i and j on, i and j being different everywhere."""
        steps = steps_to_cover()[i % CYCLE, j % CYCLE]
        common = self._words(i, j, steps)
        met = np.flatnonzero(common == steps)
        a, b = (self.place[self.slot[x[met] + steps[met]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.log2(high - low).astype(np.int64)
        level -= (1 << level) > high - low
        for depth in np.unique(level):
            mine = np.flatnonzero(level == depth)
            table = self.minima[depth]
            common[met[mine]] += np.minimum(table[low[mine]], table[high[mine] - (1 << depth)])
        return common


def reach(period: np.ndarray) -> np.ndarray:
    """Words that certainly equal those a period on, after the first multiple of the
    period in a run: two periods or more of the run follow it, and 25 words less one
    period.  It is never under PROBE_WORDS."""
    return np.maximum(period, MIN_WORDS - 2 * period) + 1


def grid_block(n: int, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of the grid for periods from ``first`` to before ``end``,
    where a run of n words at most can still follow."""
    periods = np.arange(first, end)
    counts = np.maximum(0, (n - periods - reach(periods)) // periods + 1)
    period = np.repeat(periods, counts)
    number = np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)
    return number * period, period


@functools.cache
def shared_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of the longest text that shares it, ordered by the words needed."""
    place, period = grid_block(SHARED_GRID_WORDS, 1, SHARED_GRID_WORDS // MIN_PERIODS + 1)
    needed = place + period + reach(period)
    order = np.argsort(needed, kind="stable")
    return place[order], period[order], needed[order]


def grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if n <= SHARED_GRID_WORDS:
        place, period, needed = shared_grid()
        use = np.searchsorted(needed, n, side="right")
        yield place[:use], period[:use]
        return
    first, last = 1, n // MIN_PERIODS
    while first <= last:
        end = min(last + 1, first + max(1, GRID_BLOCK * first // n))
        yield grid_block(n, first, end)
        first = end


def probe(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the grid whose next words equal those a period on."""
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for place, period in grid(len(codes)):
        for k in range(PROBE_WORDS):
            same = codes[place + k] == codes[place + period + k]
            place, period = place[same], period[same]
            if not len(place):
                break
        places.append(place)
        periods.append(period)
    return np.concatenate(places), np.concatenate(periods)


def runs_of(codes: np.ndarray) -> np.ndarray:
    """All runs, as rows (start, length, period), by start and then period."""
    place, period = probe(codes)
    if not len(place):
        return np.empty((0, 3), np.int64)
    n, ahead, behind = len(codes), CommonPrefixes(codes), CommonPrefixes(codes[::-1])
    found = np.empty((0, 3), np.int64)
    for first in range(0, len(place), GRID_BLOCK):
        at, q = place[first:first + GRID_BLOCK], period[first:first + GRID_BLOCK]
        before = behind(n - at - q, n - at)
        runs = np.stack([at - before, before + q + ahead(at, at + q), q], 1)
        found = np.concatenate([found, runs[runs[:, 1] >= np.maximum(
            MIN_WORDS, MIN_PERIODS * q)]])
        # Other places in a run, and multiples of its period, give it again.
        found = found[np.lexsort(found.T[::-1])]
        found = found[np.any(np.diff(found[:, :2], axis=0, prepend=-1), axis=1)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(text: str | None) -> tuple[int, list[dict], str]:
    """A text's number of words, its runs, and its words without what repeats."""
    words = words_of(text)
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = runs_of(codes) if len(words) >= MIN_WORDS else np.empty((0, 3), np.int64)
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    found = [{"start": s, "length": m, "period": q} for s, m, q in runs.tolist()]
    return len(codes), found, b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_all(texts: pa.Array) -> pa.Array:
    rows = [dict(zip(("n_words", "runs", "kept"), collapse(t.as_py()), strict=True))
            for t in texts]
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)),
                                     ("kept", pa.string())]))


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` and
    ``kept``, the text without repeats, its words joined by one space.

    A run has a ``start`` (word number from 0), a ``length`` in words, at least 24 and
    three periods, and its smallest ``period``; it cannot be extended.  Of each run the
    first period stays, unless another run covers it.  NULL and empty texts have no
    words and no runs.  Each row is judged alone; other columns are ignored.
    """
    collapsed = F.arrow_udf(collapse_all, RUNS)
    return docs.select(F.col(doc_id).alias("doc_id"), collapsed(F.col(text)).alias("found")
                       ).select("doc_id", "found.*")
