"""Find stretches of text that repeat with a period, and collapse them to one period.

A run is a longest stretch of words in which each word equals the one ``period`` words
before it, with at least four periods and six words. Boilerplate loops, stuck generators
and copied table rows look like this.

The search walks a harmonic grid: for every period, only words a whole period apart are
compared with their counterparts, and only texts where several words in a row agree there
go on. For these, common extensions (how far the texts at two places agree) are
answered in constant time: only suffixes at the places of a difference cover are sorted.
Any two places reach such samples after the same few steps, which are compared word
by word; the rest is a range minimum over the common prefixes of neighbours in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
#: Places modulo 31 whose differences give every number modulo 31.
COVER = np.array([0, 1, 3, 8, 12, 18])
CYCLE = 31
#: Texts are searched together up to this many bytes; a longer text is searched alone.
BATCH_BYTES = 4_000_000
#: Places of the grid whose extensions are looked up at once.
_CHUNK = 500_000
#: Words that agree in a row at the first grid place of any run.
_AGREE = 5

_RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _steps_to_samples() -> np.ndarray:
    sampled = np.isin(np.arange(CYCLE), COVER)
    at = np.arange(CYCLE)
    both = sampled[(at[:, None, None] + at) % CYCLE] & sampled[(at[None, :, None] + at) % CYCLE]
    return both.argmax(2)


_STEPS = _steps_to_samples()


class CommonExtensions:
    """How many words agree from two places on. ``words`` is laid out as in :func:`find_runs`, so nothing agrees past a text's end."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // CYCLE + 2
        ends = np.arange(-1, len(words) - blocks * CYCLE - 1, -1)
        self.words = np.concatenate([words, ends.astype(words.dtype)])
        places = (np.arange(blocks - 1)[:, None] * CYCLE + COVER).ravel()
        self.order_of = np.full(len(self.words), -1)
        levels = self._sort(places)
        ranks = levels[-1]
        self.order_of[places] = ranks
        by_rank = np.argsort(ranks)
        self.minima = [self._neighbours(places, by_rank, levels)]
        while 2 << len(self.minima) - 1 <= len(self.minima[0]):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _sort(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the samples by their first 31, 62, 124, ... words, until all differ."""
        first = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[places]
        rows = np.ascontiguousarray(first).view(np.dtype((np.void, first.dtype.itemsize * CYCLE))).ravel()
        levels, step = [np.unique(rows, return_inverse=True)[1].ravel()], len(COVER)
        while levels[-1].max() + 1 < len(places):
            later = np.zeros(len(places), np.int64)
            later[:-step] = levels[-1][step:]
            levels.append(np.unique(levels[-1] * len(places) + later, return_inverse=True)[1].ravel())
            step *= 2
        return levels

    def _neighbours(self, places: np.ndarray, by_rank: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sample shares with the next in sorted order."""
        one, other = by_rank[:-1].copy(), by_rank[1:].copy()
        for n in reversed(range(len(levels) - 1)):
            same = levels[n][one] == levels[n][other]
            one[same] += len(COVER) << n
            other[same] += len(COVER) << n
        done = places[one] - places[by_rank[:-1]]
        return done + self._compared(places[one], places[other], np.full(len(one), CYCLE))

    def _compared(self, one: np.ndarray, other: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Words in a row that agree, at most ``steps``."""
        agreed, going = np.zeros(len(one), np.int64), np.flatnonzero(steps > 0)
        while len(going):
            at = agreed[going]
            going = going[self.words[one[going] + at] == self.words[other[going] + at]]
            agreed[going] += 1
            going = going[agreed[going] < steps[going]]
        return agreed

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different places, the words in a row that agree."""
        steps = _STEPS[one % CYCLE, other % CYCLE]
        agreed = self._compared(one, other, steps)
        far = np.flatnonzero(agreed == steps)
        ranks = self.order_of[np.stack([one[far], other[far]]) + steps[far]]
        low, high = ranks.min(0), ranks.max(0)
        level = np.frexp((high - low).astype(float))[1] - 1
        for n in np.unique(level):
            at = level == n
            agreed[far[at]] += np.minimum(self.minima[n][low[at]], self.minima[n][high[at] - (1 << n)])
        return agreed


def _grid(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Places of each period's grid where several words agree. The longest texts come first."""
    ends = np.cumsum(sizes + 1)
    longest = int(sizes[0]) // REPEATS if len(sizes) else 0
    padded = np.concatenate([words, np.arange(-1, -longest - _AGREE - 2, -1)])
    texts = np.searchsorted(-sizes, -np.maximum(SHORTEST, REPEATS * np.arange(longest + 1)), side="right")
    for period in range(1, longest + 1):
        if not texts[period]:
            break
        end = ends[texts[period] - 1]
        at = np.flatnonzero(padded[:end:period] == padded[period : end + period : period]) * period
        for n in range(1, _AGREE):
            if not len(at):
                break
            at = at[padded[at + n] == padded[at + n + period]]
        if len(at):
            yield at, period


def _runs_at(extend: CommonExtensions, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Start, end and period of the runs whose first grid place is among ``at``."""
    least = np.maximum(SHORTEST, REPEATS * period)
    ahead = extend(at, at + period)
    held = ahead >= least - 2 * period + 1
    at, period, least, ahead = at[held], period[held], least[held], ahead[held]
    earlier = np.flatnonzero(at >= period)
    first = np.ones(len(at), bool)
    first[earlier] = extend(at[earlier] - period[earlier], at[earlier]) < period[earlier]
    at, period, least, end = at[first], period[first], least[first], (at + period + ahead)[first]
    # The start is the first place from which the words agree as far as the grid place.
    low, high = np.maximum(at - period + 1, 0), at.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        reaches = extend(middle, middle + period[open_]) >= at[open_] - middle
        high[open_] = np.where(reaches, middle, high[open_])
        low[open_] = np.where(reaches, low[open_], middle + 1)
    found = np.stack([low, end, period])
    return found[:, end - low >= least]


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """One column for each stretch: that of its smallest period."""
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.any(np.diff(found[:2], axis=1, prepend=-1) != 0, axis=0)]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs in texts laid one after another.

    ``words`` holds a number of at least 0 for each word and an end mark after each text:
    distinct numbers below ``-len(words)``. ``sizes`` are the texts' numbers of words, in falling order.
    """
    starts = np.cumsum(sizes + 1) - sizes - 1
    suspect = np.zeros(len(sizes), bool)
    for at, _ in _grid(words, sizes):
        suspect[np.searchsorted(starts, at, side="right") - 1] = True
    if not suspect.any():
        return np.zeros((3, 0), np.int64)
    moved = np.cumsum(np.where(suspect, 0, sizes + 1))  # words left out before each text
    words, starts, moved = words[np.repeat(suspect, sizes + 1)], (starts - moved)[suspect], moved[suspect]
    extend, found, waiting, held = CommonExtensions(words), np.zeros((3, 0), np.int64), [], 0

    def taken() -> np.ndarray:
        at = np.concatenate([a for a, _ in waiting])
        period = np.repeat([p for _, p in waiting], [len(a) for a, _ in waiting])
        new = [_runs_at(extend, at[n : n + _CHUNK], period[n : n + _CHUNK]) for n in range(0, len(at), _CHUNK)]
        return _smallest_periods(np.concatenate([found, *new], axis=1))

    for at, period in _grid(words, sizes[suspect]):
        waiting.append((at, period))
        held += len(at)
        if held > _CHUNK:
            found, waiting, held = taken(), [], 0
    if waiting:
        found = taken()
    found[:2] += moved[np.searchsorted(starts, found[0], side="right") - 1]
    return found


def _searched(texts: list[str | None]) -> list[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    order = np.argsort([-len(s) for s in split], kind="stable")
    sizes = np.array([len(split[n]) for n in order], np.int64)
    flat = np.array([w for n in order for w in (*split[n], b"")], dtype=object)
    words = pd.factorize(flat)[0].astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    words[ends] = -1 - len(words) - np.arange(len(ends))
    found = find_runs(words, sizes)
    of = np.searchsorted(ends, found[0])
    first = np.searchsorted(of, np.arange(len(sizes) + 1))
    done: list = [None] * len(texts)
    for rank, n in enumerate(order):
        runs = found[:, first[rank] : first[rank + 1]]
        runs = np.stack([runs[0] - (ends[rank] - sizes[rank]), runs[1] - runs[0], runs[2]])
        kept = split[n]
        if runs.shape[1]:
            change = np.zeros(len(kept) + 1, np.int64)
            np.add.at(change, runs[0] + runs[2], 1)
            np.add.at(change, runs[0] + runs[1], -1)
            kept = [kept[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        done[n] = (runs, b" ".join(kept).decode("utf-8", "surrogatepass"))
    return done


def _batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    batch, held = [], 0
    for text in texts:
        if batch and held + len(text or "") > BATCH_BYTES:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text or "")
    if batch:
        yield batch


def _results(texts: pa.Array) -> pa.Array:
    done = [found for batch in _batches(texts.to_pylist()) for found in _searched(batch)]
    sizes = [runs.shape[1] for runs, _ in done]
    runs = np.concatenate([runs for runs, _ in done], axis=1) if done else np.zeros((3, 0), np.int64)
    structs = pa.StructArray.from_arrays([pa.array(r) for r in runs], names=["start", "length", "period"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, structs), pa.array([text for _, text in done], pa.string())], names=["runs", "collapsed"]
    )


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and the text ``collapsed``.

    Words are split at ASCII white space and numbered from 0. ``runs`` holds start, length
    and smallest period, by start, then period. ``collapsed`` keeps, of each run, only the
    first period, its words joined by one space. A null text has no words. Columns of these
    names are replaced; all others and repeated rows stay as they are.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed", "__found")]
    found = F.arrow_udf(_results, _RESULT)(F.col(f"`{text}`").cast("string"))
    return docs.select(*others, found.alias("__found")).select(*others, "__found.runs", "__found.collapsed")
