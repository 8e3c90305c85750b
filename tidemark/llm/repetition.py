"""Passages that repeat themselves back to back: exact periodic runs of words, found by block convolution.

A run is a stretch of words in which every word equals the one a period earlier. At each dyadic scale the words are cut
into blocks, and each block is slid over the words that follow it, by distances between one and two times the scale. The
sum of squared differences of word codes at every distance comes from a number-theoretic transform modulo 65537, in
whole numbers below the modulus, so a sum of zero means that no code differs. Every run holds a block with such an
occurrence one period later. Those distances seed runs, which are then extended on the words themselves. The work per
word grows with the number of scales, the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.session import ensure_importable

#: A run holds its period at least this often, and at least this many words. Smaller limits would need smaller blocks.
LEAST_TIMES = 3
LEAST_WORDS = 24
#: Words of the smallest and the largest block. Larger scales slide blocks of the largest size over longer distances.
SMALLEST, LARGEST = 8, 64
#: Codes of words: 64 squared differences of codes below 32 stay under the modulus.
CODES = 32
MODULUS = 65537
#: Blocks compared at once, so that memory doesn't follow the text.
AT_ONCE = 1024

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"

_CLASSES = T.word_classes()
_VALUES = T.byte_values(lower_ascii=False)
_PRIMES = np.array([[2147483647], [2147483629]], np.int64)
_BASES = (1103515245, 1664525013)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo 65537; exact for whole numbers below 2**45 held as doubles."""
    return x - np.floor(x / MODULUS) * MODULUS


@cache
def _transforms(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the transform of ``size`` values, of the one with reversed frequencies, and of the inverse."""
    root = pow(3, (MODULUS - 1) // size, MODULUS)
    powers = np.array([pow(root, k, MODULUS) for k in range(size)], np.float64)
    steps = np.outer(np.arange(size), np.arange(size))
    forward, reverse = powers[steps % size], powers[-steps % size]
    return forward, reverse, _reduced(reverse * pow(size, -1, MODULUS))


def occurrences(codes: np.ndarray, squares: np.ndarray, starts: np.ndarray, shift: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` codes at ``starts`` occur again, ``shift`` to ``shift + size - 1`` further on.

    Returns the starts and distances. ``squares`` holds the sums of the squared codes before each position; ``codes`` must
    reach ``2 * size`` beyond the start of the last window.
    """
    forward, reverse, inverse = _transforms(2 * size)
    block = sliding_window_view(codes, size)[starts]
    window = sliding_window_view(codes, 2 * size)[starts + shift]
    # sums of products stay below the modulus, so the transform gives them as they are
    products = _reduced(_reduced(_reduced(block @ reverse[:size]) * (window @ forward)) @ inverse[:, :size])
    before = sliding_window_view(squares, size)
    others = before[starts + shift + size] - before[starts + shift]
    own = squares[starts + size] - squares[starts]
    row, offset = np.nonzero(others - 2 * products == -own[:, None])
    return starts[row], shift + offset


class _Agreement:
    """How far words agree with those at a distance, by fingerprints of their prefixes modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.powers = np.ones((2, len(words) + 1), np.int64)
        done = 1
        while done <= len(words):
            step = np.array([[pow(b, done, int(m))] for b, m in zip(_BASES, _PRIMES[:, 0])], np.int64)
            part = self.powers[:, :min(done, len(words) + 1 - done)]
            self.powers[:, done:2 * done] = part * step % _PRIMES
            done *= 2
        terms = (words % _PRIMES.astype(np.uint64)).astype(np.int64) * self.powers[:, :-1] % _PRIMES
        self.prefix = np.pad(np.cumsum(terms, axis=1) % _PRIMES, ((0, 0), (1, 0)))

    def _equal(self, start: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
        here = (self.prefix[:, start + length] - self.prefix[:, start]) % _PRIMES * self.powers[:, distance] % _PRIMES
        there = (self.prefix[:, start + distance + length] - self.prefix[:, start + distance]) % _PRIMES
        return (here == there).all(0)

    def around(self, at: np.ndarray, distance: np.ndarray, size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether a block of ``size`` words can lie in a run: on one side at least, half of what the run needs besides
        the block must agree too. Two comparisons spare most occurrences the search for their whole reach."""
        half = -(-np.maximum(np.maximum(LEAST_WORDS, LEAST_TIMES * distance) - distance - size, 0) // 2)
        left, right = at - half >= first, at + size + distance + half <= end
        left[left] = self._equal((at - half)[left], half[left], distance[left])
        right[right] = self._equal(at[right] + size, half[right], distance[right])
        return left | right

    def reach(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """Most words, up to ``most``, from ``at`` on (or before it) that equal those ``distance`` later."""
        held = np.zeros(len(at), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            more = np.minimum(held + step, most)
            held = np.where(self._equal(at - more if back else at, more, distance), more, held)
            step >>= 1
        return held


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in several texts: rows (start, end, period), sorted, as positions in ``words``.

    ``words`` holds a 64-bit hash for each word, ``first`` the position of each text's first word and the end.
    """
    runs = [np.zeros((0, 3), np.int64)]
    sizes = np.diff(first)
    longest = int(sizes.max(initial=0))
    if longest < LEAST_WORDS:
        return runs[0]
    owner_end, owner_size, owner_start = (np.repeat(x, sizes) for x in (first[1:], sizes, first[:-1]))
    codes = np.pad((words % np.uint64(CODES)).astype(np.float64), (0, 3 * LARGEST))
    squares = np.concatenate([[0.0], np.cumsum(codes * codes)])
    agreement = None
    # for each word, the end and period of a run found over it: multiples of that period say nothing new inside it
    run_end, run_period = np.zeros((2, len(words)), np.int64)
    scale = SMALLEST
    while LEAST_TIMES * scale <= max(longest, LEAST_WORDS):
        size = min(scale, LARGEST)
        blocks = np.arange(0, len(words), scale)
        blocks = blocks[owner_size[blocks] >= max(LEAST_WORDS, LEAST_TIMES * scale)]
        # the smallest scale looks for all shorter periods too
        for shift in range(0 if scale == SMALLEST else scale, 2 * scale, size):
            near = blocks[blocks + shift < owner_end[blocks]]
            done = len(runs)
            for k in range(0, len(near), AT_ONCE):
                at, period = occurrences(codes, squares, near[k:k + AT_ONCE], shift, size)
                usable = (period > 0) & (at + period < owner_end[at])
                usable &= (period % np.maximum(run_period[at], 1) > 0) | (at + size + period > run_end[at])
                at, period = at[usable], period[usable]
                if len(at) == 0:
                    continue
                agreement = agreement or _Agreement(words)
                hopeful = agreement.around(at, period, size, owner_start[at], owner_end[at])
                at, period = at[hopeful], period[hopeful]
                start = at - agreement.reach(at, period, at - owner_start[at], back=True)
                end = at + period + agreement.reach(at, period, owner_end[at] - at - period, back=False)
                long = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
                runs.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
            for start, end, period in np.unique(np.concatenate(runs[done:] or runs[:1]), axis=0).tolist():
                free = run_period[start:end] == 0
                run_end[start:end][free], run_period[start:end][free] = end, period
        scale *= 2
    found = np.unique(np.concatenate(runs), axis=0)
    # a run is also found at multiples of its period: the smallest one counts
    again = (found[1:, :2] == found[:-1, :2]).all(1)
    found = np.concatenate([found[:1], found[1:][~again]])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The texts' kept words, joined by single spaces."""
    inside = _CLASSES[data] != 0
    word = np.zeros(len(data), np.int64)
    word[starts] = 1
    stay = inside & keep[np.maximum(np.cumsum(word) - 1, 0)] if len(starts) else inside
    # every kept word but a text's first has white space before it, which becomes the separator
    kept = np.flatnonzero(keep)
    leads = np.searchsorted(kept, first[:-1])
    gaps = np.ones(len(kept), bool)
    gaps[leads[leads < len(kept)]] = False
    out = data.copy()
    out[starts[kept[gaps]] - 1] = 0x20
    stay[starts[kept[gaps]] - 1] = True
    ends = np.concatenate([[0], np.cumsum(stay)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64).tobytes()),
                                            pa.py_buffer(out[stay].tobytes())).cast(pa.string())


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in T.text_slices(batch.column(1)):
            words, starts, first = T.run_hashes(data, offsets, _CLASSES, _VALUES)
            runs = find_runs(words, first)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            text = np.searchsorted(first, runs[:, 0], side="right") - 1
            rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                                              ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], first).astype(np.int32)), rows)
            yield pa.record_batch([batch.column(0).slice(begin, end - begin), lists,
                                   _collapsed(data, offsets, starts, first, np.cumsum(change[:-1]) == 0)],
                                  ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every run of each document (doc_id, text), and its text without the repetitions.

    Words are runs of characters other than space and tab to carriage return, numbered from 0. A run is a stretch of at
    least 24 words, and of at least three times its smallest period, that no neighbouring word extends. Returns per row
    doc_id, runs (start, length and period in words, sorted by start and period) and collapsed: the words that no run
    repeats, joined by single spaces, so that of each run its first period stays. A null or empty text has no runs and
    an empty collapsed text. Repeated rows and rows without an id each get their own result; other columns are ignored,
    and an empty table gives an empty one.
    """
    ensure_importable()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _run_batches, f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ', 1)}, runs {RUNS}, collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the greatest length in periods (ties: the smallest start, then period); without runs its
    columns start, length, period and exponent_milli (thousandths of a period, rounded down) are null. runs_sha256 covers
    a line ``start,length,period`` for each run, collapsed_sha256 the text of ``periodic_runs``, both in UTF-8.
    """
    found = periodic_runs(docs)
    strongest = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.when(F.size("runs") > 0, strongest).alias("best"),
                         digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
