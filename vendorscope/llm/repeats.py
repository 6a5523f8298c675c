"""Finds and collapses passages that repeat a group of words over and over.

A run is a stretch of words with a smallest period that neither neighbour continues.
Every run holds a Lyndon word of its period, for the order of the words or its reverse,
and the longest Lyndon word at a place ends where the next smaller, or next greater, suffix starts.
So each place names two periods; how far they hold in both directions are longest common
extensions, which suffix trees of the words and of their reversal answer in constant time.

Only words that a run could hold go into the trees: behind its first period, a run has
no word that is new to its document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.llm.batches import arrow_schema, rows_of, to_batch
from vendorscope.llm.suffix_tree import SuffixTree

REPEATS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
#: Words that are searched in one go; a single longer document still is.
GROUP_WORDS = 100_000


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _next_turns(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, where the next smaller and the next greater rank are, or the end."""
    ranks, size = rank.tolist(), len(rank)
    smaller, greater = [size] * size, [size] * size
    falling: list[int] = []
    rising: list[int] = []
    for at, own in enumerate(ranks):
        while falling and ranks[falling[-1]] > own:
            smaller[falling.pop()] = at
        while rising and ranks[rising[-1]] < own:
            greater[rising.pop()] = at
        falling.append(at)
        rising.append(at)
    return np.array(smaller), np.array(greater)


def find_runs(symbols: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows of start, length and period of all runs, in order, of at least ``min_periods`` (2 or more) periods.

    Symbols are whole numbers; the last one must occur only there.
    """
    size = len(symbols) - 1
    forward = SuffixTree(symbols.tolist())
    backward = SuffixTree([*symbols[:size][::-1].tolist(), int(symbols.min()) - 1])
    starts = np.tile(np.arange(size + 1), 2)
    others = np.concatenate(_next_turns(forward.rank))
    inside = others <= size
    starts, others = starts[inside], others[inside]
    before = backward.common(size - starts, size - others)
    periods = others - starts
    lengths = before + periods + forward.common(starts, others)
    long = lengths >= np.maximum(min_length, min_periods * periods)
    found = np.stack([starts - before, lengths, periods], axis=1)[long]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def candidate_stretches(codes: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int]]:
    """Stretches of a document that hold all its runs, without overlap.

    ``codes`` number the words by first occurrence.  A run of ``p`` words a period keeps at least
    ``min_periods - 1`` periods without new words, so its start lies at most that part before them.
    """
    if len(codes) < min_length:
        return []
    known = np.empty(len(codes) + 2, dtype=np.int8)
    known[0] = known[1] = known[-1] = 0
    known[2:-1] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    turns = np.flatnonzero(np.diff(known)).reshape(-1, 2)
    spans = turns[:, 1] - turns[:, 0]
    found: list[tuple[int, int]] = []
    for (start, end), span in zip(turns.tolist(), spans.tolist()):
        if span * min_periods < min_length * (min_periods - 1):
            continue
        start = max(0, start - span // (min_periods - 1))
        while found and start <= found[-1][1]:
            start = min(start, found.pop()[0])
        found.append((start, end))
    return found


def runs_of_documents(documents: list[np.ndarray], min_length: int, min_periods: int) -> list[list[Run]]:
    """The runs of each document, given as word codes, by start and then period."""
    parts: list[np.ndarray] = []
    origins: list[tuple[int, int, int]] = []  # place in the joined stretches, document, place there
    at = 0
    for number, codes in enumerate(documents):
        for start, end in candidate_stretches(codes, min_length, min_periods):
            origins.append((at, number, start))
            # A symbol of its own ends each stretch, so no run crosses it.
            parts += [codes[start:end], np.array([-len(origins)])]
            at += end - start + 1
    runs: list[list[Run]] = [[] for _ in documents]
    if parts:
        firsts = [first for first, _, _ in origins]
        found = find_runs(np.concatenate(parts), min_length, min_periods)
        for place, (start, length, period) in zip(np.searchsorted(firsts, found[:, 0], "right") - 1, found.tolist()):
            first, number, origin = origins[place]
            runs[number].append(Run(start - first + origin, length, period))
    return runs


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without those behind the first period of a run."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[at] for at in np.flatnonzero(kept)]
    return b" ".join(words)


def find_repeats(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """Runs of words in each document (doc_id, text), and its text with every run cut to one period.

    Words end at ASCII white space and count from 0.  ``runs`` are ordered by start, then period;
    ``collapsed`` joins the kept words by single spaces.  Null and empty texts have no runs and
    collapse to an empty text; repeated rows are each returned; other columns are ignored.
    """
    schema = arrow_schema(REPEATS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[int, list[bytes]]] = []
        coded: list[np.ndarray] = []
        size = 0

        def results() -> pa.RecordBatch:
            runs = runs_of_documents(coded, min_length, min_periods)
            return to_batch(
                [
                    (doc_id, [run._asdict() for run in own], collapse(words, own).decode())
                    for (doc_id, words), own in zip(pending, runs)
                ],
                schema,
            )

        for doc_id, text in rows_of(batches):
            words = (text or "").encode().split()
            codes = defaultdict(count().__next__)
            pending.append((doc_id, words))
            coded.append(np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words)))
            size += len(words)
            if size >= GROUP_WORDS:
                yield results()
                pending, coded, size = [], [], 0
        if pending:
            yield results()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, REPEATS)


def summarize_repeats(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most often repeated one, and digests of all runs and of the collapsed text."""
    repeats = find_repeats(docs)
    # Runs come in order, so of equals the first stays.
    best = F.expr(
        "aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), "
        "(best, run) -> if(run.length * best.period > best.length * run.period, run, best))"
    )
    listed = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return repeats.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
