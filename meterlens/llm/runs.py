"""Stretches of text that repeat themselves: the same words over and over.

A run is a stretch with a period that cannot be made longer. Under one of the two orders of
the words, ascending or descending, its repeated part can be turned into a Lyndon word, one
smaller than all its own endings, which is also the longest Lyndon word that starts where it
does. So the longest Lyndon words at all places, under both orders, hold a root of every
run, and comparing how far a root repeats to both sides gives the run.

The lengths of these words come straight out of the first phase of a grouping suffix
sorter: suffixes are grouped by their first word, and each group, from the greatest down,
is joined to the smaller suffixes that stand before it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.common import text_or_empty

# Characters of text looked at together.
TOGETHER = 4_000_000


def lyndon_lengths(numbers: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes with equal Lyndon words so far share a group, and ``lower`` and ``higher`` keep
    the groups in order. A group that is taken up is final. The nearest suffix before each of
    its members that is not final yet is smaller, and takes in the members' words; suffixes
    that take in equally many move on to a new group just above their old one.
    """
    members: dict[int, list[int]] = defaultdict(list)
    for at, number in enumerate(numbers):
        members[number].append(at)
    order = sorted(members)
    groups = [members[number] for number in order]
    lower, higher = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    higher[-1] = -1
    rank = {number: i for i, number in enumerate(order)}
    group_of = [rank[number] for number in numbers]
    lengths, before = [1] * len(numbers), list(range(-1, len(numbers) - 1))
    group = len(groups) - 1
    while group >= 0:
        final = [at for at in groups[group] if group_of[at] == group]
        for at in final:
            group_of[at] = -1
        taken: dict[int, int] = {}
        for at in final:
            left = before[at]
            while left >= 0 and group_of[left] < 0:
                before[at] = left = before[left]
            if left >= 0:
                taken[left] = taken.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, times in taken.items():
            moved[-times, group_of[at]].append(at)
            lengths[at] += times * lengths[final[0]]
        for (_, old), places in sorted(moved.items()):
            new, above = len(groups), higher[old]
            groups.append(places)
            lower.append(old)
            higher.append(above)
            higher[old] = lower[above] = new
            for at in places:
                group_of[at] = new
        group = lower[group]
    return lengths


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two arrays have in common from their start."""
    size, done, step = min(len(a), len(b)), 0, 32
    while done < size:
        differ = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), step * 4
    return size


def runs_of(numbers: np.ndarray, least_words: int, least_times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``least_words`` words and ``least_times`` periods."""
    found, size, values = {}, len(numbers), numbers.tolist()
    for order in (values, [-v for v in values]):
        periods = np.array(lyndon_lengths(order))
        # A root repeats to the right or to the left of itself.
        after = np.arange(size) + periods
        repeats = (np.append(numbers, -1)[after] == numbers) | (np.roll(numbers, 1) == numbers[after - 1])
        starts = np.flatnonzero(repeats)
        ends: dict[int, int] = {}
        for at in starts.tolist():
            period = int(periods[at])
            if at + period <= ends.get(period, 0):
                continue
            end = at + period + _alike(numbers[at:], numbers[at + period :])
            start = at - _alike(numbers[:at][::-1], numbers[: at + period][::-1])
            if end - start >= 2 * period:
                ends[period] = end
                found[start, end - start, period] = None
    return [run for run in found if run[1] >= max(least_words, least_times * run[2])]


def repeating_stretches(numbers: np.ndarray, texts: np.ndarray, least_words: int, least_times: int) -> list[np.ndarray]:
    """Places in several texts, joined, that may hold runs: no run reaches out of a stretch.

    Every word of a run occurs in it ``least_times`` times or more, so rarer ones part the
    texts, and words that are rare within a part divide it further.
    """
    at, part = np.arange(len(numbers)), texts
    while len(at):
        before = len(at)
        _, which, counts = np.unique(part * (int(numbers.max()) + 1) + numbers[at], return_inverse=True, return_counts=True)
        keep = counts[which] >= least_times
        at, part = at[keep], part[keep]
        part = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0))
        keep = np.bincount(part)[part] >= least_words if len(at) else np.zeros(0, bool)
        at, part = at[keep], part[keep]
        # A further turn only saves work, so it has to be worth it.
        if len(at) > 0.9 * before:
            break
    return np.split(at, np.flatnonzero(np.diff(part)) + 1) if len(at) else []


def text_runs(texts: list[list[bytes]], least_words: int, least_times: int) -> list[list[tuple[int, int, int]]]:
    """The runs in each text, given as words, by start, then period."""
    sizes = np.array([len(words) for words in texts])
    firsts = np.cumsum(sizes) - sizes
    number = {word: i for i, word in enumerate(set().union(*texts))}
    numbers = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for places in repeating_stretches(numbers, owner, least_words, least_times):
        text = int(owner[places[0]])
        shift = int(places[0] - firsts[text])
        found[text] += [(start + shift, length, period) for start, length, period in runs_of(numbers[places], least_words, least_times)]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def with_runs(
    docs: DataFrame, text: str = "text", runs: str = "runs", rest: str = "collapsed", least_words: int = 6, least_times: int = 4
) -> DataFrame:
    """``docs`` with the repetitions in ``text``, and the text without them.

    Words are parted by ASCII white space and compared exactly. ``runs`` has every run's
    ``start`` (a word's number from 0), ``length`` and smallest ``period``, in words, if it is
    ``least_words`` long and holds its period ``least_times`` (2 at least) over. In ``rest``
    each run is cut to its first period. A null text is an empty one, without runs.
    """
    if least_times < 2:
        raise ValueError("a run holds its period at least twice")

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, rest: string>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

        def looked_through(group: list[list[bytes]]) -> pa.Array:
            all_runs = text_runs(group, least_words, least_times)
            rows = [[dict(zip(("start", "length", "period"), r)) for r in one] for one in all_runs]
            rests = [collapsed(words, one).decode() for words, one in zip(group, all_runs)]
            return pa.StructArray.from_arrays([pa.array(rows, pa.list_(run)), pa.array(rests, pa.string())], names=["runs", "rest"])

        for batch in batches:
            done, group, held = [], [], 0
            for value in batch:
                words = value.as_py().encode("utf-8", "replace").split()
                group.append(words)
                held += sum(map(len, words)) + len(words)
                if held > TOGETHER:
                    done.append(looked_through(group))
                    group, held = [], 0
            yield pa.concat_arrays([*done, looked_through(group)])

    name = "_runs_" + "_".join(docs.columns)
    return docs.withColumn(name, found(text_or_empty(text))).withColumns({runs: F.col(f"{name}.runs"), rest: F.col(f"{name}.rest")}).drop(name)
