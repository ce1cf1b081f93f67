"""Many tree ensembles grown at once, level by level, by Spark aggregates.

The rows stay where they are.  For one level of all trees of all fits, every task
finds the open node that each of its rows has reached and sums the rows per
node, feature and bin.  The sums are added up by node, each node's best split is
chosen there, and only the chosen splits come to the driver, which sends the
grown trees out with the next level.  A lost task is simply run again: it needs
nothing but its rows and the trees.  Nodes of at most ``FEW_ROWS`` rows wait until
no larger one is open.  Then their rows are brought together, and the branches below
them grow side by side, by the same rules, without a Spark job for each level.

Forests and bagged trees draw a row into a tree a Poisson-distributed number of
times, by a seeded hash of the row's id.  Boosted fits grow one tree each at a
time, side by side; a row's weight follows from its score by the trees so far,
which is stored with the rows every ``STORE_EVERY`` levels.  Rows that no boosted fit
can tell apart have the same score, so they are counted and go on as one; where few
different rows are left, every fit grows in a task of its own.  Sums are kept in
multiples of a fixed small step.  They are exact, so equal rows and seeds give equal
models however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.operators.tree_models import (BINS, ENTRIES_AT_ONCE, binned_probabilities, descend, from_bytes, prepared,
                                           to_bins, to_bytes)
from recurra.session import cut_lineage

BOOSTING_ROUNDS, BOOSTING_DEPTH, STUMPS = 100, 3, 50
SELECTOR_TREES, MEMBERS, MEMBER_TREES = 100, 10, 100
STORE_EVERY = 30
TASK_ROWS, BLOCK_ROWS = 300, 50_000
FEW_ROWS = 50_000
#: Drawn rows of the nodes that one task finishes.
BRANCH_ROWS = 200_000
#: Up to so many different rows, a boosted fit grows within one task.
FEW_ALIKE = 500_000
#: Samples whose trees grow in one task when only their scores are wanted.
SAMPLES_AT_ONCE, TREES_AT_ONCE = 10, 20
#: Sums of multiples of this step are exact up to a total of 2**17.
STEP = 2.0**-36
#: Below this sum of second derivatives a leaf has nothing left to correct.
FLAT = 1e-8
OPEN, WAITING = -2, -3
NO_LIMIT = np.iinfo(np.int64).max

_ROWS = "customer long, label int, fold int, bins binary"
_SCORES = "fit int, stop int, cell binary, probability double"


@dataclass(frozen=True)
class Fit:
    """A classifier of a family on some columns, for all rows but those of one fold."""

    model: str
    params: dict
    columns: tuple[int, ...]
    held_out: int = -1
    seed: int = 0

    @property
    def boosted(self) -> bool:
        return self.model in ("gradient_boosting", "adaboost")


@dataclass
class _Trees:
    """Trees under growth: per tree its fit and draws, per node its tree, split and sums.

    ``path`` numbers a node by its tree's draw and the way to it, whatever grows beside it.
    """

    fit: np.ndarray
    draw: np.ndarray
    outer: np.ndarray
    sums: int
    nodes: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        n = len(self.fit)
        self.nodes = {"tree": np.arange(n), "path": self.draw + 2, "feature": np.full(n, OPEN), "cut": np.zeros(n, np.int64),
                      "child": np.zeros(n, np.int64), "sums": np.zeros((n, self.sums)), "depth": np.zeros(n, np.int64)}

    def add(self, **new: np.ndarray) -> None:
        self.nodes = {name: np.concatenate([old, new[name]]) for name, old in self.nodes.items()}


def bin_borders(rows: DataFrame, width: int) -> dict:
    """Range and bin borders of the feature array ``x``."""
    steps = [i / (BINS - 1) for i in range(BINS)]
    known = lambda i: F.when(~F.isnan(F.get("x", F.lit(i))), F.get("x", F.lit(i)))
    return prepared(list(rows.agg(*[F.percentile_approx(known(i), steps, 100_000) for i in range(width)]).first()))


def binned(rows: DataFrame, borders: dict) -> DataFrame:
    """Rows (customer, label, fold, x) as growth needs them; a column ``fitted`` is kept."""
    more = [c for c in rows.columns if c == "fitted"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            bins = to_bins(borders, x).astype(np.uint8) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([b.tobytes() for b in bins], pa.binary()), *batch.columns[4:]],
                                             ["customer", "label", "fold", "bins", *more])

    return cut_lineage(rows.select(F.col("customer").cast("long"), "label", F.col("fold").cast("int"), "x", *more)
                       .mapInArrow(convert, _ROWS + "".join(f", {c} boolean" for c in more)))


# ------------------------------------------------------------------ one level

def _unit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each pair, by hash."""
    h = a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(factor)
    return (h >> np.uint64(11)).astype(float) / 2**53


def _times(unit: np.ndarray, rate: float) -> np.ndarray:
    """Poisson-distributed counts, from uniform numbers."""
    chance = np.exp(-rate) * np.cumprod(np.append(1.0, rate / np.arange(1, 20 + 4 * rate)))
    return np.searchsorted(np.cumsum(chance), unit).astype(float)


def _drawn(job: dict, trees: slice, customer: np.ndarray) -> np.ndarray:
    """How often each row is in each tree's sample; a draw of -1 takes every row once."""
    draw, outer = job["draw"][trees][:, None], job["outer"][trees][:, None]
    unit = _unit(customer, draw)
    times = np.where(draw < 0, 1.0, _times(unit, 1.0))
    if (outer < 0).all():
        return times
    held = np.where(outer < 0, 1.0, _times(_unit(customer, outer), 1.0))
    for rate in np.unique(held[held != 1]):
        times = np.where(held == rate, _times(unit, rate) if rate else 0.0, times)
    return times


def _scores(past: dict, stored: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Score of every row by each boosted fit (one per column): the stored one and the trees since."""
    scores = stored.copy()
    if len(past["roots"]):
        leaves = descend(past, np.repeat(past["roots"][:, None], len(bins), axis=1), bins, np.arange(len(bins)))
        np.add.at(scores.T, past["fit"], past["value"][leaves])
    return scores


def _boosted_entries(job: dict, fit: np.ndarray, label: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
    """Weight, weighted target and second derivative of each row in each fit's next tree."""
    loss, score, sign = job["loss"][fit][:, None], scores.T[fit], 2.0 * label - 1
    p = 1 / (1 + np.exp(-np.clip(score, -300, 300)))
    mass = np.exp(np.clip(-sign * score, -300, 300)) * job["scale"][fit][:, None]
    weight = np.where(loss == "adaptive", mass, 1.0)
    target = np.select([loss == "logistic", loss == "exponential"], [label - p, sign * mass], mass * label)
    return [np.round(v / STEP) * STEP for v in (weight, target, np.where(loss == "logistic", p * (1 - p), mass))]


def _add_up(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, in ascending order, with the total of its sums."""
    low = keys.min() if len(keys) else 0
    if len(keys) and keys.max() - low < 4 * len(keys):
        near = keys - low
        found = np.flatnonzero(np.bincount(near))
        return found + low, np.stack([np.bincount(near, part)[found] for part in sums.T], axis=1)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(sums[order], first) if len(keys) else sums


def _reached(job: dict, bins: np.ndarray, fold: np.ndarray, parts_of: Callable[[slice], list[np.ndarray]]
             ) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows in open nodes: fit, open node, bins of the fit's columns, and what is summed there.

    ``parts_of`` gives what is summed for some trees: arrays of a row per tree and a column per row.
    """
    at_once = max(1, ENTRIES_AT_ONCE // len(bins))
    for first in range(0, len(job["roots"]), at_once):
        trees = slice(first, first + at_once)
        fit, parts = job["fit"][trees], parts_of(trees)
        tree, row = np.nonzero((parts[0] > 0) & (fold != job["held_out"][fit][:, None]))
        node = descend(job, job["roots"][trees][tree], bins, row)
        here = job["feature"][node] == OPEN
        tree, row, node = tree[here], row[here], job["child"][node[here]].astype(np.int64)
        yield fit[tree], node, bins[row[:, None], job["columns"][fit[tree]]], np.stack([p[tree, row] for p in parts], axis=1)


def _drawn_rows(job: dict, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The drawn rows of a batch in open nodes; the times they were drawn and those with label 1 are summed."""
    customer, label, fold = (batch.column(i).to_numpy() for i in range(3))
    bins = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(batch.num_rows, -1)

    def times(trees: slice) -> list[np.ndarray]:
        weight = _drawn(job, trees, customer)
        return [weight, weight * label]

    return _reached(job, bins, fold, times)


def _sum_rows(job: dict, reached: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of (node, feature, bin) and the sums of the rows there."""
    for fit, node, bins, sums in reached:
        for place, column in enumerate(job["columns"].T):
            used = column[fit] >= 0
            keys = (node * job["width"] + column[fit]) * BINS + bins[:, place]
            yield _add_up(*((keys, sums) if used.all() else (keys[used], sums[used])))


def _purity(weight: np.ndarray, total: np.ndarray, entropy: np.ndarray) -> np.ndarray:
    """Higher for purer nodes; its gain orders splits as Gini impurity and variance do, or entropy."""
    mean = total / np.maximum(weight, 1e-300)
    if not entropy.any():
        return total * mean
    log = lambda p: p * np.log(np.maximum(p, 1e-300))
    inside = np.clip(mean, 0, 1)
    return np.where(entropy, weight * (log(inside) + log(1 - inside)), total * mean)


def _luck(job: dict, node: np.ndarray, feature: np.ndarray, able: np.ndarray) -> np.ndarray:
    """The order in which a node's features are tried, lowest first; those unable to split it come last."""
    return _unit(job["path"][node] * job["width"] + feature, job["seed"][job["fit"][node]] + 1) + 2.0 * ~able


def _best_splits(job: dict, keys: np.ndarray, sums: np.ndarray) -> dict[str, np.ndarray]:
    """For every node: feature (-1: nothing splits it), highest bin of the left side, gain, left sums and all sums."""
    width = job["width"]
    pair = keys // BINS
    start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    size = np.diff(np.append(start, len(keys)))
    steps = np.round(sums / STEP).astype(np.int64)  # differences of whole numbers stay exact
    running = np.cumsum(steps, axis=0)
    left = (running - np.repeat(running[start] - steps[start], size, axis=0)) * STEP
    total = np.repeat(left[start + size - 1], size, axis=0)
    node = pair // width
    fit = job["fit"][node]
    entropy, right = job["entropy"][fit], total - left
    valid = (left[:, 0] > 0) & (right[:, 0] > 0)
    whole = _purity(total[:, 0], total[:, 1], entropy)
    gain = _purity(left[:, 0], left[:, 1], entropy) + _purity(right[:, 0], right[:, 1], entropy) - whole
    if job["random_cuts"].any():
        chance = np.where(valid, _unit((job["path"][node] * width + pair % width) * BINS + keys % BINS, job["seed"][fit]), -1.0)
        valid &= ~job["random_cuts"][fit] | (chance == np.repeat(np.maximum.reduceat(chance, start), size))
    if "tried" in job:  # of the features that can split the node, only some are tried
        luck = _luck(job, node[start], pair[start] % width, np.logical_or.reduceat(valid, start))
        order = np.lexsort((luck, node[start]))
        owner = node[start][order]
        begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
        valid &= np.repeat(place, size) < job["tried"][fit]
    gain = np.where(valid, gain, -np.inf)
    begin = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    best = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, begin), np.diff(np.append(begin, len(node)))))
    best = best[np.append(True, node[best][1:] != node[best][:-1])]
    good = np.isfinite(gain[best])  # a split without gain may still open the way to one with gain
    return {"node": node[best], "feature": np.where(good, pair[best] % width, -1), "cut": keys[best] % BINS,
            "gain": np.where(good, gain[best], 0.0), "left": left[best], "total": total[best]}


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))


def _sent_out(rules: dict, trees: _Trees) -> tuple[np.ndarray, dict, dict]:
    """The open nodes, what finds the rows in them, and what chooses their splits.

    Only trees with open nodes are sent out.  There an open node's ``child`` is its
    number among the open ones.
    """
    nodes = trees.nodes
    open_ = np.flatnonzero(nodes["feature"] == OPEN)
    active = np.unique(nodes["tree"][open_])
    held = np.isin(nodes["tree"], active)
    number = np.cumsum(held) - 1
    child = np.where(nodes["feature"] >= 0, number[nodes["child"]], 0)
    child[open_] = np.arange(len(open_))
    job = {"width": rules["width"], "held_out": rules["held_out"], "columns": rules["columns"],
           "roots": number[active], "fit": trees.fit[active], "draw": trees.draw[active], "outer": trees.outer[active],
           "feature": nodes["feature"][held].astype(np.int16), "cut": nodes["cut"][held].astype(np.int16),
           "child": child[held].astype(np.int32)}
    choice = {name: rules[name] for name in ("width", "entropy", "random_cuts", "tried", "seed")}
    return open_, job, choice | {"fit": trees.fit[nodes["tree"][open_]], "path": nodes["path"][open_]}


def _level(rows: DataFrame, rules: dict, trees: _Trees, groups: int) -> dict[str, np.ndarray]:
    """The best split of every open node that has rows."""
    width = trees.sums
    open_, job, choice = _sent_out(rules, trees)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sums in _sum_rows(job, _drawn_rows(job, batch)) if batch.num_rows else ():
                group = keys // (BINS * job["width"]) % groups
                order = np.argsort(group, kind="stable")
                group = group[order]
                edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
                ends = np.append(edges, len(group))
                yield pa.RecordBatch.from_arrays([pa.array(group[edges].astype(np.int32)), _lists(keys[order], ends),
                                                  _lists(sums[order].ravel(), ends * width)], ["group", "keys", "sums"])

    def choose(table: pa.Table) -> pa.Table:
        keys = table["keys"].combine_chunks().flatten().to_numpy()
        sums = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        found = _best_splits(choice, *_add_up(keys, sums))
        ends = np.arange(len(found["node"]) + 1) * width
        return pa.table({"node": found["node"], "feature": found["feature"], "cut": found["cut"], "gain": found["gain"],
                         "left": _lists(found["left"].ravel(), ends), "total": _lists(found["total"].ravel(), ends)})

    found = (rows.mapInArrow(add, "group int, keys array<bigint>, sums array<double>").groupBy("group")
             .applyInArrow(choose, "node long, feature long, cut long, gain double, left array<double>, total array<double>")
             .toArrow().sort_by("node"))
    plain = {name: found[name].to_numpy() for name in ("node", "feature", "cut", "gain")}
    plain["node"] = open_[plain["node"]]
    return plain | {name: found[name].combine_chunks().flatten().to_numpy().reshape(-1, width) for name in ("left", "total")}


def _split(trees: _Trees, found: dict, depth: np.ndarray, pure: bool) -> None:
    """Close the open nodes: as leaves, or with two children that stay open where they can still split."""
    nodes, node = trees.nodes, found["node"]
    nodes["sums"][node] = found["total"]
    nodes["feature"][nodes["feature"] == OPEN] = -1
    inner = found["feature"] >= 0
    parent = node[inner]
    first = len(nodes["tree"])
    for name in ("feature", "cut"):
        nodes[name][parent] = found[name][inner]
    nodes["child"][parent] = first + 2 * np.arange(len(parent))
    sums = np.stack([found["left"][inner], (found["total"] - found["left"])[inner]], axis=1).reshape(-1, trees.sums)
    tree, level = np.repeat(nodes["tree"][parent], 2), np.repeat(nodes["depth"][parent] + 1, 2)
    path = _unit(np.repeat(nodes["path"][parent], 2), np.tile([1, 2], len(parent))) * 2**40
    done = level >= depth[trees.fit[tree]]
    if pure:
        done |= (sums[:, 1] == 0) | (sums[:, 1] == sums[:, 0])
    trees.add(tree=tree, depth=level, path=path.astype(np.int64), sums=sums, feature=np.where(done, -1, OPEN), cut=np.zeros(len(tree), np.int64),
              child=np.zeros(len(tree), np.int64))


# ------------------------------------------------------------------ branches of few rows

def _counted(at: np.ndarray, bins: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a node that agree in bins and label, as one that was drawn as often as all of them."""
    if bins.shape[1] > 6 or not len(at):  # more bins don't fit into one number, and few such rows agree
        return at, bins, drawn
    key = at.astype(np.int64)
    for column in bins.T:
        key = key * BINS + column
    key = 2 * key + (drawn & 1)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    one = order[first]
    return at[one], bins[one], 2 * np.add.reduceat(drawn[order] >> 1, first) + (drawn[one] & 1)


def _branches(choice: dict, at: np.ndarray, bins: np.ndarray, drawn: np.ndarray) -> tuple[_Trees, np.ndarray]:
    """Everything below some open nodes, from the rows in them, and the gain of every feature there.

    ``at`` is the node of a row, ``bins`` its bins in the fit's columns and ``drawn`` twice
    the times it was drawn, plus its label.
    """
    at, bins, drawn = _counted(at, bins, drawn)
    width, fits, roots = choice["width"], choice["fit"], len(choice["fit"])
    trees, gains = _Trees(fits, np.zeros(roots, np.int64), np.zeros(roots, np.int64), 2), np.zeros((roots, width))
    trees.nodes |= {"path": choice["path"], "sums": choice["sums"]}
    while len(at):
        order = np.argsort(at, kind="stable")
        at, bins, drawn = at[order], bins[order], drawn[order]
        start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        here, size = at[start], np.diff(np.append(start, len(at)))
        fit = fits[trees.nodes["tree"][here]]
        now = {**choice, "fit": fit, "path": trees.nodes["path"][here]}
        del now["tried"]
        columns, able = choice["columns"][fit], np.minimum.reduceat(bins, start) < np.maximum.reduceat(bins, start)
        able &= columns >= 0
        number = np.arange(len(here))
        luck = _luck(now, np.repeat(number[:, None], columns.shape[1], axis=1), columns, able)
        tried = np.argsort(luck, axis=1, kind="stable")[:, :choice["tried"][fit].max()]
        sums = []
        for place, column in enumerate(tried.T):
            used = able[number, column] & (place < choice["tried"][fit])
            key = np.repeat((number * width + columns[number, column]) * BINS, size) + bins[np.arange(len(at)), np.repeat(column, size)]
            sums.append(((key << 30) + drawn)[np.repeat(used, size)])
        sums = np.sort(np.concatenate(sums))
        if not len(sums):
            break
        keys, times, ones = sums >> 30, (sums & (2**30 - 1)) >> 1, sums & 1
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        found = _best_splits(now, keys[first], np.stack([np.add.reduceat(v, first) for v in (times, times * ones)], axis=1).astype(float))
        found["node"] = here[found["node"]]
        np.add.at(gains, (trees.nodes["tree"][found["node"]], found["feature"]), found["gain"])
        _split(trees, found, np.full(len(choice["seed"]), NO_LIMIT), pure=True)
        inner = trees.nodes["feature"][at] >= 0
        at, bins, drawn = at[inner], bins[inner], drawn[inner]
        column = np.argmax(choice["columns"][fits[trees.nodes["tree"][at]]] == trees.nodes["feature"][at][:, None], axis=1)
        at = trees.nodes["child"][at] + (bins[np.arange(len(at)), column] > trees.nodes["cut"][at])
        inner = trees.nodes["feature"][at] == OPEN
        at, bins, drawn = at[inner], bins[inner], drawn[inner]
    trees.nodes["feature"][trees.nodes["feature"] == OPEN] = -1
    return trees, gains


def _finish(rows: DataFrame, rules: dict, trees: _Trees, gains: np.ndarray, keep: bool) -> None:
    """Grow everything below the open nodes; without ``keep`` only the features' gains are taken over."""
    open_, job, choice = _sent_out(rules, trees)
    choice |= {"columns": rules["columns"], "sums": trees.nodes["sums"][open_]}
    group = (np.cumsum(choice["sums"][:, 0]) // BRANCH_ROWS).astype(np.int32)
    most = rules["columns"].shape[1]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, node, bins, sums in _drawn_rows(job, batch) if batch.num_rows else ():
                order = np.argsort(group[node], kind="stable")
                node, bins, drawn = node[order], bins[order], (2 * sums[order, 0] + (sums[order, 1] > 0)).astype(np.int32)
                owner = group[node]
                edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
                ends = np.append(edges, len(owner))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[edges]), _lists(node.astype(np.int32), ends), _lists(drawn, ends),
                     pa.array([bins[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["group", "node", "drawn", "bins"])

    def grow(table: pa.Table) -> pa.Table:
        mine = np.flatnonzero(group == table["group"][0].as_py())
        node, drawn = (table[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("node", "drawn"))
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(-1, most)
        part = choice | {name: choice[name][mine] for name in ("fit", "path", "sums")}
        grown, gain = _branches(part, node - mine[0], bins, drawn)
        kinds = {"tree": np.int32, "feature": np.int16, "cut": np.int16, "child": np.int32, "sums": float}
        nodes = {name: grown.nodes[name].ravel().astype(kind) if keep else np.zeros(0, kind) for name, kind in kinds.items()}
        return pa.table({"first": [int(mine[0])], "gain": [gain.ravel()], **{name: [values] for name, values in nodes.items()}})

    found = (rows.mapInArrow(send, "group int, node array<int>, drawn array<int>, bins binary").groupBy("group")
             .applyInArrow(grow, "first long, gain array<double>, tree array<int>, feature array<smallint>, cut array<smallint>, "
                                 "child array<int>, sums array<double>").toArrow().sort_by("first"))
    nodes, total, added = trees.nodes, len(trees.nodes["tree"]), []
    nodes["feature"][open_] = -1
    for i in range(found.num_rows):
        first, (gain, *grown) = found["first"][i].as_py(), (found[name][i].values.to_numpy() for name in found.column_names[1:])
        roots = open_[first:first + len(gain) // gains.shape[1]]
        np.add.at(gains, nodes["tree"][roots], gain.reshape(len(roots), -1))
        if keep:  # a branch's nodes begin with its roots, which are in the trees already
            tree, feature, cut, child, sums = grown
            new = {"tree": nodes["tree"][roots][tree], "feature": feature.astype(np.int64), "cut": cut.astype(np.int64),
                   "child": np.where(feature >= 0, child + (total - len(roots)), 0)}
            for name in ("feature", "cut", "child"):
                nodes[name][roots] = new[name][:len(roots)]
            added.append({name: values[len(roots):] for name, values in (new | {"sums": sums.reshape(-1, 2)}).items()})
            total += len(feature) - len(roots)
    if added:
        unused = np.zeros(total - len(nodes["tree"]), np.int64)
        trees.add(path=unused, depth=unused, **{name: np.concatenate([a[name] for a in added]) for name in added[0]})


# ------------------------------------------------------------------ whole fits

def _rules(fits: list[Fit], width: int) -> dict:
    """What the tasks need to know of the fits."""
    most = max(len(f.columns) for f in fits)
    some = [f.model in ("random_forest", "selector") or f.params.get("member") == "forest" for f in fits]
    return {"width": width, "held_out": np.array([f.held_out for f in fits]),
            "columns": np.array([[*f.columns, *[-1] * (most - len(f.columns))] for f in fits]),
            "entropy": np.array([f.params.get("impurity") == "entropy" for f in fits]),
            "random_cuts": np.array([f.params.get("splitter") == "random" for f in fits]),
            "tried": np.array([max(1, int(len(f.columns) ** 0.5)) if s else len(f.columns) for f, s in zip(fits, some)]),
            "seed": np.array([f.seed for f in fits])}


def _samples(fit: Fit) -> list[tuple[int, int]]:
    """Of every tree, the number of its sample and of the sample that one is drawn from (-1: all rows)."""
    first = 1000 * (fit.seed + 1)
    if fit.model == "decision_tree":
        return [(-1, -1)]
    if fit.params.get("member") == "forest":
        return [(first * 10 + t, first + t // MEMBER_TREES) for t in range(MEMBERS * MEMBER_TREES)]
    trees = {"selector": SELECTOR_TREES, "bagging": MEMBERS}.get(fit.model) or fit.params["trees"]
    return [(first + t, -1) for t in range(trees)]


def _grow_sampled(rows: DataFrame, fits: list[Fit], width: int, groups: int, keep: bool = True) -> tuple[_Trees, np.ndarray]:
    """The trees of forests, bagged and single trees, and each fit's feature importances.

    Without ``keep`` the branches of few rows are left out of the trees.
    """
    samples = [_samples(f) for f in fits]
    draw, outer = np.array([s for each in samples for s in each]).T
    trees = _Trees(np.repeat(np.arange(len(fits)), [len(s) for s in samples]), draw, outer, 2)
    gains, rules, nodes = np.zeros((len(draw), width)), _rules(fits, width), trees.nodes
    while (nodes["feature"] == OPEN).any():
        found = _level(rows, rules, trees, groups)
        inner = found["feature"] >= 0
        np.add.at(gains, (nodes["tree"][found["node"][inner]], found["feature"][inner]), found["gain"][inner])
        _split(trees, found, np.full(len(fits), NO_LIMIT), pure=True)
        nodes = trees.nodes
        nodes["feature"][(nodes["feature"] == OPEN) & (nodes["sums"][:, 0] <= FEW_ROWS)] = WAITING
    nodes["feature"][nodes["feature"] == WAITING] = OPEN
    if (nodes["feature"] == OPEN).any():
        _finish(rows, rules, trees, gains, keep)
    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return trees, np.stack([shares[trees.fit == i].mean(axis=0) for i in range(len(fits))])


def _taken(trees: _Trees, fit: int) -> dict:
    """The trees of one fit, with their nodes numbered anew and the share of class 1 as value."""
    nodes = trees.nodes
    held = trees.fit[nodes["tree"]] == fit
    number, sums = np.cumsum(held) - 1, nodes["sums"][held]
    return {"roots": number[np.flatnonzero(trees.fit == fit)], "feature": nodes["feature"][held], "cut": nodes["cut"][held],
            "child": np.where(nodes["feature"][held] >= 0, number[nodes["child"][held]], 0),
            "value": sums[:, 1] / np.maximum(sums[:, 0], 1e-300)}


class _Boosting:
    """One boosted fit between levels: its finished trees and what its next weights are scaled by."""

    def __init__(self, fit: Fit, rows: float, ones: float) -> None:
        self.rate, self.rows = float(fit.params["rate"]), rows
        self.loss = fit.params.get("loss", "adaptive")
        self.variant = fit.params.get("variant")
        self.rounds = BOOSTING_ROUNDS if fit.model == "gradient_boosting" else STUMPS
        share = np.clip(ones / max(rows, 1), 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share))) if self.loss == "logistic" else 0.0
        self.trees, self.votes, self.scale, self.done = [], 0.0, 1.0, rows == 0

    def finish(self, tree: dict, sums: np.ndarray) -> bool:
        """Give the tree's leaves their steps; False if the tree is worse than chance and dropped."""
        weight, target, curve = sums.T
        leaf = tree["feature"] < 0
        if self.loss == "adaptive":
            ones, noughts = target, weight - target
            p = target / np.maximum(weight, 1e-300)
            if self.variant == "SAMME":
                side = np.where(p > 0.5, 1.0, -1.0)
                error = np.clip(np.where(side > 0, noughts, ones)[leaf].sum() / weight[leaf].sum(), 1e-10, 1)
                if error >= 0.5 and self.trees:
                    self.done = True
                    return False
                vote = self.rate * max(np.log((1 - error) / error), 1e-10)
                step, self.votes = vote * side / 2, self.votes + vote / 2
            else:
                p = np.clip(p, 1e-6, 1 - 1e-6)
                step, self.votes = self.rate * 0.5 * np.log(p / (1 - p)), self.votes + self.rate
        else:
            step = self.rate * np.where(curve > FLAT, target / np.maximum(curve, FLAT), 0.0)
            ones, noughts = (curve + target) / 2, (curve - target) / 2
        if self.loss != "logistic":
            after = (ones * np.exp(-step) + noughts * np.exp(step))[leaf].sum()
            self.scale *= self.rows / max(after, 1e-300)
        self.trees.append({**tree, "value": step})
        self.done = len(self.trees) == self.rounds
        return True

    def model(self) -> dict:
        steep = {"logistic": 1.0, "exponential": 2.0}.get(self.loss) or 2.0 / max(self.votes, 1e-300)
        return {**joined(self.trees), "start": self.start, "steepness": steep}


def joined(parts: list[dict]) -> dict:
    """Several sets of trees as one."""
    if not parts:
        return {"roots": np.zeros(0, np.int64), "feature": np.zeros(0, np.int64), "cut": np.zeros(0, np.int64),
                "child": np.zeros(0, np.int64), "value": np.zeros(0)}
    shifts = np.cumsum([0, *(len(p["value"]) for p in parts)])
    moved = [{**p, "roots": p["roots"] + s, "child": p["child"] + s} for p, s in zip(parts, shifts)]
    return {name: np.concatenate([p[name] for p in moved]) for name in parts[0]}


def _alike(rows: DataFrame, columns: list[int]) -> DataFrame:
    """Every different row once: bins of the given columns, label, fold, and how many rows are alike in these."""
    bins = F.concat(*[F.substring("bins", c + 1, 1) for c in columns])
    return cut_lineage(rows.groupBy(bins.alias("bins"), "label", "fold").count())


def _unpacked(bins: list[bytes], columns: list[int], width: int) -> np.ndarray:
    """A column for each feature, from the bins of some."""
    out = np.zeros((len(bins), width), np.uint8)
    out[:, columns] = np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), -1)
    return out


class _Spread:
    """Blocks of rows all over the cluster."""

    def __init__(self, blocks: RDD) -> None:
        self.blocks, self.store_every = blocks, STORE_EVERY

    def total(self, add: Callable, merge: Callable, depth: int) -> tuple[np.ndarray, np.ndarray]:
        return self.blocks.map(add).treeReduce(merge, depth)

    def store(self, past: dict) -> None:
        """Keep the rows with their scores by all trees so far."""
        stored = self.blocks.map(lambda b: (*b[:4], _scores(past, b[4], b[0]))).persist(StorageLevel.MEMORY_AND_DISK)
        stored.count()
        self.blocks.unpersist()
        self.blocks = stored


class _Here:
    """One block of rows, within a task."""

    def __init__(self, block: tuple[np.ndarray, ...]) -> None:
        self.block, self.store_every = block, 1

    def total(self, add: Callable, merge: Callable, depth: int) -> tuple[np.ndarray, np.ndarray]:
        return add(self.block)

    def store(self, past: dict) -> None:
        self.block = (*self.block[:4], _scores(past, self.block[4], self.block[0]))


def _blocks(rows: DataFrame, columns: list[int], width: int, start: np.ndarray) -> RDD:
    """Blocks of different rows: bins, label, fold, how many rows are alike, and starting scores."""
    alike = _alike(rows, columns)

    def pack(part: Iterator[tuple]) -> Iterator[tuple[np.ndarray, ...]]:
        while found := list(islice(part, BLOCK_ROWS)):
            known, label, fold, count = zip(*found)
            yield (_unpacked(known, columns, width), np.array(label), np.array(fold), np.array(count, float),
                   np.tile(start, (len(found), 1)))

    tasks = min(1 + alike.count() // TASK_ROWS, rows.sparkSession.sparkContext.defaultParallelism)
    return alike.repartition(tasks).rdd.mapPartitions(pack).persist(StorageLevel.MEMORY_AND_DISK)


def _boosted_level(blocks: _Spread | _Here, rules: dict, trees: _Trees, past: dict, scale: np.ndarray) -> dict[str, np.ndarray]:
    """The best split of every open node.  A boosted tree has few, so their sums alone are added up to one result."""
    open_, job, choice = _sent_out(rules, trees)
    job |= {"loss": rules["loss"], "scale": scale}

    def total(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, sums = zip(*parts)
        return _add_up(np.concatenate(keys), np.concatenate(sums))

    def add(block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        bins, label, fold, count, stored = block
        scores = _scores(past, stored, bins)
        parts_of = lambda trees: [v * count for v in _boosted_entries(job, job["fit"][trees], label, scores)]
        return total(_sum_rows(job, _reached(job, bins, fold, parts_of)))

    found = _best_splits(choice, *blocks.total(add, lambda a, b: total([a, b]), 1 if len(open_) < 100 else 2))
    return found | {"node": open_[found["node"]]}


def _grow_boosted(rows: DataFrame, fits: list[Fit], width: int) -> list[dict]:
    """The models of boosted fits."""
    counts = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")).collect()
    inside = lambda f, name: float(sum(r[name] for r in counts if r["fold"] != f.held_out))
    states, rules = [_Boosting(f, inside(f, "n"), inside(f, "ones")) for f in fits], _rules(fits, width)
    rules["loss"] = np.array([s.loss for s in states])
    rules["depth"] = np.array([BOOSTING_DEPTH if f.model == "gradient_boosting" else 1 for f in fits])
    columns = sorted({c for f in fits for c in f.columns})
    alike = _alike(rows, columns)
    if alike.count() > FEW_ALIKE:
        blocks = _Spread(_blocks(rows, columns, width, np.array([s.start for s in states])))
        _boost(blocks, rules, states)
        blocks.blocks.unpersist()
        return [s.model() for s in states]

    def boost(table: pa.Table) -> pa.Table:
        i = table["fit"][0].as_py()
        label, fold, count = (table[name].to_numpy() for name in ("label", "fold", "count"))
        block = _unpacked(table["bins"].to_pylist(), columns, width), label, fold, count.astype(float), np.full((len(label), 1), states[i].start)
        _boost(_Here(block), {name: r[i:i + 1] if isinstance(r, np.ndarray) else r for name, r in rules.items()}, states[i:i + 1])
        return pa.table({"fit": pa.array([i], pa.int32()), "model": pa.array([to_bytes(states[i].model())], pa.binary())})

    each = F.explode(F.array(*[F.lit(i) for i in range(len(fits))])).alias("fit")
    tasks = min(len(fits), 4 * rows.sparkSession.sparkContext.defaultParallelism)
    found = dict(alike.select(each, "bins", "label", "fold", "count").repartition(tasks, "fit").groupBy("fit")
                 .applyInArrow(boost, "fit int, model binary").collect())
    return [from_bytes(found[i]) if i in found else s.model() for i, s in enumerate(states)]


def _boost(blocks: _Spread | _Here, rules: dict, states: list[_Boosting]) -> None:
    """Grow the trees of boosted fits; each grows its next tree as soon as its last is complete."""
    growing: dict[int, _Trees] = {}
    recent: list[tuple[int, dict]] = []
    levels = 0
    while alive := [i for i, s in enumerate(states) if not s.done]:
        for i in alive:
            growing.setdefault(i, _Trees(np.array([i]), np.array([-1]), np.array([-1]), 3))
        if recent and levels % blocks.store_every == 0:
            blocks.store(_past(recent))
            recent = []
        levels += 1
        trees, shifts = _together([growing[i] for i in alive])
        found = _boosted_level(blocks, rules, trees, _past(recent), np.array([s.scale for s in states]))
        owner = trees.nodes["tree"][found["node"]]
        for place, i in enumerate(alive):
            mine, tree = owner == place, growing[i]
            _split(tree, {k: v[mine] for k, v in found.items()} | {"node": shifts[place][found["node"][mine]]}, rules["depth"], pure=False)
            if not (tree.nodes["feature"] == OPEN).any():
                if states[i].finish(_taken(tree, i), tree.nodes["sums"]):
                    recent.append((i, states[i].trees[-1]))
                del growing[i]


def _past(recent: list[tuple[int, dict]]) -> dict:
    return joined([t for _, t in recent]) | {"fit": np.array([i for i, _ in recent], np.int64)}


def _together(each: list[_Trees]) -> tuple[_Trees, list[np.ndarray]]:
    """Single trees as one set whose roots come first, and for each tree its own number of every node."""
    out = _Trees(np.concatenate([t.fit for t in each]), np.full(len(each), -1), np.full(len(each), -1), each[0].sums)
    sizes = np.array([len(t.nodes["tree"]) for t in each])
    begin = len(each) + np.cumsum(sizes - 1) - (sizes - 1)  # where the nodes below each root start
    for name in ("path", "feature", "cut", "child", "sums", "depth"):
        moved = [np.where(t.nodes["feature"] >= 0, t.nodes[name] + b - 1, 0) if name == "child" else t.nodes[name]
                 for t, b in zip(each, begin)]
        out.nodes[name] = np.concatenate([np.stack([m[0] for m in moved]), *(m[1:] for m in moved)])
    out.nodes["tree"] = np.concatenate([np.arange(len(each)), np.repeat(np.arange(len(each)), sizes - 1)])
    own = []
    for i, (size, b) in enumerate(zip(sizes, begin)):
        number = np.zeros(len(out.nodes["tree"]), np.int64)
        number[b:b + size - 1] = np.arange(1, size)
        own.append(number)
    return out, own


def _groups(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fit_all(rows: DataFrame, borders: dict, fits: list[Fit]) -> list[dict]:
    """Fit every classifier on the ``binned`` rows; models as ``tree_models.probabilities`` takes them."""
    width = len(borders["low"])
    sampled, boosted = [f for f in fits if not f.boosted], [f for f in fits if f.boosted]
    trees = _grow_sampled(rows, sampled, width, _groups(rows))[0] if sampled else None
    found = {id(f): _taken(trees, i) for i, f in enumerate(sampled)}
    found |= {id(f): m for f, m in zip(boosted, _grow_boosted(rows, boosted, width) if boosted else ())}
    return [{**found[id(f)], **borders} for f in fits]


# ------------------------------------------------------------------ scores without models

def cell_of(fits: list[Fit]) -> tuple[list[int], Column]:
    """The columns that any of the fits uses, and the cell of a ``binned`` row: its bins there."""
    columns = sorted({c for f in fits for c in f.columns})
    return columns, F.concat(*[F.substring("bins", c + 1, 1) for c in columns])


def cell_scores(rows: DataFrame, borders: dict, fits: list[Fit], stops: list[list[int | None]], cells: DataFrame) -> DataFrame:
    """Probability of class 1 in every one of the ``cells`` (column ``cell``) by every fit, fitted on ``binned`` rows.

    ``stops`` gives for each fit the numbers of trees to score it with (None: all); ``stop`` is the
    place in that list.  A row's probability depends on its cell alone, so the trees of forests, bagged
    and single trees needn't be kept: the task that grows them adds up what they say of each cell.
    """
    width, (columns, _) = len(borders["low"]), cell_of(fits)
    boosted = [i for i, f in enumerate(fits) if f.boosted]
    sampled = [i for i, f in enumerate(fits) if not f.boosted]
    parts = []
    if boosted:
        models = _grow_boosted(rows, [fits[i] for i in boosted], width)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = _unpacked(batch.column(0).to_pylist(), columns, width) if batch.num_rows else None
                for i, model in zip(boosted, models) if batch.num_rows else ():
                    same = lambda v: pa.array(np.full(batch.num_rows, v, np.int32))
                    yield pa.RecordBatch.from_arrays([same(i), same(0), batch.column(0), pa.array(binned_probabilities(model, bins))],
                                                     ["fit", "stop", "cell", "probability"])

        parts.append(cells.select("cell").mapInArrow(score, _SCORES))
    if sampled:
        known = cells.select("cell").distinct().toArrow()["cell"].to_pylist()
        parts.append(_sampled_scores(rows, fits, sampled, stops, columns, width, sorted(map(bytes, known))))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def _sampled_scores(rows: DataFrame, fits: list[Fit], sampled: list[int], stops: list[list[int | None]], columns: list[int],
                    width: int, known: list[bytes]) -> DataFrame:
    """``cell_scores`` of the fits that draw samples.  Fits that share a sample grow their trees from it side by side."""
    rules, cells = _rules(fits, width), _unpacked(known, columns, width)
    users: dict[tuple[int, int], list[tuple[int, int]]] = {}  # of every sample: the fits and the first stop that counts it
    ends = [[len(_samples(f)) if n is None else n for n in stops[i]] if i in sampled else [] for i, f in enumerate(fits)]
    for i in sampled:
        for tree, sample in enumerate(_samples(fits[i])[:max(ends[i])]):
            users.setdefault(sample, []).append((i, min((e, s) for s, e in enumerate(ends[i]) if e > tree)[1]))
    samples, at_once = sorted(users), SAMPLES_AT_ONCE
    drawn_by = dict(zip(("draw", "outer"), np.array(samples).T))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            customer, label, fold = (batch.column(i).to_numpy() for i in range(3))
            for first in range(0, len(samples), at_once) if batch.num_rows else ():
                times = _drawn(drawn_by, slice(first, first + at_once), customer)
                sample, row = np.nonzero(times)
                drawn = (2 * times[sample, row] + label[row]).astype(np.int32)
                whole = lambda values: _lists(values.astype(np.int32), np.array([0, len(values)]))
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int32()), whole(sample), whole(row), whole(drawn), whole(fold),
                                                  pa.array([b"".join(batch.column(3).to_pylist())], pa.binary())],
                                                 ["first", "sample", "row", "drawn", "fold", "bins"])

    def grow(table: pa.Table) -> pa.Table:
        first, received = table["first"][0].as_py(), []
        for part in table.to_batches():
            for i in range(part.num_rows):
                sample, row, drawn, fold = (part.column(c)[i].values.to_numpy() for c in range(1, 5))
                bins = np.frombuffer(part.column(5)[i].as_py(), np.uint8).reshape(-1, width)
                received.append((sample, fold[row], drawn, bins[row]))
        sample, fold, drawn, bins = (np.concatenate(v) for v in zip(*received))
        totals: dict[tuple[int, int], np.ndarray] = {}
        for number, (draw, _) in enumerate(samples[first:first + at_once]):
            here = sample == number
            alike, used, times = _counted(fold[here], bins[here][:, columns], drawn[here].astype(np.int64))
            every = np.zeros((len(alike), width), np.uint8)
            every[:, columns] = used
            for start in range(0, len(users[samples[first + number]]), TREES_AT_ONCE):
                mine = users[samples[first + number]][start:start + TREES_AT_ONCE]
                which = np.array([fit for fit, _ in mine])
                tree, row = np.nonzero(alike != rules["held_out"][which][:, None])
                used = rules["columns"][which[tree]]
                sums = np.stack([np.bincount(tree, v[row], len(mine)) for v in (times >> 1, (times >> 1) * (times & 1))], axis=1)
                roots = {"fit": which, "path": np.full(len(mine), draw + 2), "sums": sums}
                trees, _ = _branches(rules | roots, tree, np.where(used >= 0, every[row[:, None], used], 0), times[row])
                leaves = descend(trees.nodes, np.repeat(np.arange(len(mine))[:, None], len(cells), axis=1), cells, np.arange(len(cells)))
                value = trees.nodes["sums"][:, 1] / np.maximum(trees.nodes["sums"][:, 0], 1e-300)
                for key, leaf in zip(mine, leaves):
                    totals[key] = totals.get(key, 0.0) + value[leaf]
        keys = np.array(list(totals), np.int32)
        return pa.table({"fit": keys[:, 0], "stop": keys[:, 1], "first": np.full(len(keys), first, np.int32),
                         "total": _lists(np.concatenate(list(totals.values())), np.arange(len(keys) + 1) * len(cells))})

    def finish(table: pa.Table) -> pa.Table:
        fit, table = table["fit"][0].as_py(), table.sort_by("first")
        stop, of_stop = table["stop"].to_numpy(), [np.zeros(len(known)) for _ in ends[fit]]
        for i, s in enumerate(stop):
            of_stop[s] += table["total"][i].values.to_numpy()
        total, out = np.zeros(len(known)), []
        for s in sorted(range(len(of_stop)), key=lambda s: (ends[fit][s], s)):
            total = total + of_stop[s]
            out.append(pa.table({"fit": np.full(len(known), fit, np.int32), "stop": np.full(len(known), s, np.int32),
                                 "cell": pa.array(known, pa.binary()), "probability": total / ends[fit][s]}))
        return pa.concat_tables(out)

    return (rows.select("customer", "label", "fold", "bins")
            .mapInArrow(send, "first int, sample array<int>, row array<int>, drawn array<int>, fold array<int>, bins binary")
            .groupBy("first").applyInArrow(grow, "fit int, stop int, first int, total array<double>")
            .groupBy("fit").applyInArrow(finish, _SCORES))


def importances(rows: DataFrame, borders: dict, held_out: list[int], seed: int) -> list[np.ndarray]:
    """Impurity importance of every feature in a random forest, for each fold held out; they sum to 1 if any tree splits."""
    width = len(borders["low"])
    fits = [Fit("selector", {}, tuple(range(width)), out, seed) for out in held_out]
    return list(_grow_sampled(rows, fits, width, _groups(rows), keep=False)[1])
