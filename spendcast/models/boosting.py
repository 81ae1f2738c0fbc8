"""Gradient-boosted regression trees, boosted from the mean on binned rows.

The forecast and baseline models boost on squared error starting from the
training mean, with every tree shrunk by the learning rate, and stop
``patience`` rounds after the last improvement on a validation frame.

All values are binned once, before the first round (see
:mod:`spendcast.models.trees`).  Up to ``rows_per_task`` rows, one task then runs
all rounds by itself, so a fit is one Spark job and many fits run side by side.
Beyond that, the rows stay dealt over the cluster: every level of a tree is one
short job that returns the histograms of each task, and the errors of several
rounds are one more.  Both ways run the same loop over sums of whole numbers and
give the same trees.

Mapping of settings: 32 leaves become a depth of 5; the customary minimum of 20
rows per leaf holds.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from queue import SimpleQueue

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.models.trees import (
    SPLIT_FIELDS,
    TREE_FIELDS,
    Splits,
    Tree,
    best_splits,
    grow,
    histograms,
    node_groups,
    slots_of,
)
from spendcast.session import checkpoint_root, remove_checkpoint, ship_package


@dataclass(frozen=True)
class BoostingSettings:
    learning_rate: float = 0.05
    max_depth: int = 5
    feature_fraction: float = 0.7
    seed: int = 36
    max_rounds: int = 3000
    patience: int = 100
    max_bins: int = 32
    min_rows_per_leaf: int = 20
    # Rows of all frames together that one task may hold, one byte per feature. Beyond about
    # so many, growing trees over the cluster gains more than starting its jobs costs.
    rows_per_task: int = 250_000
    # Rounds of dealt rows whose errors are computed together, before their latest predictions are stored.
    store_every: int = 10
    # Bound of the sample that the bins are chosen from.
    sample_rows: int = 10_000


# Forecast model: shrinkage 0.05, 32 leaves, 70% of features per tree, seed 36,
# up to 3000 rounds with a patience of 100.
FORECAST_SETTINGS = BoostingSettings()

# Baseline model: shrinkage 0.005, depth 13, 300 trees, all features.
BASELINE_SETTINGS = BoostingSettings(
    learning_rate=0.005, max_depth=13, feature_fraction=1.0, seed=36, max_rounds=300, patience=0
)

# One row per tree, with its nodes as arrays and the summed squared errors of all frames after its round.
TREE_SCHEMA = (
    "round int, feature array<int>, bin array<int>, left array<int>, value array<double>, "
    "gain array<double>, rows array<long>, errors array<long>"
)


# ------------------------------------------------------------------ bins


def _spread(column: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` values of a column: all of them if they fit, else those that share its rows evenly.

    A value with more rows than its share takes one place and leaves the others
    to the rest, so a column of mostly zeros keeps its other values apart.
    """
    values, counts = np.unique(column, return_counts=True)
    if len(values) <= bins:
        return values
    alone = np.zeros(len(values), dtype=bool)
    while (more := ~alone & (counts * (bins - alone.sum()) > counts[~alone].sum())).any():
        alone |= more
    rest = np.repeat(values[~alone], counts[~alone])
    at = np.linspace(0, 1, bins - alone.sum())
    return np.union1d(values[alone], np.quantile(rest, at, method="nearest"))


def split_candidates(train: DataFrame, key: str, features: str, settings: BoostingSettings) -> list[list[float]]:
    """At most ``max_bins`` values per feature between which trees may split.

    They are taken from a bounded sample, the ``sample_rows`` rows whose keys
    have the smallest hashes, so they depend neither on partitioning nor on
    the order of rows.
    """
    place = F.xxhash64(F.lit(settings.seed), F.col(key))
    sample = train.orderBy(place, key).limit(settings.sample_rows).select(features).toArrow()[features]
    values = _matrix(sample.combine_chunks())
    return [_spread(column, settings.max_bins).tolist() for column in values.T]


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def bin_edges(candidates: list[list[float]]) -> list[list[float]]:
    """Bins meet half way between two candidates; a value on the edge belongs to the lower bin."""
    return [((np.array(own[1:]) + np.array(own[:-1])) / 2).tolist() for own in candidates]


def binned(rows: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    out = np.zeros(rows.shape, dtype=np.uint8)
    for i, own in enumerate(edges):
        out[:, i] = np.searchsorted(own, rows[:, i])
    return out


def bins_column(features: str, edges: list[list[float]]) -> Column:
    """The bins of an ``array<double>`` column, one byte per feature."""

    @F.arrow_udf("binary")
    def assign(rows: pa.Array) -> pa.Array:
        bins = binned(_matrix(rows), edges) if len(rows) else np.zeros((0, len(edges)), dtype=np.uint8)
        return pa.array([row.tobytes() for row in bins], pa.binary())

    return assign(features)


# ------------------------------------------------------------------ the model


@dataclass
class BoostedTrees:
    """``init + learning_rate * sum(tree(x))`` over the fitted trees."""

    init: float
    learning_rate: float
    edges: list[list[float]]
    trees: list[Tree] = field(default_factory=list)

    @property
    def rounds(self) -> int:
        return len(self.trees)

    def prefix(self, rounds: int) -> "BoostedTrees":
        """The model after its first ``rounds`` trees."""
        return BoostedTrees(self.init, self.learning_rate, self.edges, self.trees[:rounds])

    def predict(self, df: DataFrame, out: str = "prediction", features: str = "features") -> DataFrame:
        """Add ``out``, computed in one pass over the rows."""
        ship_package(df.sparkSession)
        init, rate, edges, trees = self.init, self.learning_rate, self.edges, self.trees

        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            if not len(rows):
                return pa.array([], pa.float64())
            bins = binned(_matrix(rows), edges)
            total = np.full(len(bins), init)
            for tree in trees:
                total += rate * tree.value[tree.leaves(bins)]
            return pa.array(total)

        return df.withColumn(out, score(features))

    def save(self, spark: SparkSession, path: str, extra: dict | None = None) -> None:
        """Write the trees as a table and a metadata line; the path must not exist yet."""
        meta = {"init": self.init, "learning_rate": self.learning_rate, "edges": self.edges, **(extra or {})}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
            f"{path}/metadata"
        )
        rows = [(i, *[getattr(tree, name).tolist() for name in TREE_FIELDS], []) for i, tree in enumerate(self.trees)]
        spark.createDataFrame(rows, TREE_SCHEMA).drop("errors").write.parquet(f"{path}/trees")

    @staticmethod
    def load(spark: SparkSession, path: str) -> tuple["BoostedTrees", dict]:
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        trees = _trees(spark.read.parquet(f"{path}/trees").orderBy("round").toArrow())
        return BoostedTrees(meta["init"], meta["learning_rate"], meta["edges"], trees), meta


def _trees(table: pa.Table) -> list[Tree]:
    columns = [[np.array(row) for row in table[name].to_pylist()] for name in TREE_FIELDS]
    return [Tree(*nodes) for nodes in zip(*columns)]


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """Internal nodes of every saved tree: feature index, gain and row count."""
    nodes = spark.read.parquet(f"{model_path}/trees").select(F.inline(F.arrays_zip("feature", "gain", "rows")))
    return nodes.where("feature >= 0").withColumnRenamed("feature", "feature_index")


# ------------------------------------------------------------------ stopping


@dataclass(frozen=True)
class StopResult:
    best_round: int
    best_valid_rmse: float
    stopped_round: int


def early_stop(valid_rmse: list[float], patience: int) -> StopResult:
    """Scan rounds in order; stop ``patience`` rounds after the last strict improvement.

    Rounds are 1-based.  If the patience window never closes, the scan stops
    at the last round.
    """
    best_round, best = 1, valid_rmse[0]
    stopped = len(valid_rmse)
    for r in range(2, len(valid_rmse) + 1):
        v = valid_rmse[r - 1]
        if v < best:
            best_round, best = r, v
        if r - best_round >= patience:
            stopped = r
            break
    return StopResult(best_round, best, stopped)


@dataclass
class BoostingRun:
    """All fitted trees, the per-round errors and the early-stopping decision."""

    model: BoostedTrees
    train_rmse: list[float]
    valid_rmse: list[float]
    stop: StopResult | None
    eval_rmse: dict[str, list[float]] = field(default_factory=dict)

    @property
    def best(self) -> BoostedTrees:
        return self.model.prefix(self.stop.best_round) if self.stop else self.model


# ------------------------------------------------------------------ rounds


# Up to so many nodes, comparing whole columns is the fastest way to find the leaves of all rows.
FEW_NODES = 255


@dataclass(frozen=True)
class Plan:
    """What every round needs to know: settings, sizes and the units of residuals and squared errors."""

    settings: BoostingSettings
    features: int
    varied: np.ndarray
    frames: int
    stop_on: int | None
    unit: float
    square_unit: float

    def residual(self, y: np.ndarray, f: np.ndarray) -> np.ndarray:
        return np.rint((y - f) * self.unit)

    def squares(self, frame: np.ndarray, y: np.ndarray, f: np.ndarray) -> np.ndarray:
        """Summed squared error of each frame, in whole units."""
        error = np.rint((y - f) ** 2 * self.square_unit).astype(np.int64)
        return np.array([error[frame == k].sum() for k in range(self.frames)])


class Levels:
    """Finds the splits of a tree's levels from histograms of its nodes.

    Of two sibling nodes, only the smaller one is counted; the other is its
    parent less its sibling, exactly, since all sums are of whole numbers.
    """

    def __init__(self, plan: Plan):
        self.plan = plan
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _start(self) -> None:
        """Called before the first level of a tree."""

    def _histograms(self, tree: Tree, nodes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def _count(self, tree: Tree, nodes: np.ndarray, features: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return dict(zip(nodes.tolist(), zip(*self._histograms(tree, nodes, features))))

    def _level(self, tree: Tree, nodes: np.ndarray, features: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Histograms of the nodes, from those of their parents where these are known."""
        parents = [p for p in self.known if tree.feature[p] >= 0]
        left = tree.left[parents]
        small = left + (tree.rows[left + 1] < tree.rows[left])
        if not len(parents) or not np.isin(nodes, np.r_[left, left + 1]).all():
            return self._count(tree, nodes, features)
        found = self._count(tree, small, features)
        for parent, own, other in zip(parents, small.tolist(), (2 * left + 1 - small).tolist()):
            found[other] = tuple(whole - part for whole, part in zip(self.known[parent], found[own]))
        return found

    def find_splits(self, tree: Tree, nodes: np.ndarray, features: np.ndarray) -> Splits:
        if nodes[0] == 0:
            self.known = {}
            self._start()
        found, groups = [], node_groups(nodes)
        for group in groups:
            counted = (self._level if len(groups) == 1 else self._count)(tree, group, features)
            sums, counts = (np.stack(part) for part in zip(*[counted[node] for node in group.tolist()]))
            found.append(best_splits(sums, counts, features, self.plan.settings.min_rows_per_leaf))
        # Levels too wide to be held at once are counted in full.
        self.known = counted if len(groups) == 1 else {}
        return Splits(*[np.concatenate([getattr(part, name) for part in found]) for name in SPLIT_FIELDS])


class RowsInTask(Levels):
    """All rows of a fit in the memory of one task."""

    def __init__(self, plan: Plan, frame: np.ndarray, bins: np.ndarray, y: np.ndarray, f: np.ndarray):
        super().__init__(plan)
        # Training rows come first.
        order = np.argsort(frame, kind="stable")
        self.frame, self.bins, self.y, self.f = frame[order], bins[order], y[order], f[order]
        self.columns = np.ascontiguousarray(self.bins.T)
        self.train = slice(int((frame == 0).sum()))

    def _start(self) -> None:
        self.residual = self.plan.residual(self.y[self.train], self.f[self.train])
        self.leaves = np.zeros(len(self.residual), dtype=np.int64)

    def _leaves(self, tree: Tree, rows: slice, reached: np.ndarray | None = None) -> np.ndarray:
        """The leaf of each row: by whole columns while a tree has few nodes, else row by row."""
        if len(tree.feature) <= FEW_NODES:
            return tree.leaves_of_columns(self.columns[:, rows])
        return tree.leaves(self.bins[rows], reached)

    def _histograms(self, tree: Tree, nodes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.leaves = self._leaves(tree, self.train, self.leaves.astype(np.int64, copy=False))
        slot = slots_of(tree, nodes, self.leaves)
        return histograms(self.columns[:, self.train], features, self.residual, slot, len(nodes), self.plan.settings.max_bins)

    def add(self, tree: Tree) -> list[np.ndarray]:
        """Add the tree to all predictions and return every frame's summed squared error."""
        self.f = self.f + self.plan.settings.learning_rate * tree.value[self._leaves(tree, slice(None))]
        return [self.plan.squares(self.frame, self.y, self.f)]

    def finish(self) -> list[np.ndarray]:
        return []


class RowsOnCluster(Levels):
    """Rows dealt over the cluster, for fits that no single task can hold.

    They stay in the executors' memory in blocks, each the packed bins, labels and
    predictions of some thousand rows of one frame.  A level is one short job
    without a shuffle: every task counts its blocks and returns one histogram per node.
    """

    def __init__(self, plan: Plan, rows: DataFrame):
        super().__init__(plan)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                frame, bins, y, f = _arrays(batch, plan.features)
                for k in np.unique(frame).tolist():
                    own = frame == k
                    block = _block(k, bins[own].T, y[own], f[own])
                    yield pa.RecordBatch.from_pydict({name: [part] for name, part in zip(BLOCK_SCHEMA.names, block)}, schema=BLOCK_SCHEMA)

        self.context, self.pending = rows.sparkSession.sparkContext, []
        checkpoint_root(rows.sparkSession)
        # Only the training rows are read to grow a tree.
        self.parts = [
            part.repartition(self.context.defaultParallelism).mapInArrow(pack, "frame int, bins binary, y binary, f binary").rdd.map(tuple)
            for part in (rows.where("frame = 0"), rows.where("frame > 0"))[: plan.frames]
        ]
        self._store()

    def _job(self, blocks: RDD, work: Callable[[Iterator[tuple]], Iterator]) -> RDD:
        """``work`` on the blocks of every task, their predictions brought up to date."""
        features, rate, pending = self.plan.features, self.plan.settings.learning_rate, list(self.pending)

        def latest(blocks: Iterator[tuple]) -> Iterator[tuple]:
            for frame, bins, y, f in blocks:
                y, f = np.frombuffer(y), np.frombuffer(f)
                bins = np.frombuffer(pa.decompress(bins, len(y) * features, "lz4"), np.uint8).reshape(features, -1)
                for tree in pending:
                    f = f + rate * tree.value.take(tree.leaves_of_columns(bins))
                yield frame, bins, y, f

        return blocks.mapPartitions(lambda blocks: work(latest(blocks)))

    def _histograms(self, tree: Tree, nodes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        plan, shape = self.plan, (len(nodes), len(features), self.plan.settings.max_bins)

        def count(blocks: Iterator[tuple]) -> Iterator[tuple[bytes, bytes]]:
            sums, counts = np.zeros(shape), np.zeros(shape, dtype=np.int64)
            for _, bins, y, f in blocks:
                slot = slots_of(tree, nodes, tree.leaves_of_columns(bins))
                own = histograms(bins, features, plan.residual(y, f), slot, len(nodes), plan.settings.max_bins)
                sums += own[0]
                counts += own[1]
            if counts.any():
                yield sums.tobytes(), counts.tobytes()

        sums, counts = np.zeros(shape), np.zeros(shape, dtype=np.int64)
        for found in self._job(self.parts[0], count).collect():
            for total, part in zip((sums, counts), found):
                total += np.frombuffer(part, total.dtype).reshape(shape)
        return sums, counts

    def add(self, tree: Tree) -> list[np.ndarray]:
        """Add the tree to all predictions; every few rounds, return the frames' errors after each of them."""
        self.pending.append(tree)
        if len(self.pending) < self.plan.settings.store_every:
            return []
        squares = self.finish()
        self._store()
        return squares

    def finish(self) -> list[np.ndarray]:
        """The frames' summed squared errors after each round since the last ones returned."""
        plan, trees, self.pending = self.plan, self.pending, []
        if not trees:
            return []

        def square(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
            for frame, bins, y, f in blocks:
                own, after = np.full(len(y), frame), []
                for tree in trees:
                    f = f + plan.settings.learning_rate * tree.value.take(tree.leaves_of_columns(bins))
                    after.append(plan.squares(own, y, f))
                yield np.stack(after)

        squares = np.sum(self._job(self.context.union(self.parts), square).collect(), axis=0)
        self.pending = trees
        return list(squares)

    def _store(self) -> None:
        """Keep the blocks with their latest predictions, so that no later round repeats the trees so far."""
        done = self.parts
        if self.pending:
            self.parts = [self._job(part, lambda blocks: (_block(*block) for block in blocks)) for part in done]
        for part in self.parts:
            part.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            part.count()
        if self.pending:
            self._drop(done)
        self.pending = []

    def _drop(self, parts: list[RDD]) -> None:
        for part in parts:
            part.unpersist()
            remove_checkpoint(part)

    def close(self) -> None:
        self._drop(self.parts)


BLOCK_SCHEMA = pa.schema([("frame", pa.int32()), ("bins", pa.binary()), ("y", pa.binary()), ("f", pa.binary())])


def _block(frame: int, bins: np.ndarray, y: np.ndarray, f: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    return frame, pa.compress(bins.tobytes(), "lz4", asbytes=True), y.tobytes(), f.tobytes()


def _arrays(batch: pa.RecordBatch, features: int) -> tuple[np.ndarray, ...]:
    bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(len(batch), features)
    return batch["frame"].to_numpy(), bins, batch["y"].to_numpy(), batch["f"].to_numpy()


def _rmse(squares: np.ndarray, counts: np.ndarray, plan: Plan) -> np.ndarray:
    return np.sqrt(squares / plan.square_unit / np.maximum(counts, 1))


def _grown(rows: RowsInTask | RowsOnCluster, plan: Plan, rounds: Iterable[int]) -> Iterator[tuple[Tree, np.ndarray]]:
    """Each round's tree and the frames' summed squared errors, as soon as these are known."""
    settings, trees = plan.settings, []
    for m in rounds:
        chosen = np.random.default_rng((settings.seed, m)).permutation(plan.features)
        features = np.sort(chosen[: math.ceil(settings.feature_fraction * plan.features)])
        # Features with a single bin cannot split anything.
        features = features[plan.varied[features]] if plan.varied[features].any() else features[:1]
        tree = grow(
            lambda tree, nodes: rows.find_splits(tree, nodes, features),
            settings.max_depth,
            settings.min_rows_per_leaf,
            plan.unit,
        )
        trees.append(tree)
        if squares := rows.add(tree):
            yield from zip(trees, squares)
            trees = []
    yield from zip(trees, rows.finish())


def boost_rounds(
    rows: RowsInTask | RowsOnCluster, plan: Plan, rounds: Iterable[int], improved: Callable[[int], None] | None = None
) -> Iterator[tuple[Tree, np.ndarray]]:
    """Yield each round's tree and the frames' summed squared errors, up to the stopping round.

    ``improved`` is told every round that is the best one so far.
    """
    best, best_round = math.inf, 0
    for m, (tree, squares) in enumerate(_grown(rows, plan, rounds)):
        yield tree, squares
        if plan.stop_on is not None:
            if squares[plan.stop_on] < best:
                best, best_round = squares[plan.stop_on], m
                if improved:
                    improved(m)
            if m - best_round >= plan.settings.patience:
                return


def _boost_in_task(rows: DataFrame, plan: Plan, rounds: int, keep_trees: bool) -> Iterator[tuple[Tree, np.ndarray]]:
    """All rounds in one task; only the trees, or nothing but their errors, come back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        frame, bins, y, f = (np.concatenate(part) for part in zip(*[_arrays(b, plan.features) for b in batches]))
        for m, (tree, squares) in enumerate(boost_rounds(RowsInTask(plan, frame, bins, y, f), plan, range(rounds))):
            nodes = {name: [getattr(tree, name).tolist() if keep_trees else []] for name in TREE_FIELDS}
            yield pa.RecordBatch.from_pydict({"round": [m], **nodes, "errors": [squares.tolist()]}, schema=_TREE_ARROW)

    table = rows.coalesce(1).mapInArrow(run, TREE_SCHEMA).toArrow().sort_by("round")
    return zip(_trees(table), [np.array(e) for e in table["errors"].to_pylist()])


_TREE_ARROW = pa.schema(
    [
        ("round", pa.int32()),
        *[(name, pa.list_(pa.int32())) for name in ("feature", "bin", "left")],
        *[(name, pa.list_(pa.float64())) for name in ("value", "gain")],
        *[(name, pa.list_(pa.int64())) for name in ("rows", "errors")],
    ]
)


def boost(
    train: DataFrame,
    settings: BoostingSettings,
    label: str,
    valid: DataFrame | None = None,
    rounds: int | Iterable[int] | None = None,
    features: str = "features",
    eval_frames: dict[str, DataFrame] | None = None,
    key: str = "role_id",
    keep_trees: bool = True,
    improved: Callable[[int], None] | None = None,
) -> BoostingRun:
    """Boost ``train`` from the mean of its labels.

    With ``valid`` the loop stops ``patience`` rounds after the best
    validation round (or at ``max_rounds``); without it, it fits ``rounds``
    (default ``max_rounds``) trees.  ``eval_frames`` are scored every round
    too, so per-round errors on held-out folds need no extra fits.  ``features``
    is an ``array<double>`` without nulls, no label is null, and ``key`` tells the
    rows of ``train`` apart.  Without ``keep_trees`` the run has its errors only, and
    a model of no rounds.  ``rounds`` may also hand out the numbers of the rounds, from 0,
    one by one; ``improved`` is called with each best round so far while dealt rows are
    fitted.  The result does not depend on how the input is partitioned.
    """
    spark = train.sparkSession
    ship_package(spark)
    frames = {"train": train, **({"valid": valid} if valid is not None else {}), **(eval_frames or {})}
    labels = [
        df.select(F.lit(k).alias("frame"), F.col(label).cast("double").alias("y")) for k, df in enumerate(frames.values())
    ]
    stats = {
        r["frame"]: r
        for r in _stacked(labels)
        .groupBy("frame")
        .agg(F.count("y").alias("n"), F.avg(F.col("y").cast("decimal(30,12)")).alias("mean"), F.max(F.abs("y")).alias("most"))
        .collect()
    }
    counts = np.array([stats[k]["n"] if k in stats else 0 for k in range(len(frames))])
    if not counts[0]:
        raise ValueError("there are no rows to train on")
    init = float(stats[0]["mean"])
    # No prediction leaves this range by more than its own width, so no sum overflows.
    reach = 4 * max(1.0, *[r["most"] for r in stats.values()])
    edges = bin_edges(split_candidates(train, key, features, settings))
    plan = Plan(
        settings,
        len(edges),
        np.array([len(own) > 0 for own in edges]),
        len(frames),
        1 if valid is not None else None,
        unit=2.0 ** math.floor(52 - math.log2(reach * counts.sum())),
        square_unit=2.0 ** math.floor(62 - math.log2(reach**2 * counts.sum())),
    )
    rows = _stacked(
        [
            df.select(
                F.lit(k).alias("frame"),
                bins_column(features, edges).alias("bins"),
                F.col(label).cast("double").alias("y"),
                F.lit(init).alias("f"),
            )
            for k, df in enumerate(frames.values())
        ]
    )
    rounds = range(rounds or settings.max_rounds) if rounds is None or isinstance(rounds, int) else rounds
    if counts.sum() <= settings.rows_per_task:
        fitted = list(_boost_in_task(rows, plan, sum(1 for _ in rounds), keep_trees))
    else:
        dealt = RowsOnCluster(plan, rows)
        fitted = [(tree if keep_trees else None, squares) for tree, squares in boost_rounds(dealt, plan, rounds, improved)]
        dealt.close()
    model = BoostedTrees(init, settings.learning_rate, edges, [tree for tree, _ in fitted if keep_trees])
    errors = np.array([_rmse(squares, counts, plan) for _, squares in fitted])
    curves = {name: errors[:, k].tolist() for k, name in enumerate(frames)}
    stop = early_stop(curves["valid"], settings.patience) if valid is not None else None
    return BoostingRun(model, curves.pop("train"), curves.pop("valid", []), stop, curves)


def _stacked(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def boost_with_refit(
    train: DataFrame,
    valid: DataFrame,
    settings: BoostingSettings,
    label: str,
    features: str = "features",
    key: str = "role_id",
    refit: DataFrame | None = None,
) -> tuple[BoostingRun, BoostedTrees]:
    """Early-stopped boosting on ``train`` and a refit with the chosen round count, on ``valid`` unless ``refit`` is given.

    The refit runs beside the first fit and follows its best round so far: the chosen
    round is never an earlier one, so no tree is grown in vain.
    """
    wanted: SimpleQueue[int | None] = SimpleQueue()
    given = 0

    def want(best: int) -> None:
        nonlocal given
        for m in range(given, best + 1):
            wanted.put(m)
        given = max(given, best + 1)

    last = valid if refit is None else refit
    with ThreadPoolExecutor(max_workers=1) as pool:
        second = pool.submit(boost, last, settings, label, rounds=iter(wanted.get, None), features=features, key=key)
        try:
            run = boost(train, settings, label, valid=valid, features=features, key=key, improved=want)
            want(run.stop.best_round - 1)
        finally:
            wanted.put(None)
        return run, second.result().model
