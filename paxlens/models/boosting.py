"""Distributed gradient boosting that trains many models at once on a cell table.

Cells (aggregated, binned rows) stay on the executors. In each pass, every task sums gradients by
node and slot over its blocks, and Spark merges these partial histograms. All folds and parameter
sets of a hyperparameter search share the same passes.

When many cells are duplicated across folds, cells are replicated per training set and aggregated
over its folds. Each model then has fewer cells to sum and runs only on the tasks that hold its set.
Long fits with few bins are dominated by per-pass overhead, so they grow two tree levels per pass.

MLlib's ``GBTClassifier`` would need separate passes for each model. It also has no limit on the
number of leaves and no branch for missing values.
"""

from __future__ import annotations

import gc
import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    spark_partition_id,
    xxhash64,
)

from paxlens.models.cells import Block, Cells, CellTable, TrainingSet, is_among
from paxlens.models.ensemble import Tree
from paxlens.models.growth import BoostingParams, GrowingModel, SupersetFit
from paxlens.models.pairs import BinPairs
from paxlens.session import BroadcastValue, default_settings, forced_settings
from paxlens.sources.scratch import ScratchDirectory

# Number of passes between margin updates. In between, tasks re-apply the newest trees.
CHECKPOINT_INTERVAL = 20
# Every Nth update is checkpointed to shared storage. The others are cached and recomputed if lost.
UPDATES_PER_CHECKPOINT = 5
# Maximum number of partial histograms per model merged by one task or by the driver.
FAN_IN = 32
# Partial histograms up to this total size are collected directly, which avoids a shuffle.
MAX_FETCHED_BYTES = 64 * 2**20
# Histograms are serialized sparsely: an index and three sums per non-empty entry.
ENTRY_BYTES = 32
# A model with more remaining levels than this may grow two levels per pass.
MIN_PAIRED_LEVELS = 32
# Above this many cells times bundles per core, bin-pair histograms cost more than the pass saved.
MAX_PAIR_WORK = 20_000_000
MAX_TASK_BYTES = 128 * 2**20
# Up to this size, cells are replicated per training set even if a shared table would be smaller.
MAX_COPIED_BYTES = 32 * 2**20
STORED_BLOCK_BYTES = 2**20
BLOCKS_PER_READ = 32
# A live object count above this in a Python worker indicates imported modules, not task data.
MAX_SCANNED_OBJECTS = 30_000

# Small Arrow batches let Python process some blocks while the next ones are transferred.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
# Read each file as one partition. Splitting by size would add empty tasks to every pass.
UNSPLIT_FILES_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

BLOCK_SCHEMA = (
    "is_wide binary, narrow binary, wide binary, counts binary, margins binary"
)
HISTOGRAM_SCHEMA = "model bigint, histogram binary"


class HistogramRequest(NamedTuple):
    """The state a task needs to compute one model's histogram in one pass.

    ``unsaved`` holds the nodes of finished trees not yet added to row ``line`` of the stored margins.
    The ``wanted`` nodes are aggregated by slot, or by bin pair if ``is_paired`` is set.
    """

    set_number: int
    line: int
    grain: float
    unsaved: list[np.ndarray]
    nodes: np.ndarray
    wanted: np.ndarray
    is_paired: bool


def fit_boosted_trees(
    cells: CellTable,
    sets: Sequence[TrainingSet],
    param_grid: Sequence[BoostingParams],
    superset_fits: Sequence[SupersetFit] = (),
) -> list[list[list[Tree]]]:
    """Fit a model for each training set and parameter set; the result is indexed in that order.

    Training is deterministic: the same rows give the same trees regardless of ordering or
    partitioning. ``superset_fits`` optionally gives each model, in the same order, trees to reuse.
    """
    group_totals = (
        cells.frame.groupBy("group").agg(F.sum("n"), F.sum("positives")).collect()
    )

    def init_model(training_set: TrainingSet, params: BoostingParams) -> GrowingModel:
        counts = (
            sum(row[i] for row in group_totals if row.group in training_set.groups)
            for i in (1, 2)
        )
        return GrowingModel(training_set.layout, params, *counts)

    models = list(itertools.starmap(init_model, itertools.product(sets, param_grid)))
    for model, superset_fit in zip(models, superset_fits):
        model.take_over(superset_fit)
    trees = [model.trees for model in models]
    if any(model.tree for model in models):
        trees = _grow_in_passes(cells, sets, models)
    return [
        trees[start : start + len(param_grid)]
        for start in range(0, len(trees), len(param_grid))
    ]


def _cell_bytes(cells: CellTable, n_margin_rows: int) -> int:
    return cells.width * cells.kind.itemsize + 8 * (3 + n_margin_rows)


def _n_tasks(cells: CellTable, n_margin_rows: int) -> int:
    """Return a task count that fits the cells in the fewest waves, with at least a block per task."""
    total_bytes = cells.frame.count() * _cell_bytes(cells, n_margin_rows)
    cores = cells.frame.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(total_bytes / (cores * MAX_TASK_BYTES))
    return max(1, min(waves * cores, total_bytes // STORED_BLOCK_BYTES))


class PartitionedCells(NamedTuple):
    """Repartitioned cells, their training sets, and each model's margin row index (``lines``)."""

    cells: CellTable
    sets: Sequence[TrainingSet]
    lines: list[int]
    tasks_per_set: int


def _should_replicate_cells(
    cells: CellTable, sets: Sequence[TrainingSet], models_per_set: int
) -> bool:
    """Estimate in one scan whether to replicate cells per set. Affects storage, never results."""
    distinct_count = approx_count_distinct(xxhash64("group", "bins"))
    (n_merged,) = cells.copied_to(sets).frame.agg(distinct_count).first()
    shared_bytes = cells.frame.count() * _cell_bytes(cells, len(sets) * models_per_set)
    return n_merged * _cell_bytes(cells, models_per_set) <= max(
        shared_bytes, MAX_COPIED_BYTES
    )


def _partition_cells(
    cells: CellTable, sets: Sequence[TrainingSet], models_per_set: int
) -> PartitionedCells:
    """Repartition the cells across tasks. Training sets with replicated cells share margin rows."""
    n_sets = len(sets)
    n_models = len(sets) * models_per_set
    if n_sets == 1 or not _should_replicate_cells(cells, sets, models_per_set):
        df = cells.frame.repartition(n_tasks := _n_tasks(cells, n_models))
        return PartitionedCells(
            cells._replace(frame=df), sets, list(range(n_models)), n_tasks
        )
    cells = cells.copied_to(sets).merged()
    n_tasks = _n_tasks(cells, models_per_set)
    # Hash each set into ``n_tasks`` buckets and assign ``n_sets`` consecutive buckets per partition.
    partition_id = expr(
        f"int((group * {n_tasks} + pmod(xxhash64(bins), {n_tasks})) div {n_sets})"
    )
    return PartitionedCells(
        cells._replace(frame=cells.frame.repartitionById(n_tasks, partition_id)),
        [training_set.of_group(set_id) for set_id, training_set in enumerate(sets)],
        [model_id % models_per_set for model_id in range(n_models)],
        math.ceil((n_tasks + n_sets - 1) / n_sets),
    )


def _build_bin_pairs(partitioned: PartitionedCells) -> list[BinPairs]:
    """Return each set's bin pairs, or an empty list if aggregating them costs more than it saves."""
    pairs = list(map(BinPairs.of, partitioned.sets))
    df = partitioned.cells.frame
    if not all(pairs):
        return []
    cost = (
        df.count()
        * len(set(partitioned.lines))
        * max(len(set_pairs.bundles) for set_pairs in pairs)
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    return pairs if cost <= cores * MAX_PAIR_WORK else []


def _select_paired_models(
    models: Sequence[GrowingModel], n_pairs: int, n_tasks: int
) -> set[int]:
    """Select models to grow by two levels, most remaining levels first, without forcing a shuffle."""
    active_models = {
        model_id: model for model_id, model in enumerate(models) if model.tree
    }
    entry_budget = MAX_FETCHED_BYTES // (ENTRY_BYTES * n_tasks)
    entry_budget -= sum(
        len(model.tree.wanted) * model.layout.size for model in active_models.values()
    )
    min_levels = max(MIN_PAIRED_LEVELS, *(model.levels_left // 2 for model in models))
    paired_ids = set()
    for model_id, model in sorted(
        active_models.items(), key=lambda item: -item[1].levels_left
    ):
        n_entries = len(model.tree.level) * n_pairs
        depth_left = model.params.max_depth - model.tree.depth
        if (
            model.levels_left > min_levels
            and depth_left > 1
            and n_entries <= entry_budget
        ):
            paired_ids.add(model_id)
            entry_budget -= n_entries
    return paired_ids


def _grow_in_passes(
    cells: CellTable, sets: Sequence[TrainingSet], models: Sequence[GrowingModel]
) -> list[list[Tree]]:
    """Grow all models by one or two levels per pass. Tasks are stateless and safe to retry."""
    models_per_set = len(models) // len(sets)
    cells, sets, margin_rows, tasks_per_set = partitioned = _partition_cells(
        cells, sets, models_per_set
    )
    # Broadcast the task functions and training sets once instead of pickling them in every pass.
    measure = BroadcastValue(
        partial(_measure, sets, pairs := _build_bin_pairs(partitioned), cells.kind)
    )
    update = BroadcastValue(partial(_update_margins, sets, cells.kind))
    unsaved = [model.finished_nodes() for model in models]

    def build_request(i: int, is_paired: bool) -> HistogramRequest:
        grain, tree = models[i].grain, models[i].tree
        node_ids = tree.level if is_paired else tree.wanted
        return HistogramRequest(
            i // models_per_set,
            margin_rows[i],
            grain,
            unsaved[i],
            tree.nodes,
            node_ids,
            is_paired,
        )

    def build_requests() -> dict[int, HistogramRequest]:
        paired_ids = (
            _select_paired_models(models, max(p.size for p in pairs), tasks_per_set)
            if pairs
            else ()
        )
        return {
            i: build_request(i, i in paired_ids)
            for i, model in enumerate(models)
            if model.tree
        }

    def count_entries(request: HistogramRequest) -> int:
        layout = (
            pairs[request.set_number]
            if request.is_paired
            else sets[request.set_number].layout
        )
        return len(request.wanted) * layout.size

    spark = cells.frame.sparkSession
    with ScratchDirectory(spark) as scratch, closing(BlockTable(scratch)) as blocks:
        blocks.save(_pack_blocks(partitioned, [model.prior for model in models]))
        if any(unsaved):
            blocks.add_trees(update, BroadcastValue(requests := build_requests()))
            unsaved, margin_rows = [[] for _ in models], _reindex_margin_rows(requests)
        for n_passes, requests in enumerate(iter(build_requests, {}), 1):
            broadcast_requests = BroadcastValue(requests)
            sizes = {
                model_id: count_entries(request)
                for model_id, request in requests.items()
            }
            with default_settings(spark, SMALL_BATCH_CONF):
                partials = _partial_histograms(
                    blocks.frame, measure, broadcast_requests
                )
                histograms = _add_up(partials, tasks_per_set, sizes)
                if n_passes % CHECKPOINT_INTERVAL == 0:
                    blocks.add_trees(update, broadcast_requests)
                    unsaved, margin_rows = [[] for _ in models], _reindex_margin_rows(
                        requests
                    )
                else:
                    broadcast_requests.release()
            for model_id, request in requests.items():
                # No task emits a histogram for an empty training set.
                sums = (
                    histograms[model_id]
                    if model_id in histograms
                    else np.zeros((3, sizes[model_id]))
                )
                tree = models[model_id].tree
                _advance_model(
                    models[model_id],
                    request,
                    sums.reshape(3, len(request.wanted), -1),
                    pairs,
                )
                if tree is not models[model_id].tree:
                    unsaved[model_id].append(tree.nodes)
    return [model.trees for model in models]


def _advance_model(
    model: GrowingModel,
    request: HistogramRequest,
    sums: np.ndarray,
    pairs: Sequence[BinPairs],
) -> None:
    """Grow the current tree by one level, or by up to two for a paired request."""
    if not request.is_paired:
        model.advance(sums)
        return
    tree = model.tree
    build_histogram = partial(pairs[request.set_number].histogram, sums, request.wanted)
    model.advance(build_histogram(tree.nodes, tree.wanted))
    if tree is model.tree:
        model.advance(build_histogram(tree.nodes, tree.wanted))


class BlockTable:
    """The blocks of a fit, cached in ``frame`` with stable partitioning."""

    def __init__(self, scratch: ScratchDirectory):
        self._scratch = scratch
        self.frame: DataFrame | None = None
        # Broadcasts that Spark needs to recompute lost blocks from the last checkpoint.
        self._since_save: list[BroadcastValue] = []

    def save(self, blocks: DataFrame) -> None:
        """Checkpoint the blocks to shared storage and reload them with the same partition count."""
        checkpoint_df = self._scratch.advance(blocks)
        self.close()
        with forced_settings(blocks.sparkSession, UNSPLIT_FILES_CONF):
            self.frame = checkpoint_df.persist()
            # Force partition planning while these settings are in effect.
            checkpoint_df.rdd.getNumPartitions()

    def add_trees(self, update: BroadcastValue, probes: BroadcastValue) -> None:
        """Add new trees to the margins. ``probes`` is released once recomputation cannot need it."""
        previous_df = self.frame
        updated_df = _with_updated_margins(self.frame, update, probes)
        self._since_save.append(probes)
        if len(self._since_save) >= UPDATES_PER_CHECKPOINT:
            self.save(updated_df)
        else:
            self.frame = updated_df.persist()
            self.frame.write.format("noop").mode("append").save()
            previous_df.unpersist()

    def close(self) -> None:
        if self.frame is not None:
            self.frame.unpersist()
        while self._since_save:
            self._since_save.pop().release()


def _stored(block: Block, margins: np.ndarray) -> pa.RecordBatch:
    """Serialize a few thousand cells as one row to cut decoding cost. Most bins take one byte."""
    is_wide = block.bins.max(axis=1) > np.iinfo(np.uint8).max
    fields = {
        "is_wide": is_wide,
        "narrow": block.bins[~is_wide].astype(np.uint8),
        "wide": block.bins[is_wide],
        "counts": block.counts,
        "margins": margins,
    }
    return pa.record_batch({name: [array.tobytes()] for name, array in fields.items()})


def _pack_blocks(partitioned: PartitionedCells, priors: Sequence[float]) -> DataFrame:
    (df, width, dtype), n_margin_rows = partitioned.cells, len(set(partitioned.lines))
    block_size = math.ceil(
        STORED_BLOCK_BYTES / _cell_bytes(partitioned.cells, n_margin_rows)
    )
    models_per_set = len(priors) // len(partitioned.sets)
    base_margins = [
        (partitioned.lines[i], partitioned.sets[i // models_per_set].groups, p)
        for i, p in enumerate(priors)
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, block_size)
                for start in range(0, len(batch), block_size)
            ):
                block = Block.of(chunk, width, dtype)
                margins = np.zeros((n_margin_rows, len(chunk)))
                for margin_row, groups, prior in base_margins:
                    margins[margin_row, is_among(block.counts[0], groups)] = prior
                yield _stored(block, margins)

    return df.mapInArrow(pack, BLOCK_SCHEMA)


def _read_blocks(
    batches: Iterable[pa.RecordBatch], kind: np.dtype, blocks_per_read: int
) -> Iterator[tuple[Block, np.ndarray]]:
    """Decode and concatenate stored blocks in chunks, yielding each with a margin row per model."""

    def decode(*fields: pa.Scalar) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        is_wide, *bin_arrays, counts, margins = (
            np.frombuffer(field.as_buffer(), dtype)
            for field, dtype in zip(fields, (bool, np.uint8, kind, float, float))
        )
        n_cells = len(counts) // 3
        narrow, wide = (iter(array.reshape(-1, n_cells)) for array in bin_arrays)
        columns = [next(wide if flag else narrow) for flag in is_wide]
        return columns, counts.reshape(-1, n_cells), margins.reshape(-1, n_cells)

    blocks = (decode(*row) for batch in batches for row in zip(*batch.columns))
    while chunk := list(itertools.islice(blocks, blocks_per_read)):
        columns, *counts_and_margins = zip(*chunk)
        counts, margins = map(np.hstack, counts_and_margins)
        bins = np.empty((len(columns[0]), counts.shape[1]), kind)
        for column_bins, parts in zip(bins, zip(*columns)):
            np.concatenate(parts, out=column_bins)
        yield Block(bins, counts), margins


def _compute_current_margins(
    cells: Cells, margins: np.ndarray, request: HistogramRequest
) -> np.ndarray:
    """Add the predictions of the unsaved trees to the cells' stored ``margins``."""
    return sum(
        (nodes["value"].take(cells.descend(nodes)) for nodes in request.unsaved),
        margins,
    )


def _compute_block_histograms(
    block: Block,
    stored_margins: np.ndarray,
    sets: Sequence[TrainingSet],
    pairs: Sequence[BinPairs],
    probes: Mapping[int, HistogramRequest],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each model's histogram, computing margins and gradients only for the requested nodes."""
    set_masks = [training_set.holds(block) for training_set in sets]
    for model_id, request in probes.items():
        if not set_masks[request.set_number]:
            continue
        training_set = sets[request.set_number]
        node_masks = block.route(
            training_set.splits(request.nodes), {0: set_masks[request.set_number]}
        )
        requested_masks = {
            node: node_masks.get(node, 0) for node in request.wanted.tolist()
        }
        indices, cells = training_set.view(block, requested_masks.values())
        margins = _compute_current_margins(
            cells, stored_margins[request.line].take(indices), request
        )
        gradients = cells.gradients(margins, request.grain)
        node_ids = block.nodes_of(requested_masks).take(indices)
        if request.is_paired:
            yield model_id, pairs[request.set_number].sums(
                cells, gradients, node_ids, request.wanted
            )
        else:
            yield model_id, cells.histogram(
                gradients, node_ids, request.wanted, training_set.layout.size
            )


def _measure(
    sets: Sequence[TrainingSet],
    pairs: Sequence[BinPairs],
    kind: np.dtype,
    probes: Mapping[int, HistogramRequest],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = Counter()
    for block, stored_margins in _read_blocks(batches, kind, BLOCKS_PER_READ):
        for model_id, histogram in _compute_block_histograms(
            block, stored_margins, sets, pairs, probes
        ):
            totals[model_id] += histogram.reshape(3, -1)
    return _serialize_histograms(totals)


def _get_active_margin_rows(probes: Mapping[int, HistogramRequest]) -> list[int]:
    return sorted({request.line for request in probes.values()})


def _reindex_margin_rows(probes: Mapping[int, HistogramRequest]) -> dict[int, int]:
    active_rows = _get_active_margin_rows(probes)
    return {
        model_id: active_rows.index(request.line)
        for model_id, request in probes.items()
    }


def _update_margins(
    sets: Sequence[TrainingSet],
    kind: np.dtype,
    probes: Mapping[int, HistogramRequest],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, stored_margins in _read_blocks(batches, kind, BLOCKS_PER_READ):
        views = [training_set.view(block) for training_set in sets]
        for request in probes.values():
            (indices, cells), model_margins = (
                views[request.set_number],
                stored_margins[request.line],
            )
            if len(indices):
                model_margins[indices] = _compute_current_margins(
                    cells, model_margins.take(indices), request
                )
        arrays = [
            block.bins,
            block.counts,
            stored_margins[_get_active_margin_rows(probes)],
        ]
        n_blocks = math.ceil(sum(array.nbytes for array in arrays) / STORED_BLOCK_BYTES)
        parts = (np.array_split(a, min(n_blocks, a.shape[1]), axis=1) for a in arrays)
        for bins, counts, margins in zip(*parts):
            yield _stored(Block(bins, counts), margins)


def _freeze_imports() -> None:
    """Exclude a worker's imported modules from the full garbage collection after each task.

    Scanning numpy, pandas and Arrow takes longer than a short pass. Garbage is collected first and
    already frozen workers are skipped, so memory does not leak across passes.
    """
    if len(gc.get_objects()) > MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()


def _partial_histograms(
    blocks: DataFrame, measure: BroadcastValue, probes: BroadcastValue
) -> DataFrame:
    """Compute one partial histogram per partition and model."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        return measure.value(probes.value, batches)

    return blocks.mapInArrow(compute_histograms, HISTOGRAM_SCHEMA)


def _with_updated_margins(
    blocks: DataFrame, update: BroadcastValue, probes: BroadcastValue
) -> DataFrame:
    """Add the newest trees to the stored margins and drop the margins of finished models."""
    return blocks.mapInArrow(
        lambda batches: update.value(probes.value, batches), BLOCK_SCHEMA
    )


def _add_up(
    partials: DataFrame, n_tasks: int, sizes: Mapping[int, int]
) -> dict[int, np.ndarray]:
    """Sum the partial histograms of ``n_tasks`` tasks per model; ``sizes`` gives their entry counts.

    They are tree-reduced on the executors until they are few and small enough to collect, or only
    one per model remains.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_histograms(_sum_histograms(batches, sizes))

    n_bytes = ENTRY_BYTES * sum(sizes.values())
    n_partials = n_tasks
    max_partials = max(1, min(FAN_IN, MAX_FETCHED_BYTES // n_bytes))
    while n_partials > max_partials:
        n_partials = math.ceil(n_partials / FAN_IN)
        # Shuffle by source partition rather than content, so task retries route rows identically.
        keyed_df = partials.withColumn("origin", spark_partition_id() % n_partials)
        shuffled_df = keyed_df.repartition(
            min(n_tasks, n_partials * len(sizes)), "model", "origin"
        )
        partials = shuffled_df.drop("origin").mapInArrow(merge, HISTOGRAM_SCHEMA)
    return _sum_histograms(partials.toArrow().to_batches(), sizes)


def _sum_histograms(
    batches: Iterable[pa.RecordBatch], sizes: Mapping[int, int]
) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for model_id, histogram in zip(batch["model"].to_pylist(), batch["histogram"]):
            if model_id not in totals:
                totals[model_id] = np.zeros((3, sizes[model_id]))
            indices, *stats = np.frombuffer(histogram.as_py()).reshape(4, -1)
            for total, sums in zip(totals[model_id], stats):
                np.add.at(total, indices.astype(np.intp), sums)
    return totals


def _serialize_histograms(totals: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for model_id, histogram in totals.items():
        indices = np.flatnonzero(histogram.any(axis=0))
        sparse_histogram = np.vstack([indices, histogram.take(indices, axis=1)])
        yield pa.record_batch(
            {"model": [model_id], "histogram": [sparse_histogram.tobytes()]}
        )
