"""The ALS half-step: solve for one side's factors while the other side is held fixed.

Training, fold-in and warm starts from a saved model are all built on this step. It uses double
precision and returns the minimum-norm solution when the optimum is not unique. Models of the same
rank can be solved together, with their vectors concatenated in ``features`` and their losses summed.

A *history* is a row holding the interactions of one *owner* (such as a user) in the arrays
``partners`` (such as tracks) and ``ratings``.

* :func:`solve_owner_factors` computes owner factors from broadcast partner factors, without a shuffle.
* :func:`solve_partner_factors` computes partner factors from owner factors. Only each task's partial
  sums are shuffled, so a popular track's listeners are never collected in a single task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tunefold.functions.batches import (
    split_batches,
    coalesce_batches,
    list_lengths,
    to_matrix,
    matrix_to_list_array,
)
from tunefold.functions.draws import hash_bucket
from tunefold.functions.normal_equations import (
    make_gram_invertible,
    solve_normal_equations,
    pack_sums,
    accumulate_normal_equations,
    solve_factors,
    unpack_sums,
)
from tunefold.model import ModelSpec
from tunefold.operators.blocks import fits_broadcast_limit
from tunefold.operators.joins import lookup_join
from tunefold.runtime import default_task_count, task_count_for_rows

_SOLUTION_SCHEMA = "n_pairs bigint, features array<double>, loss double"

# Size of the per-task buffer that combines partial sums before the shuffle.
_COMBINE_BYTES = 128 << 20

# Histories and sums are processed in chunks of 1/N of that size, as working arrays need several times more.
_NUM_CHUNKS = 16

# Each task's Gram matrix is replicated to every solver. This cap keeps the copies small relative to its other sums.
_MAX_SOLVER_TASKS = 2048


def fold_in(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    spec: ModelSpec,
    *,
    owner: str,
    partner: str,
    n_pairs: int = 0
) -> DataFrame:
    """Compute ``n_pairs``, ``features`` and ``loss`` for each ``owner`` from one model's fixed factors.

    ``fixed_factors`` is keyed by ``partner`` id; ratings whose partner has no vector are ignored. The
    factors are broadcast if their measured size allows it, and joined otherwise. Pass the number of
    ratings as ``n_pairs``, if known, to keep partitions small when grouping them.
    """
    if not fits_broadcast_limit(fixed_factors):
        return fold_in_by_join(
            ratings, fixed_factors, spec, owner=owner, partner=partner
        )
    matched_ratings = ratings.join(
        F.broadcast(fixed_factors.select(partner)), partner, "left_semi"
    )
    owner_histories = histories(
        matched_ratings,
        owner,
        partner,
        task_count_for_rows(ratings.sparkSession, n_pairs),
    )
    return solve_owner_factors(
        owner_histories, broadcast_factors(fixed_factors, partner), [spec], keep=[owner]
    )


def fold_in_by_join(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    *specs: ModelSpec,
    owner: str,
    partner: str
) -> DataFrame:
    """Join-based variant of :func:`fold_in`, for fixed factors that grow with the data."""
    pairs = lookup_join(
        ratings, fixed_factors.select(partner, "features"), partner
    ).select(
        F.array(owner).alias("partners"),
        F.array("rating").alias("ratings"),
        "features",
        F.lit(False).alias("in_gram"),
    )
    gram_rows = fixed_factors.select(F.array(), F.array(), "features", F.lit(True))
    return solve_partner_factors(
        pairs.union(gram_rows), owner, specs, default_task_count(ratings.sparkSession)
    )


def broadcast_factors(vectors: DataFrame, id_column: str) -> Broadcast:
    """Broadcast one side's ids and factor matrix. The caller must check that they fit the broadcast limit."""
    ids, features = (
        column.combine_chunks()
        for column in vectors.select(id_column, "features").toArrow().columns
    )
    return vectors.sparkSession.sparkContext.broadcast(
        (ids, to_matrix(features) if len(ids) else None)
    )


def histories(ratings: DataFrame, owner: str, partner: str, n_tasks: int) -> DataFrame:
    """Group distinct pairs into one history per owner. The caller must check that the partner count is small."""
    partitioned = ratings.repartition(n_tasks, owner)
    pairs = F.collect_list(F.struct(partner, "rating"))
    return partitioned.groupBy(owner).agg(
        pairs[partner].alias("partners"), pairs["rating"].alias("ratings")
    )


def solve_owner_factors(
    history_rows: DataFrame,
    factors_bc: Broadcast,
    specs: Sequence[ModelSpec],
    keep: list[str],
) -> DataFrame:
    """Solve each history, returning its ``keep`` columns, ``n_pairs``, ``features`` and ``loss``.

    Every partner must be present in ``factors_bc``. The per-row losses sum to the total model loss.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COMBINE_BYTES // _NUM_CHUNKS):
            yield pa.record_batch(
                {name: batch[name] for name in keep}
                | _solve_owner_batch(batch, factors_bc, specs)
            )

    return history_rows.mapInArrow(
        solve_partition, _solution_schema(*(history_rows.schema[name] for name in keep))
    )


def solve_partner_factors(
    history_rows: DataFrame,
    partner: str,
    specs: Sequence[ModelSpec],
    n_tasks: int,
    previous: Broadcast | None = None,
) -> DataFrame:
    """Compute ``n_pairs``, ``features`` and ``loss`` per partner from histories with their owner's ``features``.

    An owner's pairs may span several rows; ``in_gram`` must be true on exactly one of them.
    Each task sends its partial Gram matrix of the owner factors to all solvers under a null partner
    key, so a single pass over the histories is enough.

    If the partners' ``previous`` factors are given, each row must be a complete history and neither
    column is required: each task first solves its owners' factors locally, so they are never shuffled.
    """
    n_tasks = min(n_tasks, _MAX_SOLVER_TASKS)
    key_field = StructField(
        partner, history_rows.schema["partners"].dataType.elementType
    )
    owner_columns = ["features", "in_gram"] if previous is None else []

    def add_owner_factors(batch: pa.RecordBatch) -> pa.RecordBatch:
        with_factors = batch.append_column(
            "features", _solve_owner_batch(batch, previous, specs)["features"]
        )
        return with_factors.append_column("in_gram", pa.repeat(True, batch.num_rows))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, _COMBINE_BYTES // _NUM_CHUNKS)
        with_factors = chunks if previous is None else map(add_owner_factors, chunks)
        for keys, sums in _compute_partial_sums(
            with_factors, [spec.alpha for spec in specs]
        ):
            yield pa.record_batch({partner: keys, "sums": _to_bytes(sums)})

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, packed, gram in _merge_partial_sums(batches):
            solutions = []
            for spec, model_packed, model_gram in zip(
                specs, np.hsplit(packed, len(specs)), np.split(gram, len(specs))
            ):
                sums, n_pairs = unpack_sums(model_packed)
                solutions.append(
                    solve_normal_equations(
                        sums,
                        n_pairs,
                        make_gram_invertible(model_gram.reshape(sums.shape[1] - 1, -1)),
                        spec.reg,
                    )
                )
            yield pa.record_batch(
                {partner: keys} | _build_solution_columns(n_pairs, solutions)
            )

    partial_sums = history_rows.select(
        "partners", "ratings", *owner_columns
    ).mapInArrow(aggregate_partition, StructType([key_field]).add("sums", "binary"))
    all_tasks = F.sequence(F.lit(0), F.lit(n_tasks - 1))
    target_tasks = F.when(F.col(partner).isNull(), all_tasks).otherwise(
        F.array(hash_bucket(n_tasks, partner))
    )
    partitioned = partial_sums.withColumn(
        "task", F.explode(target_tasks)
    ).repartitionById(n_tasks, "task")
    return (
        partitioned.sortWithinPartitions(partner)
        .drop("task")
        .mapInArrow(solve_partition, _solution_schema(key_field))
    )


def can_combine_map_side(n_partners: int, rank: int, n_models: int) -> bool:
    """Return whether a :func:`solve_partner_factors` task can buffer all its sums and emit each only once."""
    return 8 * n_partners * _packed_sums_width(rank, n_models) <= _COMBINE_BYTES


def compute_gram_matrices(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's Gram matrix as one ``value`` per ``cell``. Assumes a small number of groups."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            groups = numbered.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            matrices = (
                to_matrix(batch["features"].take(row_indices.values))
                for row_indices in groups["row_list"]
            )
            grams = pa.array([(matrix.T @ matrix).ravel() for matrix in matrices])
            yield from groups.select(keys).append_column("gram", grams).to_batches()

    schema = vectors.select(
        *keys, F.col("features").cast("array<double>").alias("gram")
    ).schema.toNullable()
    partial_grams = vectors.select(*keys, "features").mapInArrow(
        aggregate_partition, schema
    )
    cells = partial_grams.select(*keys, F.posexplode("gram").alias("cell", "value"))
    return cells.groupBy(*keys, "cell").agg(F.sum("value").alias("value"))


def collect_gram_matrices(vectors: DataFrame) -> dict[str, np.ndarray]:
    """Collect the Gram matrix of each model in one side's factor table, keyed by model name."""
    values = defaultdict(list)
    for name, _, value in sorted(
        compute_gram_matrices(vectors, ["model_name"]).collect()
    ):
        values[name].append(value)
    return {
        name: np.reshape(cells, (math.isqrt(len(cells)), -1))
        for name, cells in values.items()
    }


def _solve_owner_batch(
    batch: pa.RecordBatch, factors_bc: Broadcast, specs: Sequence[ModelSpec]
) -> dict[str, object]:
    (ids, all_vectors), solutions = factors_bc.value, []
    lengths = list_lengths(batch["partners"]).astype(np.int64)
    partner_indices = pc.index_in(batch["partners"].flatten(), ids).to_numpy()
    ratings = batch["ratings"].flatten().to_numpy()
    for spec, vectors in zip(specs, np.hsplit(all_vectors, len(specs))):
        solutions.append(
            solve_factors(
                lengths, partner_indices, ratings, vectors, spec.alpha, spec.reg
            )
        )
    return _build_solution_columns(lengths, solutions)


def _build_solution_columns(
    n_pairs: np.ndarray, solutions: list[tuple[np.ndarray, np.ndarray]]
) -> dict[str, object]:
    factors, losses = zip(*solutions)
    return {
        "n_pairs": n_pairs,
        "features": matrix_to_list_array(np.hstack(factors)),
        "loss": sum(losses),
    }


def _solution_schema(*key_fields: StructField) -> StructType:
    return StructType([*key_fields, *StructType.fromDDL(_SOLUTION_SCHEMA)]).toNullable()


def _packed_sums_width(rank: int, n_models: int) -> int:
    return n_models * (math.comb(rank + 2, 2) + 1)


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], alphas: list[float]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield one task's packed partial sums by partner, followed by its Gram matrix under a null key.

    Sums are combined in a fixed-size buffer. Slots are assigned as chunks arrive, most frequent
    partners first. Only partners without a slot may be emitted more than once.
    """
    keys, totals, gram = None, None, 0.0

    def accumulate_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        nonlocal keys, totals, gram
        vectors, partners = (
            to_matrix(batch["features"]),
            batch["partners"].flatten().dictionary_encode(),
        )
        gram_vectors = vectors[batch["in_gram"].to_numpy(zero_copy_only=False)]
        gram = gram + np.array(
            [factors.T @ factors for factors in np.hsplit(gram_vectors, len(alphas))]
        )
        if keys is None:
            width = _packed_sums_width(vectors.shape[1] // len(alphas), len(alphas))
            keys, totals = partners.dictionary[:0], np.zeros(
                (_COMBINE_BYTES // (8 * width), width)
            )
        if not len(partners):
            return
        codes = partners.indices.to_numpy()
        order, lengths = np.argsort(codes), np.bincount(codes)
        keys = pa.concat_arrays(
            [keys, partners.dictionary.take(np.argsort(-lengths))]
        ).unique()[: len(totals)]
        slots = pc.index_in(partners.dictionary, keys).fill_null(-1).to_numpy()
        owners = np.repeat(np.arange(batch.num_rows), list_lengths(batch["partners"]))[
            order
        ]
        compute_sums = partial(
            accumulate_normal_equations,
            lengths,
            owners,
            batch["ratings"].flatten().to_numpy()[order],
        )
        for model_sums in zip(
            *map(compute_sums, np.hsplit(vectors, len(alphas)), alphas)
        ):
            partner_codes = model_sums[0][0]
            packed, has_slot = (
                np.hstack(
                    [pack_sums(sums, lengths[partner_codes]) for _, sums in model_sums]
                ),
                slots[partner_codes] >= 0,
            )
            totals[slots[partner_codes[has_slot]]] += packed[has_slot]
            if not has_slot.all():
                yield partners.dictionary.take(partner_codes[~has_slot]), packed[
                    ~has_slot
                ]

    # Unlike a for loop, this releases each chunk and its working arrays before reading the next one.
    yield from chain.from_iterable(
        map(accumulate_batch, coalesce_batches(batches, _COMBINE_BYTES // _NUM_CHUNKS))
    )
    if keys is not None:
        step = max(1, len(totals) // _NUM_CHUNKS)
        for start in range(0, len(keys), step):
            yield keys[start : start + step], totals[
                start : min(start + step, len(keys))
            ]
        yield pa.nulls(1, keys.type), gram.reshape(1, -1)


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Merge partial sums one batch at a time. The input must be sorted by key, with the null-keyed Gram rows first."""
    gram, carryover = 0.0, []
    for batch in split_batches(batches, _COMBINE_BYTES // _NUM_CHUNKS):
        keys, sums = batch.columns
        if keys.null_count:
            gram = gram + _from_bytes(sums[: keys.null_count]).sum(axis=0)
        if keys.null_count < len(keys):
            keys, sums = _sum_by_key(
                [
                    *carryover,
                    (keys[keys.null_count :], _from_bytes(sums[keys.null_count :])),
                ]
            )
            carryover = [(keys[-1:], sums[-1:])]
            if len(keys) > 1:
                yield keys[:-1], sums[:-1], gram
    for keys, sums in carryover:
        yield keys, sums, gram


def _sum_by_key(
    parts: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    """Sum the rows for each distinct key, returning keys in order of first appearance."""
    keys = pa.concat_arrays([keys for keys, _ in parts]).dictionary_encode()
    rows = np.concatenate([sums for _, sums in parts])
    if len(keys.dictionary) == len(rows):
        return keys.dictionary, rows
    codes = keys.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    lengths = np.bincount(codes)
    starts = np.cumsum(lengths) - lengths
    totals = np.empty((len(lengths), rows.shape[1]))
    # ``np.add.reduceat`` would reduce one column at a time, which is slow on wide rows.
    for length in np.unique(lengths):
        key_indices = np.flatnonzero(lengths == length)
        totals[key_indices] = rows.take(
            order[starts[key_indices] + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)
    return keys.dictionary, totals


def _to_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _from_bytes(rows: pa.Array) -> np.ndarray:
    width = len(rows[0].as_py())
    fixed_width_rows = pa.concat_arrays([rows.cast(pa.binary(width))])
    return np.frombuffer(
        fixed_width_rows.buffers()[1], count=len(rows) * width // 8
    ).reshape(len(rows), -1)
