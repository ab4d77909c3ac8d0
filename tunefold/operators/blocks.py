"""Block-wise scoring of query vectors against candidate vectors, without a row-level cross join.

Queries are scored against the candidates in the same group (usually a model) in one of two ways:

* **Broadcast.** If the measured size of the candidates is under the limit, they are broadcast and
  the queries are streamed in batches.
* **Tiled.** Both sides are hash-partitioned into blocks of bounded size, and each tile (one query
  block and one candidate block) is scored independently. Neither side has to fit in memory.

In both cases a *scorer* computes new columns from a batch of queries and a :class:`CandidateBlock`.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunefold.functions.batches import split_batches, to_matrix
from tunefold.functions.block_scores import CandidateBlock
from tunefold.functions.draws import hash_bucket
from tunefold.limits import MAX_BROADCAST_VECTOR_BYTES, TILE_ROWS
from tunefold.runtime import (
    create_small_df,
    repartition_if_large,
    default_task_count,
    task_count_for_rows,
)

Scorer = Callable[[pa.RecordBatch, CandidateBlock], dict[str, pa.Array | np.ndarray]]

# A row with a vector uses about as much memory as this many rows without one.
ROWS_PER_VECTOR = 2

_BYTES_PER_VALUE = 8
_MIN_TILE_QUERIES = 256
_NO_CANDIDATES = np.empty(0, dtype=np.int64), np.empty((0, 0))

# Above this replication factor, repartition first so that a few input tasks don't produce every copy.
_MAX_COPIES_WITHOUT_REPARTITION = 4

# Bytes of query rows that a task copies at a time when splitting them by group.
_QUERY_BYTES = 1 << 20

_TILING_SCHEMA = "query_blocks int, candidate_blocks int, first_tile int"


class _Tiling(NamedTuple):
    group: object
    query_blocks: int
    candidate_blocks: int
    first_tile: int


def can_broadcast(spark: SparkSession, n_values: int) -> bool:
    """Return whether ``n_values`` numeric values fit within the broadcast limit."""
    return n_values * _BYTES_PER_VALUE <= MAX_BROADCAST_VECTOR_BYTES.of(spark)


def fits_broadcast_limit(vectors: DataFrame) -> bool:
    """Return whether the measured size of the ``features`` and their ids is within the broadcast limit."""
    return can_broadcast(
        vectors.sparkSession, vectors.agg(F.sum(F.size("features") + 1)).first()[0] or 0
    )


def broadcast_vectors(
    vectors: DataFrame, id_column: str, group: str = "model_name"
) -> Broadcast | None:
    """Broadcast ``{group: (ids, matrix)}``, or return ``None`` if the vectors exceed the broadcast limit."""
    if not fits_broadcast_limit(vectors):
        return None
    table = vectors.select(group, id_column, "features").toArrow().combine_chunks()
    matrices = {
        name: (batch[id_column].to_numpy(), to_matrix(batch["features"]))
        for name, batch in _split_by_group(table.to_batches(), group)
    }
    return vectors.sparkSession.sparkContext.broadcast(matrices)


def score_broadcast(
    queries: DataFrame,
    candidates_bc: Broadcast,
    scorer: Scorer,
    keep: Sequence[str],
    score_schema: str,
    group: str,
) -> DataFrame:
    """Score queries against broadcast candidates.

    Returns one row per query, with its ``keep`` columns followed by the ``score_schema`` columns.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_block = cache(
            lambda name: CandidateBlock(*candidates_bc.value.get(name, _NO_CANDIDATES))
        )
        for name, batch in _split_by_group(split_batches(batches, _QUERY_BYTES), group):
            yield from _score_in_slices(batch, get_block(name), scorer, keep)

    return queries.mapInArrow(
        score_partition, _result_schema(queries, keep, score_schema)
    )


def score_tiled(
    queries: DataFrame,
    candidates: DataFrame,
    scorer: Scorer,
    keep: Sequence[str],
    score_schema: str,
    *,
    query_id: str,
    candidate_id: str,
    group: str,
    barred: DataFrame | None = None,
    entries_each: int = 0,
) -> DataFrame:
    """Score queries like :func:`score_broadcast`, but return one row per query and candidate block.

    ``barred`` holds the (query, candidate) pairs to exclude. The scorer receives them as one list per
    query and block, so a query that excludes most candidates never has them all in one row.
    ``entries_each`` is the number of entries per result row that will later be merged by query; it
    is used to repartition large outputs for that merge.
    """
    layout, query_copies, candidate_copies = _plan_tile_layout(
        queries, candidates, group
    )
    query_rows = _replicate_to_tiles(
        queries, query_id, group, layout, "query", "candidate"
    )
    candidate_rows = _replicate_to_tiles(
        candidates.select(group, candidate_id, "features"),
        candidate_id,
        group,
        layout,
        "candidate",
        "query",
    )
    if barred is not None:
        block_counts = F.lit(
            sorted({tiling.candidate_blocks for tiling in layout})
        ).cast("array<int>")
        join_keys = [query_id, "candidate_blocks", "candidate_block"]
        exclusions = (
            barred.withColumn("candidate_blocks", F.explode(block_counts))
            .withColumn(
                "candidate_block", hash_bucket(F.col("candidate_blocks"), candidate_id)
            )
            .groupBy(*join_keys)
            .agg(F.collect_set(candidate_id).alias("barred"))
        )
        query_rows = query_rows.join(exclusions, join_keys, "left").withColumn(
            "barred", F.coalesce("barred", F.array())
        )

    def score_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if not (tile_queries.num_rows and tile_candidates.num_rows):
            return pa.table({})
        ids, vectors = (
            tile_candidates[name].combine_chunks()
            for name in (candidate_id, "features")
        )
        block = CandidateBlock(ids.to_numpy(), to_matrix(vectors))
        batches = tile_queries.sort_by(query_id).to_batches()
        return pa.Table.from_batches(
            chunk
            for batch in batches
            for chunk in _score_in_slices(batch, block, scorer, keep)
        )

    # Partition directly by tile id, since hash-partitioning a few large tiles would leave some tasks idle.
    n_tasks = task_count_for_rows(
        queries.sparkSession, ROWS_PER_VECTOR * (query_copies + candidate_copies)
    )
    left, right = (
        df.repartitionById(n_tasks, "tile").groupBy("tile")
        for df in (query_rows, candidate_rows)
    )
    scored = left.cogroup(right).applyInArrow(
        score_tile, _result_schema(queries, keep, score_schema)
    )
    return repartition_if_large(scored, entries_each * query_copies, query_id)


def _plan_tile_layout(
    queries: DataFrame, candidates: DataFrame, group: str
) -> tuple[list[_Tiling], int, int]:
    """Return the tiling of each group, and the query and candidate row counts after replication.

    Groups that lack queries or candidates are skipped. Query blocks are made smaller than the limit
    when that is needed to give every task some tiles.
    """
    tagged = queries.select(group, F.lit(True).alias("asks")).union(
        candidates.select(group, F.lit(False))
    )
    group_counts = (
        tagged.groupBy(group)
        .agg(F.count_if("asks"), F.count_if(~F.col("asks")))
        .collect()
    )
    max_block_size = TILE_ROWS.of(queries.sparkSession)
    sizes = [
        (name, n_queries, math.ceil(n_candidates / max_block_size))
        for name, n_queries, n_candidates in group_counts
        if n_queries and n_candidates
    ]
    target_block_size = sum(
        n_queries * n_blocks for _, n_queries, n_blocks in sizes
    ) / (2 * default_task_count(queries.sparkSession))
    query_block_size = min(max_block_size, max(_MIN_TILE_QUERIES, target_block_size))
    layout, n_tiles = [], 0
    for name, n_queries, n_blocks in sorted(sizes, key=lambda size: size[1]):
        layout.append(
            _Tiling(name, math.ceil(n_queries / query_block_size), n_blocks, n_tiles)
        )
        n_tiles += layout[-1].query_blocks * n_blocks
    counts_by_group = {name: counts for name, *counts in group_counts}
    query_copies = sum(
        counts_by_group[tiling.group][0] * tiling.candidate_blocks for tiling in layout
    )
    candidate_copies = sum(
        counts_by_group[tiling.group][1] * tiling.query_blocks for tiling in layout
    )
    return layout, query_copies, candidate_copies


def _replicate_to_tiles(
    rows: DataFrame,
    id_column: str,
    group: str,
    layout: list[_Tiling],
    side: str,
    other_side: str,
) -> DataFrame:
    """Hash each row of one side into a block, and replicate it for every block of the other side."""
    spark = rows.sparkSession
    if any(
        getattr(tiling, f"{other_side}_blocks") > _MAX_COPIES_WITHOUT_REPARTITION
        for tiling in layout
    ):
        rows = rows.repartition(default_task_count(spark), id_column)
    schema = StructType([rows.schema[group], *StructType.fromDDL(_TILING_SCHEMA)])
    replicated = (
        rows.join(F.broadcast(create_small_df(spark, layout, schema)), group)
        .withColumn(f"{side}_block", hash_bucket(F.col(f"{side}_blocks"), id_column))
        .withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        .withColumn(
            "tile",
            F.expr("first_tile + query_block * candidate_blocks + candidate_block"),
        )
    )
    # Re-alias the columns to avoid self-join ambiguity when both sides come from the same table.
    return replicated.toDF(*replicated.columns)


def _result_schema(
    queries: DataFrame, keep: Sequence[str], score_schema: str
) -> StructType:
    return StructType(
        [*(queries.schema[name] for name in keep), *StructType.fromDDL(score_schema)]
    ).toNullable()


def _split_by_group(
    batches: Iterable[pa.RecordBatch], group: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    for batch in batches:
        for name in batch[group].unique():
            yield name.as_py(), batch.filter(pc.equal(batch[group], name))


def _score_in_slices(
    batch: pa.RecordBatch, block: CandidateBlock, scorer: Scorer, keep: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, block.queries_at_once):
        chunk = batch.slice(start, block.queries_at_once)
        yield pa.record_batch(
            {name: chunk[name] for name in keep} | scorer(chunk, block)
        )
