"""Decompose a score into contributions from the user's plays (Hu, Koren and Volinsky, ICDM 2008, section 5).

A user's optimal factor vector is ``W`` times the sum of ``c * y`` over their tracks, where ``c`` is
the confidence and ``W`` is the inverse of their normal-equation matrix. Played track ``j`` therefore
contributes ``c_j * y_i' W y_j`` to the score of track ``i``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.batches import list_lengths, to_matrix
from tunefold.functions.normal_equations import make_gram_invertible
from tunefold.model import ModelSpec
from tunefold.operators.blocks import ROWS_PER_VECTOR
from tunefold.operators.joins import is_broadcastable, lookup_join
from tunefold.operators.least_squares import collect_gram_matrices
from tunefold.runtime import repartition_if_large

_EXPLANATION_SCHEMA = "u_id bigint, list_position int, t_id bigint, rating double, reason_t_id bigint, contribution double"


def add_top_contributors(
    recommendations: DataFrame,
    ratings: DataFrame,
    track_factors: DataFrame,
    spec: ModelSpec,
) -> DataFrame:
    """Add the top contributing rated track (``reason_t_id``) and its ``contribution`` to each recommendation.

    Ties go to the higher id. ``track_factors`` holds the vectors of one model. ``ratings`` should be
    materialised.
    """
    gram = next(
        map(make_gram_invertible, collect_gram_matrices(track_factors).values()), None
    )
    vectors = track_factors.select("t_id", "features")
    n_rows = ROWS_PER_VECTOR * ratings.count()

    def explain_user(
        history: pa.StructArray, recs: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray]:
        history_factors = to_matrix(history.field("features"))
        extra_confidence = spec.alpha * history.field("rating").to_numpy()
        normal_matrix = (
            gram
            + (history_factors.T * extra_confidence) @ history_factors
            + spec.reg * len(history_factors) * np.eye(len(gram))
        )
        weighted_factors = np.linalg.solve(
            normal_matrix, to_matrix(recs.field("features")).T
        ).T
        # Compute row by row instead of as a matrix product, so that identical tracks tie exactly.
        contributions = np.array(
            [(history_factors * vector).sum(axis=1) for vector in weighted_factors]
        ) * (1 + extra_confidence)
        return history.field("t_id").to_numpy()[
            contributions.argmax(axis=1)
        ], contributions.max(axis=1)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            explanations = [
                explain_user(history.values, recs.values)
                for history, recs in zip(batch["heard"], batch["listed"])
            ]
            users, recs = (
                np.repeat(batch["u_id"].to_numpy(), list_lengths(batch["listed"])),
                batch["listed"].flatten(),
            )
            columns = {
                name: recs.field(name) for name in ("list_position", "t_id", "rating")
            }
            reason_ids, contributions = map(np.concatenate, zip(*explanations))
            yield pa.record_batch(
                {
                    "u_id": users,
                    **columns,
                    "reason_t_id": reason_ids,
                    "contribution": contributions,
                }
            )

    def group_by_user(rows: DataFrame, output_column: str, *columns: str) -> DataFrame:
        tracks_by_id_desc = F.sort_array(
            F.collect_list(F.struct("t_id", "rating", "features", *columns)), asc=False
        )
        if is_broadcastable(vectors):
            rows = lookup_join(
                repartition_if_large(rows, n_rows, "u_id"), vectors, "t_id"
            )
        else:
            rows = repartition_if_large(
                lookup_join(rows, vectors, "t_id"), n_rows, "u_id"
            )
        return rows.groupBy("u_id").agg(tracks_by_id_desc.alias(output_column))

    joined = group_by_user(ratings, "heard").join(
        group_by_user(recommendations, "listed", "list_position"), "u_id"
    )
    return joined.mapInArrow(explain_partition, _EXPLANATION_SCHEMA)
