"""Dictionary encoding of the string keys in play data as dense integer ids.

The ids match those of MLlib's ``StringIndexer``, but each dictionary is a DataFrame, so it does not
have to fit on one machine. Keys are matched exactly, and the empty string is a valid key.
"""

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.model import Dictionaries
from tunefold.operators.joins import lookup_join, prefilter_by_keys
from tunefold.operators.numbering import add_row_numbers
from tunefold.runtime import run_concurrently

OnUnknown = Literal["error", "skip", "keep", "null"]


def fit_dictionary(
    rows: DataFrame,
    key: str,
    id_column: str,
    *,
    first_id: int = 0,
    also: DataFrame | None = None,
) -> DataFrame:
    """Assign ids to the distinct non-null keys by descending ``n_rows``, breaking ties in code point order.

    Keys that appear only in ``also`` get the last ids and do not affect the ids of other keys.
    """
    occurrences = rows.select(key, F.lit(1).alias("n_rows"))
    if also is not None:
        occurrences = occurrences.union(also.select(key, F.lit(0)))
    counts = (
        occurrences.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return add_row_numbers(
        counts, [F.desc("n_rows"), key], id_column, start=first_id
    ).select(key, id_column, "n_rows")


def fit_dictionaries(
    user_rows: DataFrame, track_rows: DataFrame, *, also_tracks: DataFrame | None = None
) -> Dictionaries:
    """Fit the user and track dictionaries concurrently. The two inputs may be the same DataFrame."""
    users, tracks = run_concurrently(
        user_rows.sparkSession,
        [
            partial(fit_dictionary, user_rows, "user_id", "u_id"),
            partial(fit_dictionary, track_rows, "track_id", "t_id", also=also_tracks),
        ],
    )
    return Dictionaries(users.drop("n_rows"), tracks.drop("n_rows"))


def next_available_id(dictionary: DataFrame, id_column: str) -> int:
    """Return the dictionary's maximum id plus one, or 0 if it is empty."""
    max_id = dictionary.agg(F.max(id_column)).first()[0]
    return 0 if max_id is None else max_id + 1


def build_new_entries(
    dictionary: DataFrame, rows: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Assign the next available ids to keys in ``rows`` that are missing from the dictionary, most frequent first."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    new_keys = counts.join(prefilter_by_keys(dictionary, rows, [key]), key, "left_anti")
    numbered = add_row_numbers(
        new_keys,
        [F.desc("count"), key],
        id_column,
        start=next_available_id(dictionary, id_column),
    )
    return numbered.select(key, id_column)


def extend_dictionary(
    dictionary: DataFrame, rows: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Append the entries from :func:`build_new_entries`, flagged by ``is_new``. Existing ids are unchanged."""
    new_entries = build_new_entries(dictionary, rows, key, id_column).withColumn(
        "is_new", F.lit(True)
    )
    return dictionary.select(key, id_column, F.lit(False).alias("is_new")).unionByName(
        new_entries
    )


def quarantine_reason() -> Column:
    """Return the reason a row encoded with ``on_unknown="null"`` is missing an id, or null if it has both."""
    return (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("track_id").isNull(), "null_track_id")
        .when(F.col("u_id").isNull(), "unlisted_user_id")
        .when(F.col("t_id").isNull(), "unlisted_track_id")
    )


def encode_ids(
    plays: DataFrame, dictionaries: Dictionaries, on_unknown: OnUnknown = "error"
) -> DataFrame:
    """Append ``u_id`` and ``t_id`` to rows that have ``user_id`` and ``track_id``.

    ``on_unknown`` controls how null or unknown keys are handled: fail the job (``error``), drop the
    row (``skip``), use the dictionary's next available id (``keep``) or leave the id null (``null``).
    """
    how = "inner" if on_unknown == "skip" else "left"
    tracks = prefilter_by_keys(
        dictionaries.tracks.select("track_id", "t_id"), plays, ["track_id"]
    )
    users = prefilter_by_keys(
        dictionaries.users.select("user_id", "u_id"), plays, ["user_id"]
    )
    encoded = lookup_join(plays, tracks, "track_id", how, may_hash=True)
    encoded = lookup_join(encoded, users, "user_id", how, skew_of=plays, may_hash=True)
    if on_unknown == "keep":
        fallback_ids = {
            "u_id": next_available_id(dictionaries.users, "u_id"),
            "t_id": next_available_id(dictionaries.tracks, "t_id"),
        }
        encoded = encoded.withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in fallback_ids.items()
            }
        )
    elif on_unknown == "error":
        reason = quarantine_reason()
        error_message = F.format_string(
            "cannot encode (%s, %s): %s", "user_id", "track_id", reason
        )
        encoded = encoded.filter(F.assert_true(reason.isNull(), error_message).isNull())
    elif on_unknown not in ("skip", "null"):
        raise ValueError(
            f"on_unknown must be error, skip, keep or null, not {on_unknown!r}"
        )
    return encoded.select(*plays.columns, "u_id", "t_id")


def index_plays(plays: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Replace the keys with ids, dropping rows with a null or unknown key."""
    return encode_ids(plays, dictionaries, "skip").drop("user_id", "track_id")


def split_unknown_rows(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows encoded with ``on_unknown="null"`` into valid and quarantined rows.

    Valid rows have ids instead of keys. Quarantined rows keep their keys and get a ``reason`` column.
    """
    other_columns = [
        name
        for name in encoded.columns
        if name not in ("user_id", "track_id", "u_id", "t_id")
    ]
    is_valid = F.col("u_id").isNotNull() & F.col("t_id").isNotNull()
    quarantined = (
        encoded.filter(~is_valid)
        .withColumn("reason", quarantine_reason())
        .drop("u_id", "t_id")
    )
    return encoded.filter(is_valid).select("u_id", "t_id", *other_columns), quarantined


def decode_lists(lists: DataFrame, track_index: DataFrame) -> DataFrame:
    """Decode ``items`` into a ``tracks`` column of track keys, preserving order. Expects one row per ``u_id``."""
    entries = lists.select("u_id", F.posexplode("items").alias("position", "t_id"))
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "track_id")))
    decoded = (
        lookup_join(entries, track_index, "t_id")
        .groupBy("u_id")
        .agg(sorted_entries["track_id"].alias("tracks"))
    )
    return lists.join(decoded, "u_id", "left").withColumn(
        "tracks", F.coalesce("tracks", F.array())
    )
