"""Small input tables for the tests. All keys, titles and plays are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_PLAYS_SCHEMA = {"user_id": pa.string(), "track_id": pa.string(), "count": pa.int64()}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float32())
SCHEMAS = {
    "plays_train": _PLAYS_SCHEMA,
    "plays_validation": _PLAYS_SCHEMA,
    "plays_test": _PLAYS_SCHEMA,
    "play_feed": {
        "event_id": pa.int64(),
        "user_id": pa.string(),
        "track_id": pa.string(),
        "played_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    },
    "track_catalog": {"track_id": pa.string(), "title": pa.string()},
    "user_index": {"user_id": pa.string(), "u_id": pa.int64()},
    "track_index": {"track_id": pa.string(), "t_id": pa.int64()},
    "saved_models": {
        "model_name": pa.string(),
        "family": pa.string(),
        "reg": pa.float64(),
        "alpha": pa.float64(),
        "model_rank": pa.int32(),
    },
    "user_factors": {
        "u_id": pa.int64(),
        "model_name": pa.string(),
        "features": _VECTOR_TYPE,
    },
    "track_factors": {
        "t_id": pa.int64(),
        "model_name": pa.string(),
        "features": _VECTOR_TYPE,
    },
    "legacy_folders": {"folder": pa.string(), "metadata": pa.string()},
    "legacy_labels": {
        "first_id": pa.int64(),
        "folder": pa.string(),
        "labels": pa.list_(pa.string()),
    },
    "legacy_factors": {
        "id": pa.int64(),
        "folder": pa.string(),
        "subfolder": pa.string(),
        "features": _VECTOR_TYPE,
    },
}

# Saved model folder -> (metadata, user vector lengths, track vector lengths, expected validation error).
LEGACY_MODELS = {
    "models/als_0_40_2.model": ('{"rank": 2}', [2, 2, 2, 2], [2], None),
    "models/log_als_0.50_1_1.model": (
        '{"paramMap": {"rank": 3}, "rank": 1}',
        [1],
        [1, 1],
        None,
    ),
    "models/best.model": ('{"rank": 1}', [1], [1], "name_without_parameters"),
    "models/als_1_1_1.model": (None, [1], [1], "unreadable_metadata"),
    "models/als_2_1_1.model": ('{"rank": 1, "cla', [1], [1], "unreadable_metadata"),
    "models/als_3_1_1.model": ('{"rank": 2}', [1], [1], "rank_differs_from_name"),
    "models/als_4_1_1.model": ('{"rank": 1}', [1], [], "side_without_vectors"),
    "models/als_5_1_1.model": ('{"rank": 1}', [1], [1, 2], "vector_of_wrong_length"),
}

# Keys that differ only in case, padding or Unicode normalization, and two that sort differently
# in UTF-16 than by code point.
_EDGE_CASE_KEYS = [
    "",
    " ",
    "k1",
    "K1",
    "k1 ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3b5",
    "x" * 300,
]
_TITLES = [None, "", "b", "B\tside", "歌"]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given input table."""
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[tuple] | None) -> str:
    """Write a data directory. Omitted tables are written empty; tables passed as ``None`` are skipped."""
    for table_name in SCHEMAS:
        if (rows := tables.get(table_name, [])) is not None:
            write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a full set of input tables covering the edge cases the jobs must handle.

    Includes nulls, duplicates, a hot track, a user with over 500 held-out tracks, negative and 64-bit
    ids, ids missing from the indexes, zero and duplicate vectors, and models that lack user factors,
    track factors or a registry row.
    """
    rng = random.Random(seed)
    users = [f"U{i}" for i in range(50)] + _EDGE_CASE_KEYS
    tracks = _EDGE_CASE_KEYS + [f"T{i}" for i in range(690)]
    user_index = _assign_ids(rng, users[:45] + _EDGE_CASE_KEYS[:7] + ["gone"])
    track_index = _assign_ids(rng, tracks[:8] + tracks[10:670] + ["gone"])
    tables = {
        "plays_train": _make_plays(rng, users[:3] + users[5:], tracks, 2500),
        "plays_validation": _make_plays(rng, users[:20] + users[45:55], tracks, 300)
        + [("U0", t, 1) for t in tracks[:620]],
        "plays_test": _make_plays(rng, users[15:52], tracks, 400)
        + [("U16", t, None) for t in tracks[50:]],
        "play_feed": _make_feed(
            rng, [*users, "new 1", "new 2"], tracks[:40] + tracks[660:]
        ),
        "track_catalog": [
            (track, rng.choice(_TITLES))
            for track in rng.choices([None, *tracks], k=1500)
        ],
        "user_index": user_index,
        "track_index": track_index,
    }
    tables["plays_train"] += [("U1", track, 2) for track in tracks[:-34]]
    tables |= _make_legacy_tables()
    return tables | _make_model_tables(
        rng, [i for _, i in user_index] + [12], [i for _, i in track_index] + [12]
    )


def _make_legacy_tables() -> dict[str, list[tuple]]:
    return {
        "legacy_folders": [
            ("user_indexer", None),
            *((folder, model[0]) for folder, model in LEGACY_MODELS.items()),
        ],
        "legacy_labels": [
            (2**40, "user_indexer", _EDGE_CASE_KEYS),
            (1, "user_indexer", ["a", "b"]),
            (0, "track_indexer", [""]),
        ],
        "legacy_factors": [
            (entity_id, folder, subfolder, [1e-7 * entity_id] * length)
            for folder, (_, user_lengths, track_lengths, _) in LEGACY_MODELS.items()
            for subfolder, lengths in (
                ("userFactors", user_lengths),
                ("itemFactors", track_lengths),
            )
            for entity_id, length in enumerate(lengths)
        ],
    }


def _assign_ids(rng: random.Random, keys: list[str]) -> list[tuple]:
    ids = rng.sample(range(-(2**61), 2**61), len(keys) - 3) + [0, 2**53, 2**53 + 1]
    rng.shuffle(ids)
    return list(zip(keys, ids, strict=True))


def _make_plays(
    rng: random.Random, users: list[str], tracks: list[str], n_rows: int
) -> list[tuple]:
    skewed_tracks = [None, *tracks, *tracks[:30] * 10, *["T0"] * 500]
    counts = [None, -3, 0, 1, 1, 1, 1, 2, 3, 9, 4000]
    rows = [
        (rng.choice([None, *users]), rng.choice(skewed_tracks), rng.choice(counts))
        for _ in range(n_rows)
    ]
    return rows + rows[: n_rows // 10] + [(None, None, None), (users[0], None, 5)]


def _make_feed(rng: random.Random, users: list[str], tracks: list[str]) -> list[tuple]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    events = []
    for i in range(900):
        received_at = datetime(2024, 3, 8, tzinfo=UTC) + timedelta(minutes=20 * i)
        delay = rng.choice(
            [
                None,
                -day,
                day,
                day + microsecond,
                9 * day,
                microsecond,
                *[timedelta(0)] * 8,
            ]
        )
        track = rng.choice([None, *tracks, *["T0"] * 40])
        played_at = None if delay is None else received_at - delay
        events.append(
            (2**40 + i, rng.choice([None, *users]), track, played_at, received_at)
        )
    return events + rng.choices(events, k=100) + [events[5]] * 50


def _make_model_tables(
    rng: random.Random, user_ids: list[int], track_ids: list[int]
) -> dict[str, list[tuple]]:
    def make_factors(
        ids: list[int], model_name: str, rank: int, scale: float
    ) -> list[tuple]:
        sampled_ids = ids[:2] + rng.sample(ids[2:], int(0.88 * len(ids)))
        vectors = [[rng.gauss(0, scale) for _ in range(rank)] for _ in sampled_ids]
        vectors[3:5] = [[0.0] * rank, [-0.0] * rank]
        vectors[5 : len(sampled_ids) // 4] = [vectors[-1]] * (len(sampled_ids) // 4 - 5)
        return [
            (entity_id, model_name, vector)
            for entity_id, vector in zip(sampled_ids, vectors, strict=True)
        ]

    registry = [
        ("als_0_40_21", "plain", 0.0, 40.0, 21),
        ("als_0_40_5", "plain", 0.0, 40.0, 5),
        ("als_100_1_13", "plain", 100.0, 1.0, 13),
        ("filter_als_0_20_21", "filter", 0.0, 20.0, 21),
        ("log_als_0_20_21", "log", 0.0, 20.0, 21),
    ]
    user_factors, track_factors = [], []
    for name, _, reg, _, rank in [*registry, ("unlisted", "plain", 0.0, 1.0, 3)]:
        user_factors += make_factors(user_ids, name, rank, 1e-7 if reg else 0.3)
        track_factors += make_factors(track_ids, name, rank, 1e-7 if reg else 0.3)
    for factors in (user_factors, track_factors):
        factors += [
            (entity_id, "log twin/1", vector)
            for entity_id, name, vector in factors
            if name == "log_als_0_20_21"
        ]
    registry += [
        ("log twin/1", "log", 0.5, 20.0, 21),
        ("filter_als_0_40_21", "filter", 0.0, 40.0, 21),
        ("log_als_0_40_21", "log", 0.0, 40.0, 21),
    ]
    return {
        "saved_models": registry,
        "user_factors": user_factors
        + make_factors(user_ids, "filter_als_0_40_21", 21, 0.3),
        "track_factors": track_factors
        + make_factors(track_ids, "log_als_0_40_21", 21, 0.3),
    }
