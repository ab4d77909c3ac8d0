"""Tests that streaming output is independent of batching, event order, duplicates and restarts."""

import os
import random
from datetime import UTC, date, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.dense import (
    Matrix,
    assert_rows_close,
    solve_least_squares,
    load_factors,
    select,
    stack_vectors,
)
from tests.support import assert_results_equal, to_sorted_rows, run_sql
from tests.tables import make_edge_case_tables, write_rows, write_tables
from tunefold.errors import SchemaError
from tunefold.model import ModelSpec
from tunefold.plans.preparation import merge_feed_into_counts
from tunefold.plans.preparation_sql import MERGED_COUNTS_SQL
from tunefold.sources import files
from tunefold.sources.models import ModelStore
from tunefold.sources.versioned import VersionedTables
from tunefold.streaming import ingest, ingest_sql, learning, monitoring, monitoring_sql


class FaultInjectingFeed:
    """Test feed that delivers shuffled events in four files and injects failures before and after a commit."""

    def __init__(self, spark, folder, monkeypatch):
        tables = make_edge_case_tables()
        self.events = tables["play_feed"]
        random.Random(3).shuffle(self.events)
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.data_dir = write_tables(folder / "data", **(tables | {"play_feed": None}))
        self.out_dir = str(folder / "out")

    def deliver(self, file_index: int) -> None:
        size = len(self.events) // 4 + 1
        rows = self.events[file_index * size : (file_index + 1) * size]
        write_rows(
            self.folder / f"data/play_feed.parquet/part-{file_index}.parquet",
            "play_feed",
            rows,
        )

    def run(self, job, **options):
        """Return the job's rows after the first file, and its result after all files, failures and restarts."""
        self.deliver(0)
        initial_rows = to_sorted_rows(
            job(self.spark, self.data_dir, self.out_dir, **options)
        )
        self.deliver(1)
        for after_commit in (False, True):
            self._fail_once(job, after_commit, **options)
        self.deliver(2)
        self.deliver(3)
        return initial_rows, job(self.spark, self.data_dir, self.out_dir, **options)

    def _fail_once(self, job, after_commit: bool, **options) -> None:
        write_numbered = files.write_numbered

        def failing_write(*args):
            if after_commit:
                write_numbered(*args)
            raise OSError("made-up failure")

        with self.monkeypatch.context() as patch, pytest.raises(
            (StreamingQueryException, OSError), match="made-up"
        ):
            patch.setattr(files, "write_numbered", failing_write)
            job(self.spark, self.data_dir, self.out_dir, **options)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> FaultInjectingFeed:
    return FaultInjectingFeed(spark, tmp_path, monkeypatch)


def test_each_play_is_indexed_or_quarantined_exactly_once(spark, feed):
    _, indexed = feed.run(ingest.stream_index_plays, files_per_batch=1)
    assert_results_equal(indexed, run_sql(feed.data_dir, ingest_sql.INDEXED_EVENTS_SQL))
    quarantined = VersionedTables(spark, feed.out_dir).read("set_aside").collect()
    assert sorted(row.event_id for row in quarantined + indexed.collect()) == sorted(
        {event[0] for event in feed.events}
    )
    reasons = {row.reason for row in quarantined}
    assert reasons == {
        "null_user_id",
        "null_track_id",
        "unlisted_user_id",
        "unlisted_track_id",
    }


def test_play_counts(feed):
    _, counts = feed.run(ingest.stream_play_counts, files_per_batch=1)
    assert_results_equal(counts, run_sql(feed.data_dir, ingest_sql.EVENT_COUNTS_SQL))


def test_daily_charts_and_late_plays(spark, feed):
    _, charts = feed.run(monitoring.stream_daily_top_tracks, files_per_batch=1)
    assert_results_equal(
        charts, run_sql(feed.data_dir, monitoring_sql.DAILY_CHARTS_SQL)
    )
    late_sql = """SELECT DISTINCT * FROM play_feed
              WHERE user_id NOT NULL AND track_id NOT NULL AND received_at > played_at + INTERVAL 24 HOURS"""
    assert_results_equal(
        VersionedTables(spark, f"{feed.out_dir}/set_aside").read("late_plays"),
        run_sql(feed.data_dir, late_sql),
    )


def test_daily_hit_rates(feed):
    _, rates = feed.run(monitoring.stream_daily_hit_rate, files_per_batch=1)
    assert_results_equal(
        rates, run_sql(feed.data_dir, monitoring_sql.DAILY_HIT_RATES_SQL)
    )


def test_feed_merge_is_incremental_and_idempotent(spark, feed):
    _, counts = feed.run(merge_feed_into_counts)
    assert_results_equal(counts, run_sql(feed.data_dir, MERGED_COUNTS_SQL))
    assert_results_equal(
        merge_feed_into_counts(spark, feed.data_dir, feed.out_dir), counts
    )
    null_keys_sql = (
        "SELECT DISTINCT * FROM play_feed WHERE user_id IS NULL OR track_id IS NULL"
    )
    assert_results_equal(
        VersionedTables(spark, feed.out_dir).read("set_aside"),
        run_sql(feed.data_dir, null_keys_sql),
    )


def test_new_users_get_stable_sequential_ids(feed):
    feed.events.sort(key=lambda event: event[1] == "new 2")
    initial_rows, final_df = feed.run(
        ingest.stream_extend_user_dictionary, files_per_batch=1
    )
    rows = to_sorted_rows(final_df)
    existing_ids = dict(select(feed.data_dir, "FROM user_index"))
    assert set(initial_rows) < set(rows)
    assert {user: u_id for user, u_id, is_new in rows if not is_new} == existing_ids
    added = [(u_id, user) for user, u_id, is_new in rows if is_new]
    assert sorted(user for _, user in added) == sorted(
        {event[1] for event in feed.events} - {None, *existing_ids}
    )
    assert [u_id - max(existing_ids.values()) for u_id, _ in sorted(added)] == list(
        range(1, len(added) + 1)
    )


def test_refreshed_vectors_reflect_all_plays(feed, either_plan):
    _, result = feed.run(learning.stream_refresh_user_vectors, files_per_batch=1)
    tracks = load_factors(feed.data_dir, "tracks")
    streamed_plays, historical_plays = (
        [
            row
            for row in select(feed.data_dir, sql)
            if row[0] is not None and row[1] in tracks
        ]
        for sql in (
            "SELECT user_id, t_id, 1 FROM events JOIN track_index USING (track_id)",
            "SELECT user_id, t_id, count FROM observed JOIN track_index USING (track_id)",
        )
    )
    active_users = {user for user, _, _ in streamed_plays}
    matrix = Matrix.of(
        streamed_plays + [row for row in historical_plays if row[0] in active_users],
        tracks=tracks,
    )
    users, n_tracks, vectors = zip(*sorted(to_sorted_rows(result)), strict=True)
    assert list(users) == matrix.users and list(n_tracks) == list(
        (matrix.weights > 0).sum(axis=1)
    )
    assert_rows_close(
        np.array(vectors),
        solve_least_squares(matrix.weights, stack_vectors(tracks, tracks), 40),
        1e-7,
    )


def test_plays_are_scored_by_model_active_when_received(spark, feed):
    feed.events.sort(key=lambda event: event[4])
    _, result = feed.run(learning.stream_retrain_and_serve, rank=2)
    store = ModelStore(spark, f"{feed.out_dir}/models")
    retrain_dates = {
        "retrained_2024-03-11": date(2024, 3, 11),
        "retrained_2024-03-18": date(2024, 3, 18),
    }
    assert (
        store.names() == list(retrain_dates)
        and store.in_service() == "retrained_2024-03-18"
    )
    for name, cutoff in retrain_dates.items():
        training_pairs_sql = f"""SELECT u_id, t_id FROM pairs UNION SELECT u_id, t_id FROM events
                         JOIN user_index USING (user_id) JOIN track_index USING (track_id)
                         WHERE received_at < '{cutoff} 00:00:00+00'"""
        assert store.record(name)["n_pairs"] == len(
            select(feed.data_dir, training_pairs_sql)
        )

    vectors = {
        row[:3]: np.array(row[3])
        for row in to_sorted_rows(store.load(*retrain_dates).stacked())
    }
    for side in ("user", "track"):
        vectors |= {
            ("als_0_40_21", side, entity_id): v
            for entity_id, v in load_factors(feed.data_dir, f"{side}s").items()
        }
    received_dates = {event[0]: event[4].date() for event in feed.events}
    plays = result.collect()
    assert sorted(play.event_id for play in plays) == sorted(received_dates)
    for play in plays:
        available_models = [
            name
            for name, cutoff in retrain_dates.items()
            if cutoff <= received_dates[play.event_id]
        ]
        name = max(available_models, default="als_0_40_21")
        user = vectors.get((name, "user", play.u_id))
        track = vectors.get((name, "track", play.t_id))
        assert play.model_name == name
        assert play.score == (
            None if user is None or track is None else pytest.approx(user @ track)
        )


def test_later_batches_do_not_reread_training_data(spark, feed):
    for file_index in range(2):
        feed.deliver(file_index)
    learning.stream_refresh_user_vectors(spark, feed.data_dir, feed.out_dir)
    feed.deliver(2)
    expected = learning.stream_refresh_user_vectors(spark, feed.data_dir).toArrow()
    for path in [
        feed.folder / "data/plays_train.parquet",
        *feed.folder.glob("out/training_counts-*/*.parquet"),
    ]:
        path.write_bytes(b"made unreadable for the test")
    assert_results_equal(
        learning.stream_refresh_user_vectors(spark, feed.data_dir, feed.out_dir),
        expected,
        1e-6,
    )


def test_users_in_same_state_bucket_keep_separate_counts(spark, feed, monkeypatch):
    monkeypatch.setattr("tunefold.streaming.histories._MIN_BUCKETS", 2)
    for file_index in range(2):
        feed.deliver(file_index)
        actual = learning.stream_refresh_user_vectors(
            spark, feed.data_dir, feed.out_dir
        )
        monkeypatch.setattr("tunefold.streaming.histories._MIN_BUCKETS", 1 << 30)
    assert_results_equal(
        actual, learning.stream_refresh_user_vectors(spark, feed.data_dir), 1e-6
    )
    assert spark.read.format("statestore").load(f"{feed.out_dir}/_stream").count() == 2


def test_weekly_retraining_is_independent_of_batching(spark, tmp_path, monkeypatch):
    # Use a single iteration to keep the 18 fits (nine per run) fast.
    monkeypatch.setattr(learning, "ModelSpec", partial(ModelSpec, iterations=1))
    mondays = [
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(weeks=week) for week in range(10)
    ]
    events = [
        (n, "abc"[n % 3], "xyzw"[n % 4], None, mondays[n // 5]) for n in range(50)
    ]
    tables = {
        "play_feed": None,
        "plays_train": [("a", "x", 3), ("b", "y", 1)],
        "user_index": list(zip("abc", range(3))),
        "track_index": list(zip("xyzw", range(4))),
    }
    single_file_dir, weekly_dir = (
        write_tables(tmp_path / name, **tables) for name in ("whole", "weekly")
    )

    def run(data_dir: str):
        return learning.stream_retrain_and_serve(
            spark, data_dir, f"{data_dir}/out", rank=2, reg=1, files_per_batch=1
        )

    write_rows(tmp_path / "whole/play_feed.parquet", "play_feed", events)
    for week in range(10):
        write_rows(
            path := tmp_path / f"weekly/play_feed.parquet/{week}.parquet",
            "play_feed",
            events[5 * week :][:5],
        )
        os.utime(path, (1e9 + week, 1e9 + week))
        if week == 4:
            run(weekly_dir)
    assert_results_equal(run(weekly_dir), run(single_file_dir), 1e-5)
    names = [f"retrained_{monday.date()}" for monday in mondays[1:]]
    stores = [
        ModelStore(spark, f"{data_dir}/out/models")
        for data_dir in (single_file_dir, weekly_dir)
    ]
    assert [store.service_history() for store in stores] == [names, names]
    assert_results_equal(*(store.load(*names).stacked() for store in stores), 1e-5)


def test_stream_restores_session_conf_and_stops_queries(spark, awkward_dir):
    original_conf = spark.conf.getAll
    ingest.stream_play_counts(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_missing_feed_column_raises_schema_error(spark, tmp_path):
    write_rows(tmp_path / "play_feed.parquet", "plays_train", [("U", "T", 1)])
    with pytest.raises(SchemaError, match="event_id"):
        ingest.stream_play_counts(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_extend_user_dictionary,
        learning.stream_refresh_user_vectors,
        learning.stream_retrain_and_serve,
    ],
)
def test_empty_feed_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
