"""Tests for the reads and writes performed by a feed merge. All keys and plays are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_results_equal, run_sql, override_spark_conf
from tests.tables import write_rows, write_tables
from tunefold.limits import HOT_KEY_ROWS, MAX_LOOKUP_BYTES
from tunefold.operators import joins
from tunefold.plans import preparation
from tunefold.plans.preparation import merge_feed_into_counts
from tunefold.plans.preparation_sql import MERGED_COUNTS_SQL
from tunefold.sources.versioned import VersionedTables

PLAYS = [(f"U{user}", f"T{track}", 2) for user in range(2000) for track in range(3)]
EDGE_CASE_PLAYS = [
    (None, "T0", 1),
    ("U0", None, 1),
    ("U0", "T0", 2),
    ("U0", "T3", 0),
    ("U1", "T3", None),
    ("", "", -1),
]


def events(start_id: int, n_events: int, user: str | None = None) -> list[tuple]:
    """Generate play events for both existing and new user-track pairs."""
    return [
        (n, user or f"U{n % 701}", f"T{n % 5}", None, 0)
        for n in range(start_id, start_id + n_events)
    ]


@pytest.fixture(autouse=True)
def counts_too_large_to_broadcast(spark):
    with override_spark_conf(
        spark, {MAX_LOOKUP_BYTES.setting: "5000", HOT_KEY_ROWS.setting: "200"}
    ):
        yield


@pytest.mark.parametrize("n_events", [10, 1000])
def test_merge_samples_plays_once_and_never_samples_stored_counts(
    spark, tmp_path, monkeypatch, n_events
):
    original_sampled_sizes = joins._sampled_sizes
    sampled_files = []

    def spy_sampled_sizes(df, keys):
        sampled_files.extend(path.rpartition("/")[2] for path in df.inputFiles())
        return original_sampled_sizes(df, keys)

    monkeypatch.setattr(joins, "_sampled_sizes", spy_sampled_sizes)
    data_dir = write_tables(
        tmp_path, plays_train=PLAYS, play_feed=events(0, n_events, "U0")
    )
    assert_results_equal(
        merge_feed_into_counts(spark, data_dir), run_sql(data_dir, MERGED_COUNTS_SQL)
    )
    assert sampled_files == ["plays_train.parquet"]


def test_counts_are_read_in_single_scan_after_large_merge(spark, tmp_path, capsys):
    merge_feed_into_counts(
        spark, write_tables(tmp_path, plays_train=PLAYS, play_feed=events(0, 1000))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_only_large_feed_batch_rewrites_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", plays_train=PLAYS + EDGE_CASE_PLAYS, play_feed=None
    )
    out_dir = tmp_path / "out"
    for batch_id, n_events in enumerate([10, 1000, 400], 1):
        edge_cases = [
            (-batch_id, None, "T0", None, 0),
            (-10 - batch_id, "U0", None, None, 0),
            (-20 - batch_id, "", "", None, 0),
        ]
        rows = events(batch_id * 1000, n_events) + events(1000, 3) + edge_cases * 2
        write_rows(
            tmp_path / f"data/play_feed.parquet/part-{batch_id}.parquet",
            "play_feed",
            rows,
        )
        expected = run_sql(data_dir, MERGED_COUNTS_SQL)
        assert_results_equal(
            merge_feed_into_counts(spark, data_dir, str(out_dir)), expected
        )
        n_written = pq.read_table(*out_dir.glob(f"counts/v{batch_id}-*")).num_rows
        assert n_written == (expected.num_rows if n_events == 1000 else n_events + 1)
        assert (
            VersionedTables(spark, str(out_dir)).read("set_aside").count()
            == 2 * batch_id
        )


@pytest.mark.parametrize(
    ("plays", "feed_user", "by_user"),
    [
        ([], None, True),
        ([], "busy", False),
        ([("busy", f"T{track}", 1) for track in range(1500)], None, False),
        ([("busy", "T0", 1)] * 1500, None, True),
    ],
)
def test_merge_partitions_by_user_unless_skewed(
    spark, tmp_path, monkeypatch, plays, feed_user, by_user
):
    shuffled_by_user = []

    def spy_clustered(df, *args):
        shuffled_by_user.append((result := joins.clustered(df, *args)) is not df)
        return result

    monkeypatch.setattr(preparation, "clustered", spy_clustered)
    data_dir = write_tables(
        tmp_path, plays_train=PLAYS + plays, play_feed=events(0, 1000, feed_user)
    )
    assert_results_equal(
        merge_feed_into_counts(spark, data_dir), run_sql(data_dir, MERGED_COUNTS_SQL)
    )
    assert shuffled_by_user == [by_user]
