"""Tests for dictionary encoding, row numbering and the lookup join."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests.support import (
    SHUFFLE_ONLY_CONF,
    assert_results_equal,
    to_sorted_rows,
    override_spark_conf,
)
from tunefold.operators.encoding import encode_ids, fit_dictionaries, fit_dictionary
from tunefold.operators.joins import lookup_join
from tunefold.operators.numbering import (
    add_row_numbers,
    add_row_numbers_and_cumulative_share,
)
from tunefold.operators.ratings import add_log_count
from tunefold.operators.sampling import sample_rows
from tunefold.runtime import create_small_df
from tunefold.sources.dataset import Dataset

PLAYS_SCHEMA = "user_id string, track_id string, count bigint"


def test_ids_are_ordered_by_frequency_then_code_point(spark):
    keys = create_small_df(
        spark,
        [(key,) for key in ("b", "b", "c", "a", "U10", "U2", None, "")],
        "key string",
    )
    ids = dict(row[:2] for row in fit_dictionary(keys, "key", "id").collect())
    assert ids == {"b": 0, "": 1, "U10": 2, "U2": 3, "a": 4, "c": 5}


def test_extra_keys_get_the_last_ids(spark):
    keys, extra_keys = (
        create_small_df(spark, [(key,) for key in text], "key string")
        for text in ("cbc", "aaab")
    )
    assert to_sorted_rows(fit_dictionary(keys, "key", "id", also=extra_keys)) == [
        ("a", 2, 0),
        ("b", 1, 1),
        ("c", 0, 2),
    ]


def test_ids_match_mllib_string_indexer(spark, medium_dir, either_plan):
    plays = Dataset(spark, medium_dir).plays("train")
    labels = StringIndexer(inputCol="user_id", outputCol="u_id").fit(plays).labels
    dictionary = fit_dictionary(plays.repartition(5), "user_id", "u_id")
    assert sorted((row.u_id, row.user_id) for row in dictionary.collect()) == list(
        enumerate(labels)
    )


def test_unknown_key_handling_modes(spark):
    known_plays = create_small_df(
        spark, [("ann", "s1", 5), ("ann", "s2", 1), ("bob", "s1", 3)], PLAYS_SCHEMA
    )
    plays = create_small_df(
        spark, [("bob", "s2", None), ("Bob", "s1", 1), ("ann", None, 2)], PLAYS_SCHEMA
    )
    dictionaries = fit_dictionaries(known_plays, known_plays)

    def get_encoded_ids(on_unknown):
        return [
            row[3:]
            for row in to_sorted_rows(encode_ids(plays, dictionaries, on_unknown))
        ]

    assert get_encoded_ids("skip") == [(1, 1)]
    assert get_encoded_ids("keep") == [(2, 0), (0, 2), (1, 1)]
    assert get_encoded_ids("null") == [(None, 0), (0, None), (1, 1)]
    assert encode_ids(known_plays, dictionaries).count() == 3
    with pytest.raises(PySparkException, match="cannot encode"):
        encode_ids(plays, dictionaries).count()
    with pytest.raises(ValueError):
        get_encoded_ids("guess")


def test_row_numbers_are_consecutive_across_partitions_and_restart_per_group(spark):
    df = spark.range(5000).select(
        "id", F.when(F.col("id") % 10 < 9, "big").otherwise("small").alias("group")
    )
    with override_spark_conf(spark, SHUFFLE_ONLY_CONF):
        numbered = add_row_numbers(
            df, [F.desc("id")], "n", within=["group"], size_as="size"
        )
        assert numbered.rdd.getNumPartitions() > 1
    for group, size in (("big", 4500), ("small", 500)):
        group_rows = sorted(
            (row for row in numbered.collect() if row.group == group), reverse=True
        )
        assert [(row.n, row.size) for row in group_rows] == [
            (row_number, size) for row_number in range(1, size + 1)
        ]


def test_cumulative_share_is_null_when_total_is_zero(spark):
    df = spark.range(3).withColumn("value", F.lit(0))
    assert to_sorted_rows(
        add_row_numbers_and_cumulative_share(df, ["id"], "n", "value", "share")
    )[-1] == (2, 0, 3, None)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_keys_across_partitions_without_changing_result(
    spark, how
):
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    df = spark.range(60_000, numPartitions=40).select(key.alias("key"))
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with override_spark_conf(
        spark,
        SHUFFLE_ONLY_CONF
        | {"spark.tunefold.hotKeyRows": "500", "spark.sql.shuffle.partitions": "20"},
    ):
        joined = lookup_join(df, lookup_df, "key", how)
        partition_sizes = Counter(
            row[0] for row in joined.select(F.spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < partition_sizes.total() / 6
        assert_results_equal(joined, df.join(lookup_df, "key", how))


def test_sampling_by_key_keeps_full_histories_regardless_of_partitioning(
    spark, small_dir
):
    plays = Dataset(spark, small_dir).plays("train")
    sample = sample_rows(plays, 0.3, 1, by=["user_id"])
    users = {row.user_id for row in sample.collect()}
    assert 20 < len(users) < 75
    assert to_sorted_rows(sample) == [
        row for row in to_sorted_rows(plays) if row[0] in users
    ]
    assert_results_equal(
        sample_rows(plays.repartition(7), 0.3, 1, by=["user_id"]), sample
    )


def test_add_log_count_rejects_offset_that_zeroes_single_plays(spark):
    with pytest.raises(ValueError):
        add_log_count(create_small_df(spark, [], PLAYS_SCHEMA), offset=0)
