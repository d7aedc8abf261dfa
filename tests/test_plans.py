"""Test the execution properties that let jobs scale to large, skewed data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from gridloom import folders
from gridloom.operators.clustering.kmeans import cluster_means
from gridloom.plans.joins import HotKeys, RepeatedLookupJoin, lookup_join
from gridloom.plans.limits import fits_broadcast
from gridloom.plans.models import collect_model_rows
from gridloom.plans.ranking import top_n_per_group, with_position
from gridloom.plans.scratch import cached, scratch_scope, get_scratch_root, store
from gridloom.queries.inputs import load_assigned_points
from tests.comparison import assert_rows
from tests.settings import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 9000 rows, where a third have key 0 and a few have a null key."""
    return spark.range(9000).selectExpr(
        "id", "nullif(if(id < 3000, 0, id % 500), 7) AS key"
    )


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_assignment_avoids_shuffles_and_python_udfs(spark, data_dir, plan):
    assigned_df = load_assigned_points(spark, data_dir)
    for operator in ("Exchange hash", "NestedLoop", "Cartesian", "Python", "Arrow"):
        assert operator not in plan(assigned_df)
    assert "ReadSchema: struct<x:double,y:double>" in plan(cluster_means(assigned_df))


def test_top_n_applies_group_limit_before_shuffle(skewed, plan):
    plan_before_shuffle = plan(top_n_per_group(skewed, ["key"], "id", 5)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in plan_before_shuffle


@pytest.mark.parametrize(
    ("threshold", "most_rows"), [("24b", 1), ("3KB", 128), ("3m", 2**17)]
)
def test_broadcast_respects_session_threshold(spark, skewed, threshold, most_rows):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(skewed, most_rows)
        assert not fits_broadcast(skewed, most_rows + 1)
        assert not fits_broadcast(skewed, most_rows, payload_bytes=1)


@pytest.mark.usefixtures("huge_models")
def test_oversized_model_is_not_collected(skewed):
    with pytest.raises(ValueError, match="too many things"):
        collect_model_rows(skewed, "things")


@pytest.mark.usefixtures("shuffled")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "string(id) AS name")
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows(lookup_join(skewed, lookup_df, "key", how, rows=400), expected)


@pytest.mark.usefixtures("shuffled")
def test_hot_key_is_spread_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        keys_df = spark.range(500).toDF("key")
        assert get_largest_partition_fraction(skewed.join(keys_df, "key")) > 0.35
        assert (
            get_largest_partition_fraction(
                lookup_join(skewed, keys_df, "key", rows=500)
            )
            < 0.25
        )


@pytest.mark.usefixtures("shuffled")
def test_salting_spreads_duplicate_rows(spark):
    duplicates_df = spark.range(0, 1000, 1, 16).selectExpr("1 AS key")
    assert HotKeys(duplicates_df, ["key"]).split(duplicates_df).distinct().count() > 4


@pytest.mark.usefixtures("shuffled")
def test_salting_is_deterministic_across_task_retries(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    first_attempt_df = skewed.selectExpr("*", "0.3D AS total")
    retry_df = skewed.sortWithinPartitions(desc("id")).selectExpr(
        "*", "0.1D + 0.2D AS total"
    )
    assert hot_keys
    assert_rows(hot_keys.split(retry_df), hot_keys.split(first_attempt_df).collect())


@pytest.mark.usefixtures("shuffled")
def test_repeated_lookup_join_shuffles_large_side_only_once(spark, skewed, plan):
    with RepeatedLookupJoin(skewed, "key") as facts:
        joined_df = facts.join(spark.range(500).toDF("key"), rows=500)
        assert joined_df.count() == skewed.dropna().count()
        plan_above_cache, _ = plan(joined_df).split("InMemoryTableScan", 1)
        assert "SortMergeJoin" in plan_above_cache
        assert "Exchange" not in plan_above_cache and "Sort [" not in plan_above_cache


def test_positions_are_contiguous_across_partitions(spark):
    df = spark.range(1000).selectExpr("-id AS rank").repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(
            with_position(df, ["rank"], "at"), [(-n, 999 - n) for n in range(1000)]
        )


def test_stored_tables_remain_in_scratch_dir_until_replaced_or_scope_exits(
    spark, skewed
):
    with scratch_scope(spark):
        original = store(skewed, keyed="count(key)")
        assert (original.rows, original.metrics) == (9000, {"keyed": 8988})
        assert original.path.startswith(get_scratch_root(spark))
        replacement = original.replace(original.frame.filter("false"))
        assert replacement.rows == 0 and not folders.exists(spark, original.path)
    assert not folders.exists(spark, replacement.path)


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)


def test_only_owned_temp_dirs_can_be_removed(spark, tmp_path):
    with pytest.raises(OSError):
        folders.create_temp_dir(spark, str(tmp_path))
    with pytest.raises(ValueError):
        folders.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cached_does_not_unpersist_already_cached_dataframe(skewed):
    with cached(skewed):
        with cached(skewed):
            pass
        assert skewed.storageLevel.useMemory
    assert not skewed.storageLevel.useMemory
