from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from mealmart.operators import skew
from mealmart.operators.frames import MissingInputError, fill_numeric_nulls
from mealmart.operators.histogram import histogram
from mealmart.operators.merge import prune_by_batch_keys, update_rows, with_defaults
from mealmart.operators.ranking import exact_median, with_rank, with_row_number
from mealmart.operators.skew import deduplicate_partitioned_by, find_hot_keys, skew_join
from mealmart.schema import CUSTOMERS, MENUS
from mealmart.session import materialize
from tests.support import collect_by_key, make_df, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed fact table and a lookup table.

    A third of the fact rows have key 7, and a fifth of the rest have a null key.
    Keys of 900 and above have no match in the lookup table.
    """
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 1000 END AS key"
    facts = spark.range(30_000).selectExpr("id", key_expr)
    return facts, spark.range(900).selectExpr("id AS key", "id * 2 AS detail")


def test_finds_hot_keys(skewed):
    assert find_hot_keys(skewed[0], "key") == [7, None]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(skewed, large_tables, how):
    facts, lookup = skewed
    salted = skew_join(facts, lookup, "key", how, spread_by=["id"])
    assert Counter(salted.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


@pytest.mark.parametrize("kept", ["true", "key != 7"])
def test_skew_join_uses_requested_partition_count(skewed, large_tables, kept):
    facts, lookup = skewed[0].filter(kept), skewed[1]
    joined = skew_join(facts, lookup, "key", spread_by=["id"], tasks=13)
    assert len(set(values(joined.select(spark_partition_id())))) == 13
    assert Counter(joined.collect()) == Counter(facts.join(lookup, "key").collect())


def test_skew_join_salts_only_when_full_composite_key_is_hot(
    spark, skewed, large_tables, capsys
):
    facts, _ = skewed
    skew_join(
        facts, facts.withColumn("x", lit(1)), ["key", "id"], spread_by=["id"]
    ).explain()
    assert "explode" not in capsys.readouterr().out

    composite_facts = facts.withColumn("half", col("id") % 2)
    lookup = composite_facts.groupBy("key", "half").count()
    salted = skew_join(
        composite_facts, lookup, ["key", "half"], "left", spread_by=["id"]
    )
    salted.explain()
    assert "explode" in capsys.readouterr().out
    assert Counter(values(salted)) == Counter(
        values(composite_facts.join(lookup, ["key", "half"], "left"))
    )


@pytest.mark.parametrize("key", [["id"], ["key"], ["key", "half"]])
def test_find_duplicate_keys_counts_hot_null_and_rare_keys(skewed, either_size, key):
    facts = skewed[0].withColumn("half", col("id") % 2)
    counts = Counter(map(tuple, facts.select(*key).collect()))
    expected = [(*value, count) for value, count in counts.items() if count > 1]
    assert Counter(values(skew.find_duplicate_keys(facts, key))) == Counter(expected)


def test_skew_join_deduplication_preserves_distinct_rows(skewed, large_tables):
    facts, lookup = skewed
    joined = skew_join(
        facts.union(facts), lookup, "key", "left", spread_by=["id"], merge_copies=True
    )
    row_counts = Counter(joined.collect())
    assert set(row_counts) == set(facts.join(lookup, "key", "left").collect())
    assert {count for row, count in row_counts.items() if row.key == 7} == {1}


@pytest.mark.parametrize(("column", "shuffles"), [("id", 1), ("key", 2)])
def test_deduplication_shares_group_by_shuffle_unless_key_is_hot(
    skewed, large_tables, capsys, column, shuffles
):
    facts, _ = skewed
    counts = (
        deduplicate_partitioned_by(materialize(facts.union(facts)), column)
        .groupBy(column)
        .count()
    )
    counts.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert set(values(counts)) == set(values(facts.groupBy(column).count()))


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed, large_tables):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = skew_join(*skewed, "key", "left", spread_by=["id"])
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_row_numbers_are_consecutive_for_ids_beyond_double_precision(
    spark, either_size
):
    ids = [2**62 + offset for offset in range(300)] + random.Random(1).sample(
        range(-999, 999), 700
    )
    numbered = with_row_number(make_df(spark, "id long", ids).repartition(5), "id", "n")
    assert collect_by_key(numbered, "id", "n") == {
        key: n for n, key in enumerate(sorted(ids), start=1)
    }


def test_rank_handles_heavily_tied_scores(spark, either_size):
    rng = random.Random(2)
    scores = [0 if rng.random() < 0.4 else rng.randint(-50, 200) for _ in range(1500)]
    df = make_df(spark, "id long, score long", list(enumerate(scores)))
    ranked = with_rank(df, col("score"), "rank", key="id")
    expected = {
        n: 1 + sum(other > score for other in scores) for n, score in enumerate(scores)
    }
    assert collect_by_key(ranked, "id", "rank") == expected


@pytest.mark.parametrize(
    "numbers", [[1, 2, 3, 10], [5], [4, 4, 4, 9], [1, 1, 8, 8], [3, -1, 2]]
)
def test_exact_median(spark, numbers):
    assert exact_median(
        make_df(spark, "x long", [*numbers, None]), "x"
    ) == statistics.median(numbers)


def test_exact_median_returns_none_for_all_null_column(spark):
    assert exact_median(make_df(spark, "x long", [None]), "x") is None


def test_histogram_bin_edges(spark):
    bins = histogram(make_df(spark, "x long", [-3, -1, 0, 0, 6, None]), "x", 3)
    assert values(bins) == [(0, -3.0, 0.0, 2), (1, 0.0, 3.0, 2), (2, 3.0, 6.0, 1)]


def test_histogram_handles_constant_and_all_null_columns(spark):
    constant_bins = histogram(make_df(spark, "x long", [4, 4]), "x", 2)
    assert values(constant_bins) == [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 2)]
    assert values(histogram(make_df(spark, "x long", [None]), "x", 2)) == []


def test_update_rows_assigns_nulls_and_reads_pre_update_values(spark):
    df = make_df(spark, "id long, a int, b int", [(1, 10, 11), (2, 20, 21)])
    changes = make_df(spark, "id long, new int", [(1, None), (3, 5)])
    updated = update_rows(df, changes, ["id"], {"a": col("new"), "b": col("a")})
    assert collect_by_key(updated, "id", "a", "b") == {1: (None, 10), 2: (20, 21)}


def test_defaults_fill_only_omitted_columns(spark):
    now = datetime(2025, 3, 9, 2, 30)
    menus = make_df(
        spark, "menu_id long, restaurant_id long, title string", [(1, 2, "Lunch")]
    )
    assert values(with_defaults(menus, MENUS, now)) == [(1, 2, "Lunch", 1, now)]

    explicit_null = make_df(
        spark, "customer_id long, loyalty_status string", [(1, None)]
    )
    assert values(with_defaults(explicit_null, CUSTOMERS)) == [(1, None, None)]
    with pytest.raises(MissingInputError, match="title"):
        with_defaults(menus.drop("title"), MENUS)


def test_pruning_keeps_all_matches_and_drops_keys_outside_batch_range(
    spark, large_tables
):
    retained_ids = set(
        values(
            prune_by_batch_keys(
                spark.range(100), make_df(spark, "id long", [40, 43]), "id"
            )
        )
    )
    assert {40, 43} <= retained_ids <= {40, 41, 42, 43}
    assert (
        values(
            prune_by_batch_keys(spark.range(100), make_df(spark, "id long", []), "id")
        )
        == []
    )


def test_fill_numeric_nulls_preserves_types_and_string_columns(spark):
    df = make_df(spark, "a int, b decimal(5,4), c string", [(None, None, None)])
    filled = fill_numeric_nulls(df)
    assert filled.dtypes == df.dtypes
    assert values(filled) == [(0, 0, None)]


@pytest.mark.parametrize("ids", [[], [7, -3], [7, 1, 2, 4, None]])
def test_filter_by_ids_handles_small_and_large_id_sets(
    spark, large_tables, monkeypatch, ids
):
    monkeypatch.setattr(skew, "MAX_LISTED_IDS", 2)
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, id % 10 - 3) AS key")
    filtered = skew.filter_by_ids(
        df, make_df(spark, "key long", ids), "key", spread_by=["id"]
    )
    assert sorted(values(filtered)) == [row for row in values(df) if row[1] in ids]
