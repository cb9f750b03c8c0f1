import pytest
from pyspark.sql import functions as F

from scoreatlas.llm import skew
from tests.llm.corpus import get_query_plan, collect_tuples


@pytest.fixture
def one_hot_key(spark):
    return spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 100) AS key", "xxhash64(id) AS draw"
    )


def test_hot_key_is_ranked_in_small_salt_buckets(one_hot_key):
    bucket_counts_df = skew.count_salt_buckets(one_hot_key, "key")
    assert bucket_counts_df.agg(F.max("n_rows")).first()[0] < 100
    hot_key_rows = sorted(
        collect_tuples(
            skew.rank_by_hash(one_hot_key, "key", bucket_counts_df).filter("key = -1"),
            "draw",
            "rank",
        )
    )
    assert [rank for _, rank in hot_key_rows] == list(range(1000))


@pytest.mark.parametrize("limit", [0, skew.BROADCAST_BYTES])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, one_hot_key, limit, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    lookup_df = spark.range(-1, 50).selectExpr("id AS key", "2 * id AS value")
    joined_df = skew.join_lookup(one_hot_key, lookup_df, "key", F.col("draw"), "left")
    assert ("lane" in get_query_plan(joined_df, capsys)) == (limit == 0)
    assert sorted(collect_tuples(joined_df, "id", "value")) == sorted(
        collect_tuples(one_hot_key.join(lookup_df, "key", "left"), "id", "value")
    )
