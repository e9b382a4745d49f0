"""Property tests over small generated tables (Hypothesis), plus helper operators."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from encore.operators.ranking import dense_key_ids, key_ranks

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.text(alphabet="aAbé ", min_size=0, max_size=3), min_size=1, max_size=60))
def test_key_ranks_equal_rank(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.rank for r in key_ranks(df, "key", "rank", partitions=3).collect()}
    expected = {r.key: r.rank for r in df.select(
        "key", F.rank().over(Window.orderBy("key")).alias("rank")).distinct().collect()}
    assert got == expected
    ids = {r.key: r.id for r in dense_key_ids(df, "key", "id", partitions=2).collect()}
    assert sorted(ids.values()) == list(range(len(set(keys))))
