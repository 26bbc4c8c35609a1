import pytest
from pyspark.sql import functions as F

from quotelake.llm.census import partition_into_blocks
from quotelake.llm.frames import lookup_join, with_row_index
from tests.llm.support import NO_BROADCASTS, documents
from tests.support import rows, settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(spark, how):
    source = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined = rows(
            lookup_join(source, lookup, ["key"], "id", how), "*", "spark_partition_id()"
        )
    assert [row[:3] for row in joined] == rows(source.join(lookup, "key", how))
    assert len({partition_id for key, _, _, partition_id in joined if key == 0}) > 3


def test_row_index_is_contiguous_across_buckets(spark):
    source = spark.range(600).selectExpr("id % 2 AS key", "id")
    indexed = with_row_index(source, ["key"], F.expr("id DIV 50"), ["id"], "n")
    assert rows(indexed, "id", "n") == [(n, n // 2) for n in range(600)]


@pytest.mark.parametrize(
    "repeated", [(7, "same"), (None, None)], ids=["one_id", "all_null"]
)
def test_heavily_duplicated_row_does_not_skew_block_sizes(spark, repeated):
    docs = documents([repeated] * 1000 + [(n, "own") for n in range(2000)])
    blocks, num_blocks = partition_into_blocks(docs, block_bytes=6700)
    sizes = [size for _, size in rows(blocks.count())]
    assert (len(sizes), sum(sizes)) == (num_blocks, 3000)
    assert max(sizes) < 150
