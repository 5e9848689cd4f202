"""Joins on frequent keys and connected components."""

from changewatch.llm.common import components, join_spread


def test_frequent_keys_are_dealt_over_tasks(spark):
    rows = spark.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")
    counts = rows.groupBy("key").count().withColumnRenamed("count", "n")
    lookup = counts.where("key <> 1").selectExpr("key", "-key as value")
    joined = join_spread(rows, lookup, counts, ["key"], "id", 9_000)
    assert joined.columns == ["key", "id", "value"]
    assert sorted(map(tuple, joined.collect())) == sorted((key, i, -key) for i in range(9_000) if i != 1 for key in [i if i % 3 else 0])
    hot = joined.where("key = 0").selectExpr("spark_partition_id() as task").distinct()
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert hot.count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_components_of_stars_and_chains(spark):
    star = [(500, i) for i in range(1_000) if i != 500]
    chain = [(i, i + 1) for i in range(2_000, 2_040)]
    links = spark.createDataFrame([*star, *chain, (7, None), (3_000, 3_000)], "a long, b long")
    found = {row.node: row.component for row in components(links).collect()}
    assert found == {**dict.fromkeys(range(1_000), 0), **dict.fromkeys(range(2_000, 2_041), 2_000)}
