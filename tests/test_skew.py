"""Hot keys: detection, and the salted join against the plain join on a skewed frame."""

import pytest
from pyspark.sql import functions as F

from salescope.operators.enrich import hot_keys, join_keyed_table, salted_left_join
from salescope.sources.sinks import write_keyed_table
from salescope.sources.tables import scan_table
from tests.test_plans import plan_text


def _skewed(spark):
    # Made-up lines: key 1 holds most rows, keys 2..50 a few each, one NULL key, one key (99)
    # missing from the master.
    lines = spark.range(0, 6000).select(
        F.when(F.col("id") < 4000, F.lit(1)).otherwise(F.col("id") % 49 + 2).cast("long").alias("k"),
        F.col("id").alias("line"),
    )
    extra = spark.createDataFrame([(None, 10_000), (99, 10_001)], "k bigint, line long")
    master = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), *[(k, f"m{k}") for k in range(3, 51)]], "mk bigint, attr string"
    )
    return lines.unionByName(extra), master


def test_hot_keys_finds_only_the_heavy_key(spark):
    lines, _ = _skewed(spark)
    assert [tuple(r) for r in hot_keys(lines, "k", share=0.1).collect()] == [(1, 7)]
    assert hot_keys(lines, "k", share=0.9).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.01])
def test_salted_join_equals_plain_join(spark, share):
    lines, master = _skewed(spark)
    plain = lines.join(master, lines["k"] == master["mk"], "left").drop("mk")
    salted = salted_left_join(lines, master, "k", "mk", share=share)
    assert sorted(salted.columns) == sorted(plain.columns)
    assert salted.count() == plain.count() == 4000 * 2 + 2000 + 2
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_keyed_table_is_joined_without_being_shuffled(spark, tmp_path):
    lines, master = _skewed(spark)
    once = master.where("attr <> 'b'")
    table = write_keyed_table(once, "salescope_keyed_probe", str(tmp_path / "t"), ["mk"], buckets=8)
    assert table.schema == once.schema
    joined = join_keyed_table(lines, table, "k", "mk", {"found": "attr"}, share=0.1)
    plain = lines.join(once, lines["k"] == once["mk"], "left").select("k", "line", F.col("attr").alias("found"))
    assert joined.count() == 6002 and joined.exceptAll(plain).isEmpty()

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_text(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    shuffled_by = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert shuffled_by and not any("_k_table" in line or "mk#" in line for line in shuffled_by)


def test_scan_table_reads_catalog_names(spark):
    spark.range(3).createOrReplaceTempView("salescope_scan_probe")
    assert scan_table(spark, "salescope_scan_probe").count() == 3
