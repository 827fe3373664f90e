"""Physical plans: work stays in the JVM, filters reach the scan, dedup and
top-k combine before they shuffle."""

import pytest

from tabledirs import tables_dir
from lakeshore.session import prepare
from lakeshore import queries as Q

SF = tables_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_is_pushed_to_the_scan(spark):
    text = plan(Q.sales_increment(spark, SF))
    assert "PushedFilters: [IsNotNull(ingestion_time), GreaterThan(ingestion_time," in text


def scanned_columns(text: str, table: str) -> set[str]:
    out = set()
    for line in text.splitlines():
        if "FileScan parquet [" in line and f"/{table}.parquet" in line:
            cols = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
            out |= {c.split("#")[0] for c in cols.split(",")}
    return out


def test_columns_are_pruned_at_the_scan(spark):
    cols = scanned_columns(plan(Q.yearly_sales(spark, SF)), "bronze_sales")
    assert cols == {"order_id", "customer_id", "product_id", "store_id", "order_amount",
                    "order_timestamp", "ingestion_time", "ingest_seq"}
    dims = scanned_columns(plan(Q.new_customers_by_month(spark, SF)), "bronze_customers")
    assert "source_file" not in dims and dims


def test_dedup_aggregates_before_the_shuffle(spark):
    text = plan(Q.latest_order_versions(spark, SF))
    partial = text.find("partial_max_by")
    exchange = text.rfind("Exchange hashpartitioning")
    assert partial != -1 and exchange != -1 and partial > exchange


def test_top_k_is_a_per_partition_top_k(spark):
    text = plan(Q.top_customers(spark, SF))
    assert "TakeOrderedAndProject" in text


def test_top_k_never_shuffles_the_dimension(spark):
    # Without automatic broadcasts, only the k ranked rows may travel.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(Q.top_customers(spark, SF))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_a_grouped_union_is_shuffled_by_itself(spark):
    """Otherwise a join relies on a partitioning that the union can lose while it runs."""
    prepare(spark)
    a, b = (spark.range(n).selectExpr("id % 7 AS k").groupBy("k").count() for n in (10, 20))
    plan = a.unionAll(b).groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("Union")


def test_a_large_shuffle_gets_more_tasks_than_the_session_names(spark):
    """Otherwise each task's share, and the memory to sort it, grow with the input."""
    prepare(spark)
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        groups = spark.range(100_000).selectExpr("7 * id AS k").groupBy("k").count()
        assert groups.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for key in small:
            spark.conf.unset(key)


def test_listing_many_folders_takes_few_tasks(spark, lake_root):
    prepare(spark)
    context = spark.sparkContext
    folders = 3 * context.defaultParallelism + 40
    spark.range(folders).selectExpr("id", "id AS file").write.partitionBy("file").parquet(lake_root)
    context.setJobGroup(lake_root, "listing")
    try:
        assert spark.read.schema("id bigint").parquet(lake_root).columns == ["id", "file"]
        status = context.statusTracker()
        tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup(lake_root)
                 for stage in status.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 2 * context.defaultParallelism
