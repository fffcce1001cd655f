from tallyhouse.frames import repartition_for_parallelism


def test_repartitions_only_when_cores_would_be_idle(spark):
    n_cores = spark.sparkContext.defaultParallelism
    small_df, medium_df, large_df = (
        spark.range(n_rows, numPartitions=1) for n_rows in (10, 1000 * n_cores, 10**12)
    )
    assert (
        repartition_for_parallelism(small_df, 1024) is small_df
        and repartition_for_parallelism(large_df, 1024) is large_df
    )

    rows = (
        repartition_for_parallelism(medium_df, 1024)
        .selectExpr("id", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in rows}) == n_cores
    assert sorted(row.id for row in rows) == list(range(1000 * n_cores))
