import pyarrow as pa
from pyspark.sql import functions as F

from dunlin.llm.tables import NARROW_ROWS_PER_FILE, STORE_SETTINGS, store, store_narrow
from tests.support import override_spark_conf


def test_store_limits_arrow_batch_size_and_restores_session_conf(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    original_conf = [spark.conf.get(key) for key in STORE_SETTINGS]
    texts_df = spark.range(0, 200, numPartitions=1).select(
        F.repeat(F.lit("word "), 20_000).alias("text")
    )
    batch_sizes = store(
        texts_df.mapInArrow(measure_batches, "rows long, bytes long")
    ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 200
    assert max(batch.bytes for batch in batch_sizes) < 3 << 20
    assert [spark.conf.get(key) for key in STORE_SETTINGS] == original_conf


def test_store_narrow_preserves_parallelism_and_scales_file_count_with_rows(spark):
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = 8 * num_cores
    df = spark.range(0, 100 * num_tasks, numPartitions=num_tasks).withColumn(
        "task", F.spark_partition_id()
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": str(num_tasks)}):
        tables = [
            store_narrow(df, num_files * NARROW_ROWS_PER_FILE)
            for num_files in (0, 2 * num_cores, num_tasks)
        ]
    assert [len(table.inputFiles()) for table in tables] == [
        num_cores,
        2 * num_cores,
        num_tasks,
    ]
    for table in tables:
        assert sorted(table.collect()) == [
            (row_id, row_id // 100) for row_id in range(100 * num_tasks)
        ]
