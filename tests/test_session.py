from ledgerflow.session import sized_shuffles, stage_table, work_root
from ledgerflow.sources import tables


def test_sized_shuffles_restores_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with sized_shuffles(spark, 1_000) as n:
        assert n == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with sized_shuffles(spark, 10**12) as n:
        assert n == int(before)
    with sized_shuffles(spark, 10, at_least=3) as n:
        assert n == min(3, int(before))


def test_small_scan_is_spread(spark, sf_small):
    m = tables.request_messages(spark, sf_small)
    assert m.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert m.count() == tables.read_table(spark, sf_small, "request_messages").count()


def test_stage_table_round_trip(spark, sf_small):
    led = tables.transfer_ledger(spark, sf_small)
    staged = stage_table(led, "test-stage")
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, led.collect()))
    assert work_root(spark)


def test_staged_tables_are_compressed_well(spark):
    import glob

    import pyarrow.parquet as pq
    from ledgerflow.session import new_work_dir, store_table
    path = f"{new_work_dir(spark, 'compressed')}/t"
    assert store_table(spark.range(5), path).count() == 5
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")]
    assert {m.row_group(0).column(0).compression for m in files if m.num_row_groups} == {"ZSTD"}
