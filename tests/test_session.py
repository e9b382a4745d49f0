from encore.session import cluster_conf, work_root


def test_cluster_conf_sizes_partitions_from_input():
    small = cluster_conf(10 * 2**30, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 192  # three per core beats 10 GiB / 1 GiB
    big = cluster_conf(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_work_root_is_the_configured_folder(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
