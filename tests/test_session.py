from cdrkit.session import MB, cluster_conf


def test_cluster_conf_scales_partitions():
    big = cluster_conf(100 * (1 << 40), total_cores=4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 * MB)
    small = cluster_conf(10 * MB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
