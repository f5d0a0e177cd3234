from retail_lake.session import lake_conf


def test_lake_conf_enables_adaptive_execution():
    conf = lake_conf(400, "/shared/work")
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "400"
    assert conf["spark.checkpoint.dir"] == "/shared/work"
