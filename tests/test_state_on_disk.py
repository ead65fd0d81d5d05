from monthcast.streaming.sources import state_on_disk


def test_state_on_disk_restores_the_settings(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    with state_on_disk(spark):
        assert "RocksDB" in spark.conf.get(key)
    assert spark.conf.get(key) == before
