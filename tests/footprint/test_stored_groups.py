"""Checkpointing groups does not affect other queries in the same session."""

from recfeat import workspace


def test_aqe_stays_enabled_during_concurrent_group_checkpoints(
    spark, configure, monkeypatch
):
    configure(workspace.ADAPTIVE_SETTING, "true")
    df = spark.range(100).selectExpr("id", "int(id % 5) AS shard")
    aqe_values = []
    original_checkpoint = type(df).checkpoint

    def checkpoint_spy(self):
        aqe_values.append(spark.conf.get(workspace.ADAPTIVE_SETTING))
        return original_checkpoint(self)

    monkeypatch.setattr(type(df), "checkpoint", checkpoint_spy)
    workspace.checkpoint_groups(df, "shard", 5)
    assert aqe_values == ["true"]
    workspace.run_concurrently(
        spark, *[lambda: workspace.checkpoint_groups(df, "shard", 5)] * 6
    )
    assert spark.conf.get(workspace.ADAPTIVE_SETTING) == "true"
