"""Session settings: the recommended configuration and its overrides."""

from __future__ import annotations

from certlake.session import RECOMMENDED_CONF, configure


class _Builder:
    """Records the settings a session builder would receive."""

    def __init__(self):
        self.settings = {}

    def config(self, key, value):
        self.settings[key] = value
        return self


def test_configure_applies_settings_and_overrides():
    builder = configure(_Builder(), **{"spark.sql.shuffle.partitions": "64"})
    assert builder.settings["spark.sql.adaptive.enabled"] == "true"
    assert builder.settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert builder.settings["spark.sql.shuffle.partitions"] == "64"
    assert set(RECOMMENDED_CONF) <= set(builder.settings)


def test_checkpoint_folder_comes_from_the_session(spark):
    from certlake.session import checkpoint_dir, stage_dir

    folder = checkpoint_dir(spark)
    assert folder.rstrip("/").endswith(spark.sparkContext.getCheckpointDir().rstrip("/").split("/")[-1])
    assert stage_dir(spark).startswith(folder)
