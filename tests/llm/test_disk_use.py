from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from downdraft.llm.disk_use import SHUFFLE_CLEANUP_SETTING, stage_with_cleanup
from downdraft.plans.staging import stage


def test_deletes_intermediate_files_and_restores_config(spark):
    intermediate_files = []

    def build():
        intermediate_df = stage(spark.range(10))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id < 3")

    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    assert stage_with_cleanup(spark, build).count() == 3
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
