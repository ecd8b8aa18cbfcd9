"""Output locations for the scalers, models and reports of the built-in queries, which take no output path."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

from downdraft.plans.staging import shared_folder

logger = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.downdraft.outputDir"


def resolve_output_folder(spark: SparkSession, name: str) -> str:
    """Return the persistent path for ``name`` under ``OUTPUT_SETTING``, or a unique shared-folder path if unset."""
    if root := spark.conf.get(OUTPUT_SETTING, None):
        path = f"{root.rstrip('/')}/{name}"
        logger.info("%s keeps its outputs in %s", name, path)
    else:
        path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
        logger.warning(
            "%s is not set, so %s keeps its outputs in %s", OUTPUT_SETTING, name, path
        )
    return path
