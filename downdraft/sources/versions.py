"""Versioned outputs, updated by publishing a new version rather than overwriting in place.

A job writes its files to a new subfolder and then commits a small numbered manifest under ``_versions``,
whose ``folders`` entry points to them. Readers use the latest manifest, so a job that fails midway leaves
the previous version active, and no job ever deletes anything under a path it was given. Each output
supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

from downdraft.sources.filesystem import Folder

Manifest = dict[str, Any]


class VersionLog:
    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._notes = Folder(spark, f"{self.root.path}/_versions")

    def count(self) -> int:
        """Return the latest version number. Versions are contiguous, so exponential search avoids a full listing."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._exists(n),
            )
            - 1
        )

    def latest(self) -> Manifest | None:
        version = self.count()
        return (
            json.loads(self._notes.read_text(_manifest_file_name(version)))
            if version
            else None
        )

    def require_latest(self) -> Manifest:
        manifest = self.latest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been published at {self.root.path}")
        return manifest

    def new_folder(self) -> str:
        """Return a unique folder name for the next version, avoiding collisions with earlier attempts."""
        return f"v{self.count() + 1:06d}-{uuid.uuid4().hex[:8]}"

    def path_of(self, folder: str) -> str:
        return f"{self.root.path}/{folder}"

    def publish(self, manifest: Manifest) -> None:
        self._notes.create_text(
            _manifest_file_name(self.count() + 1), json.dumps(manifest)
        )

    def _exists(self, version: int) -> bool:
        return self._notes.has(_manifest_file_name(version))


def find_unused_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield superseded or orphaned version folders under ``path``, excluding in-progress writes."""
    version_log = VersionLog(spark, path)
    latest_version = version_log.count()
    active_folders = (version_log.latest() or {}).get("folders", [])
    for name in version_log.root.subfolders():
        version_match = re.fullmatch(r"v(\d{6,})-[0-9a-f]{8}", name)
        if not version_match:
            yield from find_unused_folders(spark, version_log.path_of(name))
        elif int(version_match[1]) <= latest_version and name not in active_folders:
            yield version_log.path_of(name)


def _manifest_file_name(version: int) -> str:
    return f"{version:06d}.json"
