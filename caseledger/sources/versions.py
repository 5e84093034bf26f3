"""Atomic publishing: write files to a new folder, then reference it from a small manifest.

Readers use the latest manifest, so they never see a partial change, and orphaned files from a
failed run are ignored. Published files are never overwritten.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

from caseledger.sources.files import Folder

_MANIFEST_DIR = "_versions"

# Matches every name returned by ``generate_unique_name``.
UNIQUE_NAME_GLOB = f"v[0-9]*-{'[0-9a-f]' * 12}"


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer has published a version since this writer started."""


class VersionLog:
    """A folder's log of numbered manifests. Version 0 is the state before the first manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, root)

    def latest(self) -> int:
        name = self.folder.last_name(f"{_MANIFEST_DIR}/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int) -> dict:
        return json.loads(self.folder.read_text(_manifest_name(version)))

    def publish(self, version: int, manifest: dict) -> None:
        staging_file = f"_draft-{uuid.uuid4().hex}.json"
        self.folder.write_text(staging_file, json.dumps(manifest, indent=1))
        if not self.folder.rename_unless_taken(staging_file, _manifest_name(version)):
            raise ConcurrentModificationError(
                f"{self.folder.path} already has a version {version}."
            )


def generate_unique_name(version: int) -> str:
    """Return a folder name that sorts by version and is unique to this write attempt."""
    return f"v{version:06d}-{uuid.uuid4().hex[:12]}"


def parse_version(name: str) -> int:
    """Extract the version number from a name returned by ``generate_unique_name``."""
    return int(re.match(r"v(\d+)", name)[1])


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:012d}.json"
