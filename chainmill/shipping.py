"""Distribute this package to executors for jobs that run Python tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from chainmill import scratch

_PACKAGE_DIR = Path(__file__).resolve().parent

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        files = scratch.create_scratch_space(spark)
        path = f"{files.new_folder('chainmill')}/{_PACKAGE_DIR.name}-sources.zip"
        files.write_bytes(path, _build_archive())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)
