"""Distribute this package to executors so that Python workers can import it on any cluster."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from lexiloupe.sources.files import TemporaryFolder
from lexiloupe.sources.scratch import get_checkpoint_dir

_PACKAGE_NAME = "lexiloupe"
_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, source in _sources(resources.files(_PACKAGE_NAME), _PACKAGE_NAME):
                archive.writestr(path, source)
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        archive_name = f"{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip"
        folder.create(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri(archive_name))
        _shipped_contexts.add(spark.sparkContext)


def _sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
