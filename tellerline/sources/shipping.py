"""Distribute this package to the executors, so Python tasks can import it without installation."""

import io
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tellerline.sources.scratch import ScratchFolder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute the package sources once per application, unless they were already submitted as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    scratch = ScratchFolder(spark, "package")
    archive_name = f"{_PACKAGE_DIR.name}-sources.zip"
    scratch.publish(archive_name, buffer.getvalue())
    sc.addPyFile(f"{scratch.uri}/{archive_name}")
    _shipped_app_ids.add(sc.applicationId)
