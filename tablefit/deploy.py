"""Make this package importable on the session's Python workers.

Grouped pandas functions run in executor-side Python processes.  On a
cluster the package normally arrives as ``--py-files``; when it does not,
:func:`ship_package` zips the installed package once per SparkContext and
adds it with ``addPyFile``, which Spark copies to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_root() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = _package_root()
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="tablefit-pyfiles-"), "tablefit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(app)
