"""Versioned keyed tables: numbering, unfinished versions, and pinned rewrites."""

from __future__ import annotations

import os
import tempfile

from weft.sinks.versions import latest_version_path, read_latest_version, write_new_version


def test_versions_count_only_when_complete(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="weft-ver-"), "table")
    assert latest_version_path(spark, root) is None
    first = write_new_version(spark.createDataFrame([("a", 1)], "k string, v int"), root)
    second = write_new_version(spark.createDataFrame([("a", 2)], "k string, v int"), root)
    assert first.endswith("version=1") and second.endswith("version=2")
    # A version whose writer stopped before committing has no success marker and is not read.
    os.makedirs(os.path.join(root, "version=3"))
    assert latest_version_path(spark, root).endswith("version=2")
    assert [r.v for r in read_latest_version(spark, root).collect()] == [2]
    # The next write takes the unfinished number and completes it.
    third = write_new_version(spark.createDataFrame([("a", 3)], "k string, v int"), root)
    assert third.endswith("version=3")
    assert [r.v for r in read_latest_version(spark, root).collect()] == [3]
    # A pinned rerun rewrites its own version instead of adding one.
    write_new_version(spark.createDataFrame([("a", 4)], "k string, v int"), root, version=3)
    assert latest_version_path(spark, root).endswith("version=3")
    assert [r.v for r in read_latest_version(spark, root).collect()] == [4]
