"""Listing and writing files of a landing area from the executors.

Spark's own file index hides names starting with ``_`` or ``.`` and reads
whole files when asked for their bytes, so listing and copying go through
``pyarrow.fs`` inside ``mapInPandas``: the driver lists only the top-level
folders (one per stream area), and each executor lists and writes its share.
Any filesystem pyarrow understands (local, HDFS, S3, GCS) works the same.

The functions shipped to executors import only pyarrow, pandas and the
standard library, so workers need not have this package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "object_path string, size_bytes bigint, updated_at timestamp"
WRITE_SCHEMA = "target_path string, written boolean, size_bytes bigint"


def _fs(root: str):
    from pyarrow import fs

    if "://" in root:
        filesystem, base = fs.FileSystem.from_uri(root)
    else:
        filesystem, base = fs.LocalFileSystem(), root
    return filesystem, base.rstrip("/")


def list_objects(spark: SparkSession, root: str, depth: int = 2) -> DataFrame:
    """Every file under ``root`` as ``(object_path, size_bytes, updated_at)``.

    Paths are relative to the root. Zero-byte files and names starting with
    ``_`` are included; contents are never read. Files directly in the first
    ``depth`` levels are listed on the driver with the folders; everything
    deeper is listed by the executors, one task per folder.
    """
    from pyarrow import fs

    filesystem, base = _fs(root)
    shallow = []
    level = [""]
    for _ in range(depth):
        nxt = []
        for rel in level:
            infos = filesystem.get_file_info(fs.FileSelector(f"{base}/{rel}".rstrip("/"), allow_not_found=True))
            for i in infos:
                rel_path = i.path[len(base) + 1:]
                if i.type == fs.FileType.Directory:
                    nxt.append(rel_path)
                elif i.type == fs.FileType.File:
                    shallow.append((rel_path, i.size, i.mtime))
        level = nxt

    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        if "://" in root:
            local_fs, local_base = pafs.FileSystem.from_uri(root)
        else:
            local_fs, local_base = pafs.LocalFileSystem(), root
        local_base = local_base.rstrip("/")
        for batch in batches:
            rows = []
            for rel in batch["folder"]:
                sel = pafs.FileSelector(f"{local_base}/{rel}", recursive=True, allow_not_found=True)
                for info in local_fs.get_file_info(sel):
                    if info.type == pafs.FileType.File:
                        rows.append((info.path[len(local_base) + 1:], info.size, info.mtime))
            yield pd.DataFrame(rows, columns=["object_path", "size_bytes", "updated_at"])

    folders = spark.createDataFrame([(f,) for f in level], "folder string")
    n = max(1, min(len(level), spark.sparkContext.defaultParallelism * 4))
    deep = folders.repartition(n).mapInPandas(list_folders, LISTING_SCHEMA)
    if shallow:
        top = spark.createDataFrame(pd.DataFrame(shallow, columns=["object_path", "size_bytes", "updated_at"]),
                                    LISTING_SCHEMA)
        deep = deep.unionByName(top)
    return deep


def write_once(files: DataFrame, root: str) -> DataFrame:
    """Write ``content`` to ``root/target_path`` for each row, unless that file exists.

    Each executor writes to a temporary name and renames it into place, so a
    retried or speculative task never leaves a partial file. Returns one row
    per target with ``written`` false where the target already existed. The
    result is computed once by the caller's action; it is not lazy-safe to
    evaluate twice (a second run writes nothing and reports ``written`` false).
    """

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        from pyarrow import fs as pafs

        if "://" in root:
            local_fs, local_base = pafs.FileSystem.from_uri(root)
        else:
            local_fs, local_base = pafs.LocalFileSystem(), root
        local_base = local_base.rstrip("/")
        for batch in batches:
            out = []
            for target, content in zip(batch["target_path"], batch["content"]):
                dest = f"{local_base}/{target}"
                data = bytes(content) if content is not None else b""
                there = local_fs.get_file_info(dest)
                if there.type != pafs.FileType.NotFound:
                    out.append((target, False, there.size))
                    continue
                local_fs.create_dir(dest.rsplit("/", 1)[0], recursive=True)
                tmp = f"{dest}.{uuid.uuid4().hex}.partial"
                with local_fs.open_output_stream(tmp) as stream:
                    stream.write(data)
                local_fs.move(tmp, dest)
                out.append((target, True, len(data)))
            yield pd.DataFrame(out, columns=["target_path", "written", "size_bytes"])

    return files.select("target_path", "content").mapInPandas(copy, WRITE_SCHEMA)


def read_back(targets: DataFrame, root: str) -> DataFrame:
    """``(target_path, content)`` of files under ``root``, given as ``(target_path)``, one at a time and as stored."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        if "://" in root:
            local_fs, local_base = pafs.FileSystem.from_uri(root)
        else:
            local_fs, local_base = pafs.LocalFileSystem(), root
        for batch in batches:
            for target in batch["target_path"]:
                with local_fs.open_input_stream(f"{local_base.rstrip('/')}/{target}", compression=None) as stream:
                    yield pd.DataFrame({"target_path": [target], "content": [stream.read()]})

    return targets.select("target_path").mapInPandas(read, "target_path string, content binary")
