"""Small metadata files (commit records, view definitions) on the driver.

Table data are always read and written by Spark; the few bytes of a commit
record are handled with a filesystem client instead of a Spark job, as table
formats keep their logs.  ``pyarrow.fs`` resolves local paths and ``s3://``,
``gs://`` or ``hdfs://`` URIs, so the records sit beside the data on the
same shared storage.  A record is written under a hidden temporary name and
then moved into place, so readers see either nothing or the whole record.
"""

from __future__ import annotations

import json
import re
import uuid

from pyarrow import fs as pafs


def _resolve(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        # Spark's name for S3 storage is s3a.
        return pafs.FileSystem.from_uri(re.sub("^s3a://", "s3://", path))
    return pafs.LocalFileSystem(), path


def write_json(path: str, record: dict) -> None:
    """Write ``record`` to ``path`` whole; fails if ``path`` exists."""
    filesystem, inner = _resolve(path)
    if filesystem.get_file_info(inner).type != pafs.FileType.NotFound:
        raise FileExistsError(path)
    folder, _, name = inner.rpartition("/")
    filesystem.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temporary) as out:
        out.write(json.dumps(record, sort_keys=True).encode())
    filesystem.move(temporary, inner)


def read_json(path: str) -> dict | None:
    filesystem, inner = _resolve(path)
    if filesystem.get_file_info(inner).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(inner) as source:
        return json.loads(source.read().decode())


def list_names(folder: str, suffix: str = "") -> list[str]:
    """Names of the visible files directly in ``folder`` (none if absent)."""
    filesystem, inner = _resolve(folder)
    selector = pafs.FileSelector(inner, allow_not_found=True, recursive=False)
    names = [info.base_name for info in filesystem.get_file_info(selector)
             if info.type == pafs.FileType.File]
    return sorted(n for n in names if n.endswith(suffix) and not n.startswith((".", "_")))


def list_files(folder: str, recursive: bool = False) -> list[tuple[str, str, int, float]]:
    """(relative path, full path, size, modification time in seconds) of
    every file under ``folder``, hidden names included; none if absent."""
    filesystem, inner = _resolve(folder)
    selector = pafs.FileSelector(inner, allow_not_found=True, recursive=recursive)
    base = inner.rstrip("/") + "/"
    scheme = folder.split("://", 1)[0] + "://" if "://" in folder else ""
    out = []
    for info in filesystem.get_file_info(selector):
        if info.type != pafs.FileType.File:
            continue
        relative = info.path[len(base):] if info.path.startswith(base) else info.base_name
        mtime = info.mtime.timestamp() if info.mtime is not None else 0.0
        out.append((relative, scheme + info.path, info.size or 0, mtime))
    return sorted(out)


def list_dirs(folder: str) -> list[str]:
    """Full paths of the folders directly in ``folder``."""
    filesystem, inner = _resolve(folder)
    return sorted(f"{folder.rstrip('/')}/{info.base_name}"
                  for info in filesystem.get_file_info(pafs.FileSelector(inner))
                  if info.type == pafs.FileType.Directory)


def is_dir(path: str) -> bool:
    filesystem, inner = _resolve(path)
    return filesystem.get_file_info(inner).type == pafs.FileType.Directory


def remove_dir(path: str) -> None:
    """Delete a folder and everything in it (callers pass only folders they
    created themselves in the same run)."""
    filesystem, inner = _resolve(path)
    if filesystem.get_file_info(inner).type == pafs.FileType.Directory:
        filesystem.delete_dir(inner)
