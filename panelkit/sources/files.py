"""File listing shared by the binary-table data sources."""

from __future__ import annotations

import glob
import os


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), local_path(path)


def open_input(path: str):
    """A seekable binary file for a local path or a URI (``hdfs://``, ``s3://``, ...)."""
    if "://" not in path:
        return open(local_path(path), "rb")
    filesystem, inner = _filesystem(path)
    return filesystem.open_input_file(inner)


def list_files(path: str, suffixes: tuple[str, ...]) -> list[str]:
    """Files under ``path`` (a file, a folder or a local glob) with one of ``suffixes``.

    Local paths must be mounted at the same place on the driver and every
    executor; a URI is listed and read through Arrow's file systems, which
    every executor reaches on its own.
    """
    if "://" in path:
        from pyarrow import fs

        filesystem, base = _filesystem(path)
        info = filesystem.get_file_info(base)
        if info.type == fs.FileType.File:
            found = [path]
        else:
            root = path.rstrip("/")
            cut = len(base.rstrip("/"))
            found = [root + e.path[cut:] for e in filesystem.get_file_info(fs.FileSelector(base))
                     if e.type == fs.FileType.File]
        files = sorted(f for f in found if f.lower().endswith(suffixes))
    else:
        base = local_path(path)
        if os.path.isdir(base):
            found = [os.path.join(base, f) for f in os.listdir(base)]
        else:
            found = glob.glob(base)
        files = sorted(f for f in found if os.path.isfile(f) and f.lower().endswith(suffixes))
    if not files:
        raise FileNotFoundError(f"no {'/'.join(suffixes)} files at {path}")
    return files


def ranges(n_records: int, per_part: int) -> list[tuple[int, int]]:
    """Split ``[0, n_records)`` into consecutive ranges of at most ``per_part``."""
    per_part = max(1, int(per_part))
    return [(s, min(s + per_part, n_records)) for s in range(0, n_records, per_part)]


def numbered_subfolders(path: str, prefix: str, finished: bool = True) -> list[int]:
    """Numbers ``k`` of the subfolders ``<prefix>k`` of ``path``, in order.

    With ``finished`` only those count that hold a ``_SUCCESS`` marker. Spark writes the
    marker last, so a folder without it is an unfinished write. ``path`` may be a local path
    or a URI that Arrow's file systems resolve (``file://``, ``hdfs://``, ``s3://``, ``gs://``).
    """
    from pyarrow import fs

    filesystem, base = _filesystem(path)
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        return []
    found = []
    for entry in filesystem.get_file_info(fs.FileSelector(base)):
        suffix = entry.base_name[len(prefix):]
        if entry.type != fs.FileType.Directory or not entry.base_name.startswith(prefix) or not suffix.isdigit():
            continue
        if not finished or filesystem.get_file_info(f"{entry.path}/_SUCCESS").type == fs.FileType.File:
            found.append(int(suffix))
    return sorted(found)
