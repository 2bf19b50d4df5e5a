"""File-system access for driver-side checks (markers, segment listings).

Local paths, ``file:`` paths and URIs such as ``s3://`` or ``hdfs://`` are
opened through pyarrow's file systems.
"""

from __future__ import annotations


def filesystem(path: str):
    """``(filesystem, path inside it)`` for a local path or a URI."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def path_exists(path: str) -> bool:
    """Whether a file or folder exists (empty marker files included)."""
    import pyarrow.fs as pafs

    fs, inner = filesystem(path)
    return fs.get_file_info(inner).type != pafs.FileType.NotFound


def list_files(folder: str, suffix: str) -> list[tuple[object, str]]:
    """Files in ``folder`` ending with ``suffix``, in name order, as
    ``(filesystem, path)`` pairs."""
    import pyarrow.fs as pafs

    fs, inner = filesystem(folder)
    infos = fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
    return [(fs, i.path) for i in sorted(infos, key=lambda i: i.path)
            if i.type == pafs.FileType.File and i.path.endswith(suffix)]
