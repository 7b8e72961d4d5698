"""Byte access to the shared folder from tasks, through Arrow's file systems."""

from __future__ import annotations

import re

from pyarrow import fs

#: Hadoop's names of stores that Arrow knows by another name.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs:``, ``s3a:``, ...) and the path in it."""
    scheme, found, rest = uri.partition(":")
    if not found or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")
