"""Files that tasks write and read in folders shared by the cluster.

Spark names folders by URI.  Local paths and ``file:`` URIs are opened as they
are; other schemes (hdfs, s3, gs, abfs) go through pyarrow's file systems.  Every
task attempt writes under a name of its own and returns it with its result, so a
repeated or abandoned attempt leaves the result intact.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(uri)


def fresh_path(folder: str, kind: str) -> str:
    """A name in ``folder`` that no other task attempt uses; the folder is made if it isn't there."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}.{kind}"


def write_arrays(folder: str, arrays: list[np.ndarray]) -> tuple[str, list[str]]:
    """Write arrays one after the other, each at a multiple of 8 bytes; returns the file's URI, and type and size of each."""
    uri = fresh_path(folder, "arrays")
    system, path = locate(uri)
    with system.open_output_stream(path) as out:
        for array in arrays:
            out.write(pa.py_buffer(np.ascontiguousarray(array)))
            out.write(bytes(-array.nbytes % 8))
    return uri, [f"{array.dtype.str}:{len(array)}" for array in arrays]


def map_arrays(uri: str, layout: list[str]) -> list[np.ndarray]:
    """Memory-map the arrays of a file, given their types and sizes.

    A file of a local or mounted folder is mapped where it is.  Others are first
    copied to the worker's disk, where the copy vanishes with the mapping.
    """
    system, path = locate(uri)
    own = None
    if not isinstance(system, fs.LocalFileSystem):
        handle, own = tempfile.mkstemp()
        with os.fdopen(handle, "wb") as out, system.open_input_stream(path) as data:
            while block := data.read(8 << 20):
                out.write(block)
        path = own
    found, at = [], 0
    whole = np.asarray(np.memmap(path, np.uint8, "r")) if os.path.getsize(path) else np.zeros(0, np.uint8)
    for part in layout:
        kind, size = part.split(":")
        end = at + int(size) * np.dtype(kind).itemsize
        found.append(whole[at:end].view(kind))
        at = end + -end % 8
    if own:
        os.unlink(own)
    return found
