"""Sorted numpy arrays in the shared folder, written by tasks and memory-mapped by workers.

Tasks write each file under a temporary name and rename it, so a repeated task
leaves the same complete file. Files on a local or mounted folder are mapped in
place; from any other store a worker fetches a file once into an unnamed temporary
file that vanishes with the worker.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


#: Addresses as Spark writes them, and the same places as PyArrow knows them.
ADDRESSES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def arrow_uri(uri: str) -> str:
    """The address of a shared folder in PyArrow's form."""
    for ours, theirs in ADDRESSES.items():
        if uri.startswith(ours):
            return theirs + uri[len(ours) :].lstrip("/")
    return uri


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(uri))


def write_arrays(uri: str, *arrays: np.ndarray) -> None:
    """Write arrays of 8-byte or smaller items one after another; their lengths come first."""
    store, path = _open(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.array([len(a) for a in arrays], np.int64).tobytes())
        for array in arrays:
            out.write(np.ascontiguousarray(array).view(np.uint8).data)
    store.move(draft, path)


@lru_cache(maxsize=None)
def map_arrays(uri: str, kinds: tuple[str, ...]) -> list[np.ndarray]:
    """The arrays of a file as read-only maps; ``kinds`` are their item types."""
    store, path = _open(uri)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        local = tempfile.TemporaryFile()
        with store.open_input_stream(path) as source:
            shutil.copyfileobj(source, local, 1 << 22)
        local.flush()
        data = np.memmap(local, np.uint8, "r")
    lengths = data[: 8 * len(kinds)].view(np.int64)
    found, at = [], 8 * len(kinds)
    for kind, n in zip(kinds, lengths.tolist()):
        size = n * np.dtype(kind).itemsize
        found.append(data[at : at + size].view(kind))
        at += size
    return found
