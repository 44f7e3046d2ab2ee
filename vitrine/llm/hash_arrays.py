"""Sorted arrays of 64-bit hashes with counts beside them, in files that workers map into memory.

An array is dealt over shards by ranges of the hash, one file each, so its shards follow one another
in order.  Files live in a folder that all machines see.  Where that is a plain path, workers map the
files in place; other stores (whatever pyarrow can open) are copied to a worker's machine once.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyarrow import fs


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread evenly over their range; different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash, in the order of the hashes; ``shards`` is below 2**32."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the fewest bytes that hold them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


@dataclass(frozen=True)
class Shard:
    """A file with ``rows`` sorted hashes, then one array for each of ``kinds`` (numpy type names)."""

    number: int
    uri: str
    rows: int
    kinds: tuple[str, ...]

    def mapped(self) -> tuple[np.ndarray, list[np.ndarray]]:
        if not self.rows:
            return np.empty(0, np.uint64), [np.empty(0, kind) for kind in self.kinds]
        data, at, arrays = np.memmap(local_copy(self.uri), np.uint8, "r"), 0, []
        for kind in ("u8", *self.kinds):
            size = self.rows * np.dtype(kind).itemsize
            arrays.append(data[at : at + size].view(kind))
            at += size
        return arrays[0], arrays[1:]


def write_shard(folder: str, number: int, hashes: np.ndarray, columns: list[np.ndarray]) -> Shard:
    """Writes sorted ``hashes`` and their ``columns`` to a new file; a task that runs again writes
    another one, and what it returns names the file that counts."""
    columns = [narrow(c) for c in columns]
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name = f"{number}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{name}") as out:
        for array in (hashes.astype("u8"), *columns):
            out.write(np.ascontiguousarray(array))
    return Shard(number, f"{folder}/{name}", len(hashes), tuple(c.dtype.str for c in columns))


def local_copy(uri: str) -> str:
    """A path on this machine with the content of ``uri``: the file itself if it has one."""
    store, path = fs.FileSystem.from_uri(uri)
    return path if isinstance(store, fs.LocalFileSystem) else fetched(store, path)


def fetched(store: fs.FileSystem, path: str) -> str:
    """A copy of a file in ``store`` in the temporary folder, which the workers there share."""
    target = os.path.join(tempfile.gettempdir(), os.path.basename(path))
    if not os.path.exists(target):
        partial = f"{target}-{uuid.uuid4().hex}"
        with store.open_input_stream(path) as source, open(partial, "wb") as out:
            shutil.copyfileobj(source, out, 1 << 20)
        os.replace(partial, target)
    return target


@dataclass
class HashArray:
    """The shards of one array, in order."""

    shards: list[Shard]

    def __getstate__(self):
        return {"shards": self.shards}

    def __len__(self) -> int:
        return sum(s.rows for s in self.shards)

    @cached_property
    def _mapped(self):
        return [s.mapped() for s in self.shards]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The place of each hash in the whole array, -1 if it is not there, and its counts, 0 if so."""
        places = np.full(len(hashes), -1, np.int64)
        columns = [np.zeros(len(hashes), np.int64) for _ in self.shards[0].kinds] if self.shards else []
        # Lookups in order touch each page of the files once.
        order = np.argsort(hashes)
        wanted = hashes[order]
        ends = np.searchsorted(shard_of(wanted, len(self.shards)), np.arange(len(self.shards)), "right") if self.shards else []
        begin = offset = 0
        for shard, (keys, values), end in zip(self.shards, self._mapped, ends, strict=True):
            if end > begin and shard.rows:
                part = wanted[begin:end]
                at = np.minimum(np.searchsorted(keys, part), shard.rows - 1)
                there = keys[at] == part
                at, rows = at[there], order[begin:end][there]
                places[rows] = at + offset
                for column, value in zip(columns, values, strict=True):
                    column[rows] = value[at]
            begin, offset = end, offset + shard.rows
        return places, columns
