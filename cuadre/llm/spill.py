"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs

# A queue merges runs of similar length, so its run count is roughly logarithmic in its size. Each run is read
# in blocks sized so that this many fit in the memory budget.
_BLOCKS_PER_BUDGET = 16
_ENTRY_BYTES = 16


class SpillStore:
    """Per-task storage that spills each array larger than ``memory_bytes`` to its own file in a shared folder."""

    def __init__(self, folder_uri: str, memory_bytes: int):
        self.folder_uri = folder_uri
        self.memory_bytes = memory_bytes
        self.block_rows = max(2, memory_bytes // (_BLOCKS_PER_BUDGET * _ENTRY_BYTES))
        self.files_made = 0
        self.on_disk: set[Tape] = set()

    def new_file(self) -> tuple[fs.FileSystem, str]:
        # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
        file_system, folder = fs.FileSystem.from_uri(
            self.folder_uri.replace("s3a://", "s3://", 1)
        )
        self.files_made += 1
        is_local = isinstance(file_system, fs.LocalFileSystem)
        return (
            fs.LocalFileSystem(use_mmap=True) if is_local else file_system
        ), f"{folder.rstrip('/')}/{uuid.uuid4().hex}"

    def tape(self, blocks: Iterable[np.ndarray] = ()) -> "Tape":
        buffer = Tape(self)
        for block in blocks:
            buffer.append(block)
        return buffer


@contextmanager
def spill_store(folder_uri: str, memory_bytes: int) -> Iterator[SpillStore]:
    """Yield a ``SpillStore`` and delete its spill files on exit."""
    store = SpillStore(folder_uri, memory_bytes)
    try:
        yield store
    finally:
        for buffer in list(store.on_disk):
            buffer.discard()


class Tape:
    """A spillable array buffer. All appends must happen before the first read.

    Spill files on a local or mounted file system are memory-mapped, so even a full read is zero-copy. On other file
    systems, such as object stores, the requested range is loaded into memory.
    """

    def __init__(self, store: SpillStore):
        self.store = store
        self.length = 0
        self.blocks = []
        self.row = np.dtype(np.int64)
        self.writer = self.reader = self.file_system = self.path = None

    def append(self, block: np.ndarray) -> None:
        self.row = np.dtype((block.dtype, block.shape[1:]))
        self.length += len(block)
        self.blocks.append(block)
        if self.length * self.row.itemsize > self.store.memory_bytes:
            if not self.writer:
                self.file_system, self.path = self.store.new_file()
                self.writer = self.file_system.open_output_stream(self.path)
                self.store.on_disk.add(self)
            self.writer.write(np.concatenate(self.blocks).tobytes())
            self.blocks = []

    def read(self, start: int = 0, count: int | None = None) -> np.ndarray:
        count = (
            self.length - start if count is None else min(count, self.length - start)
        )
        if self.writer:
            if not self.reader:
                self.writer.close()
                self.reader = self.file_system.open_input_file(self.path)
            self.reader.seek(start * self.row.itemsize)
            return np.frombuffer(
                self.reader.read_buffer(count * self.row.itemsize), self.row
            )
        if len(self.blocks) != 1:
            self.blocks = [np.concatenate([np.empty(0, self.row), *self.blocks])]
        return self.blocks[0][start : start + count]

    def discard(self) -> None:
        if self in self.store.on_disk:
            self.store.on_disk.remove(self)
            (self.reader or self.writer).close()
            self.file_system.delete_file(self.path)


class _SortedRun:
    """A cursor over the unread entries of a sorted ``Tape``, with the current block buffered in ``front``."""

    def __init__(self, tape: Tape):
        self.tape, self.left = tape, tape.length
        self.front = tape.read(0, tape.store.block_rows)

    def through(self, max_priority: int) -> np.ndarray:
        return self.front[: self.front[:, 0].searchsorted(max_priority, "right")]

    def skip(self, count: int) -> None:
        self.left -= count
        self.front = self.front[count:]
        if not self.left:
            self.tape.discard()
        elif not len(self.front):
            self.front = self.tape.read(
                self.tape.length - self.left, self.tape.store.block_rows
            )


class SpillQueue:
    """A batch-oriented priority queue of (priority, payload) integer pairs. Priorities must be distinct.

    Each push creates a sorted run that is merged with runs of similar length, as in a sequence heap (Sanders,
    2000). Long runs spill to disk and are only written and read sequentially.
    """

    def __init__(self, store: SpillStore, runs: Iterable[_SortedRun] = ()):
        self.store, self.runs = store, list(runs)

    def __bool__(self) -> bool:
        return bool(self.runs)

    def push(self, priorities: np.ndarray, payloads: np.ndarray) -> None:
        if not len(priorities):
            return
        entries = np.stack([priorities, payloads], axis=1).take(
            priorities.argsort(kind="stable"), axis=0
        )
        merged = [_SortedRun(self.store.tape([entries]))]
        while self.runs and self.runs[-1].left <= 2 * sum(run.left for run in merged):
            merged.append(self.runs.pop())
        if len(merged) > 1:
            merged = [
                _SortedRun(self.store.tape(SpillQueue(self.store, merged).drain()))
            ]
        self.runs += merged

    def peek(self, count: int) -> np.ndarray:
        """Return the smallest entries in order without removing them: at least one, and at most ``count`` per run."""
        max_priority = min(run.front[:count][-1, 0] for run in self.runs)
        entries = np.concatenate([run.through(max_priority) for run in self.runs])
        return entries.take(entries[:, 0].argsort(kind="stable"), axis=0)

    def remove_through(self, max_priority: int) -> None:
        """Remove entries up to and including ``max_priority``, which must come from the latest ``peek`` result."""
        for run in self.runs:
            run.skip(len(run.through(max_priority)))
        self.runs = [run for run in self.runs if run.left]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all entries in priority order, one block at a time."""
        while self.runs:
            entries = self.peek(max(1, self.store.block_rows // len(self.runs)))
            self.remove_through(entries[-1, 0])
            yield entries
