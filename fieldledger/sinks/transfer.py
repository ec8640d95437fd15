"""Executor-side delivery logic: chunked copying of a single file."""

import hashlib
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar
from urllib.parse import quote

from pyarrow import NativeFile, fs

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 10 * 1024 * 1024

T = TypeVar("T")


@dataclass(frozen=True)
class FileCopier:
    """Copies files to any PyArrow-supported file system. It never appends, so it also works on object stores.

    Each chunk is written as a separate file, and the chunks of a multi-chunk file are then concatenated.
    Override ``send``, ``compose`` or ``locate`` to use a storage service's native operations.
    """

    piece_bytes: int = CHUNK_BYTES
    attempts: int = 5
    wait: float = 2.0

    def copy(self, source: str, target: str, staging_dir: str) -> int:
        """Copy a file, verify its checksum, and return the number of bytes transferred.

        Chunks are staged in ``staging_dir``. Those already staged with a matching checksum are skipped.
        """
        filesystem, path = self.locate(source)
        offsets = range(0, filesystem.get_file_info(path).size or 1, self.piece_bytes)
        if len(offsets) == 1:
            return self.with_retries(partial(self._send_piece, source, 0, target))
        if self._digest(target) == (digest := self._digest(source)):
            return 0

        chunks = {f"{staging_dir}/{offset:016d}": offset for offset in offsets}
        sent_bytes = {
            chunk: self.with_retries(
                partial(self._send_piece, source, chunks[chunk], chunk)
            )
            for chunk in chunks
        }
        self.with_retries(partial(self.compose, list(chunks), target))
        if self._digest(target) != digest:
            raise OSError(f"{target} differs from its source")
        for chunk in filter(sent_bytes.get, chunks):
            filesystem, path = self.locate(chunk)
            filesystem.delete_file(path)
        return sum(sent_bytes.values())

    def send(self, target: str, chunk: bytes) -> None:
        """Write ``chunk`` to the file ``target``."""
        with self.create(target) as stream:
            stream.write(chunk)

    def compose(self, chunk_uris: Sequence[str], target: str) -> None:
        """Concatenate the files at ``chunk_uris``, in order, into the file ``target``."""
        with self.create(target) as stream:
            for filesystem, path in map(self.locate, chunk_uris):
                with filesystem.open_input_file(path) as chunk_file:
                    stream.write(chunk_file.read())

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``uri`` to a file system and a path within it."""
        return locate(uri)

    def create(self, uri: str) -> NativeFile:
        """Open ``uri`` for writing, overwriting any existing file and creating its parent directory if needed."""
        filesystem, path = self.locate(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        return filesystem.open_output_stream(path, compression=None)

    def with_retries(self, action: Callable[[], T]) -> T:
        """Call ``action`` up to ``attempts`` times, with exponential backoff after each ``OSError``."""
        for attempt in range(1, self.attempts):
            try:
                return action()
            except OSError:
                time.sleep(self.wait * 2 ** (attempt - 1))
        return action()

    def _send_piece(self, source: str, offset: int, target: str) -> int:
        filesystem, path = self.locate(source)
        with filesystem.open_input_file(path) as stream:
            chunk = stream.read_at(self.piece_bytes, offset)
        if self._digest(target) == (digest := hashlib.sha256(chunk).digest()):
            return 0
        self.send(target, chunk)
        if self._digest(target) != digest:
            raise OSError(f"{target} differs from what was sent")
        return len(chunk)

    def _digest(self, uri: str) -> bytes | None:
        filesystem, path = self.locate(uri)
        if not filesystem.get_file_info(path).is_file:
            return None
        with filesystem.open_input_file(path) as stream:
            return hashlib.file_digest(stream, "sha256").digest()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop ``uri`` to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
