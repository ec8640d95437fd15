"""Remote stores that support chunked uploads and share links, but not append or rename."""

import hashlib
import secrets
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyarrow import fs

from fieldledger.session import register_pickle_by_value
from fieldledger.sinks.transfer import FileCopier

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ShareLink:
    """A URL issued by a store, with its permission type and access scope."""

    url: str
    type: str
    scope: str


class RemoteStore(ABC):
    """Upload service interface. Stores are serialized to executors and must raise ``OSError`` on failure."""

    @abstractmethod
    def put_piece(
        self, upload_id: str, file_name: str, offset: int, content: bytes
    ) -> None:
        """Store a file's chunk at ``offset``, as part of an upload that is not yet visible through any link."""

    @abstractmethod
    def piece_digest(self, upload_id: str, file_name: str, offset: int) -> bytes | None:
        """Return the SHA-256 digest of a stored chunk, or ``None`` if it does not exist."""

    @abstractmethod
    def finish(self, upload_id: str, name: str) -> None:
        """Atomically commit the upload as the item ``name``, replacing any previous version."""

    @abstractmethod
    def create_link(self, name: str, link_type: str, scope: str) -> ShareLink:
        """Create a share link to a committed item, raising ``PermissionError`` if it is not allowed."""

    @abstractmethod
    def shared_files(self, url: str) -> Iterator[str]:
        """List the names of the files accessible through a share link."""

    @abstractmethod
    def read_shared(self, url: str, file_name: str) -> Iterator[bytes]:
        """Stream the content of a shared file in chunks."""


@dataclass(frozen=True)
class BucketStore(RemoteStore):
    """An object store under the fully qualified URI ``root``, on any file system that PyArrow supports.

    An item is a small pointer object holding an upload ID, so overwriting it replaces the item. The old
    chunks are then unreachable by link, and cleanup is left to the bucket's retention policy. A link is
    ``url`` plus a random token and is only issued for ``scopes``, which the server behind ``url`` must enforce.
    """

    root: str
    url: str
    scopes: tuple[str, ...] = ("organization",)
    courier: FileCopier = FileCopier()

    def put_piece(
        self, upload_id: str, file_name: str, offset: int, content: bytes
    ) -> None:
        self._put(_chunk_key(upload_id, file_name, offset), content)

    def piece_digest(self, upload_id: str, file_name: str, offset: int) -> bytes | None:
        try:
            return hashlib.sha256(
                self._get(_chunk_key(upload_id, file_name, offset))
            ).digest()
        except FileNotFoundError:
            return None

    def finish(self, upload_id: str, name: str) -> None:
        self._put(f"items/{name}", upload_id.encode())

    def create_link(self, name: str, link_type: str, scope: str) -> ShareLink:
        if link_type != "view" or scope not in self.scopes:
            raise PermissionError(
                f"this store issues no {link_type} links of the scope {scope}"
            )
        self._get(f"items/{name}")
        token = f"{scope}/{secrets.token_hex(24)}"
        self._put(f"links/{token}", name.encode())
        return ShareLink(f"{self.url.rstrip('/')}/{token}", link_type, scope)

    def shared_files(self, url: str) -> Iterator[str]:
        return map(unquote, self._names(f"uploads/{self._upload_behind(url)}"))

    def read_shared(self, url: str, file_name: str) -> Iterator[bytes]:
        chunk_prefix = _file_key(self._upload_behind(url), file_name)
        return (
            self._get(f"{chunk_prefix}/{offset}")
            for offset in self._names(chunk_prefix)
        )

    def _upload_behind(self, url: str) -> str:
        name = self._get("/".join(["links", *url.split("/")[-2:]])).decode()
        return self._get(f"items/{name}").decode()

    def _put(self, key: str, content: bytes) -> None:
        self.courier.send(f"{self.root}/{key}", content)

    def _get(self, key: str) -> bytes:
        filesystem, path = self.courier.locate(f"{self.root}/{key}")
        with filesystem.open_input_file(path) as stream:
            return stream.read()

    def _names(self, key: str) -> list[str]:
        filesystem, path = self.courier.locate(f"{self.root}/{key}")
        return sorted(
            file_info.base_name
            for file_info in filesystem.get_file_info(fs.FileSelector(path))
        )


def _file_key(upload_id: str, file_name: str) -> str:
    return f"uploads/{upload_id}/{quote(file_name, safe='')}"


def _chunk_key(upload_id: str, file_name: str, offset: int) -> str:
    return f"{_file_key(upload_id, file_name)}/{offset:016d}"
