"""Tests for bundle delivery and notifications. All addresses and credentials are fake."""

import smtplib
from dataclasses import dataclass, field
from pathlib import Path
from unittest import mock

import pytest
from pyarrow import fs
from fieldledger.errors import SettingsError
from fieldledger.session import register_pickle_by_value
from fieldledger.sinks.notices import NoticeSettings
from fieldledger.sinks.transfer import FileCopier

register_pickle_by_value(__name__)

DRIVE_URL = "https://drive.example.org/exports/"
NOTIFICATION_ENV = {
    "SENDER_EMAIL": "reports@example.org",
    "RECIPIENT_EMAIL": "a@example.org, b@example.org",
    "RECIPIENT_NAME": "<all>",
    "CC_EMAIL": "",
}


@dataclass(frozen=True)
class DisconnectingCopier(FileCopier):
    """Simulates a permanent connection failure after the first 2,000 bytes of a file."""

    def send(self, target, part):
        if Path(target).name.isdigit() and int(Path(target).name) >= 2000:
            raise ConnectionResetError("line down")
        super().send(target, part)


@dataclass(frozen=True)
class FlakyCopier(FileCopier):
    """Times out after three bytes on each of the first ``failures`` attempts, and records every attempt."""

    failures: int = 0
    tries: list = field(default_factory=list)

    def send(self, target, part):
        self.tries.append(len(part))
        if len(self.tries) <= self.failures:
            super().send(target, part[:3])
            raise TimeoutError()
        super().send(target, part)


@dataclass(frozen=True)
class ObjectStoreCopier(FileCopier):
    """Simulates an object store on the local filesystem, with no append or rename support."""

    def locate(self, uri):
        filesystem, path = super().locate(uri)
        supported_attrs = set(dir(fs.FileSystem)) - {"open_append_stream", "move"}
        return mock.Mock(sorted(supported_attrs), wraps=filesystem), path


class FailingObjectStoreCopier(DisconnectingCopier, ObjectStoreCopier):
    """Simulates an object store that disconnects mid-transfer."""


@pytest.fixture
def ends(tmp_path) -> tuple[Path, Path, Path]:
    (tmp_path / "origin.gz").write_bytes(bytes(range(250)))
    return tmp_path / "origin.gz", tmp_path / "drive" / "target.gz", tmp_path / "pieces"


def test_copy_recovers_from_partial_writes(ends):
    copier = FlakyCopier(piece_bytes=100, wait=0, failures=4)
    assert copier.copy(*(f"file:{path}" for path in ends)) == 250
    assert ends[1].read_bytes() == ends[0].read_bytes() and max(copier.tries) == 100


def test_copy_fails_after_five_attempts_on_one_part(ends):
    copier = FlakyCopier(piece_bytes=100, wait=0, failures=99)
    with pytest.raises(TimeoutError):
        copier.copy(*(f"file:{path}" for path in ends))
    assert len(copier.tries) == 5


def test_corrupt_part_is_detected_and_resent(ends):
    ends[2].mkdir()
    (ends[2] / f"{0:016d}").write_bytes(bytes(range(100)))
    (ends[2] / f"{100:016d}").write_bytes(bytes(100))
    assert FileCopier(piece_bytes=100).copy(*(f"file:{path}" for path in ends)) == 150
    assert ends[1].read_bytes() == ends[0].read_bytes()


def test_error_lists_missing_notification_settings():
    with pytest.raises(SettingsError, match="SENDER_EMAIL, RECIPIENT_EMAIL"):
        NoticeSettings.from_environment({"CC_EMAIL": "files@example.org"})
