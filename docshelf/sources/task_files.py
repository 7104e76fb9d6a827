"""Executor-side access to small files on shared storage."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs


@dataclass(frozen=True)
class TaskFolder:
    """A directory accessed through PyArrow, since tasks can't use the Hadoop FileSystem API."""

    uri: str

    def exists(self, name: str) -> bool:
        filesystem, path = self._opened
        return filesystem.get_file_info(f"{path}/{name}").type != fs.FileType.NotFound

    def put(self, name: str, content: bytes) -> None:
        """Write a file atomically, so that task retries are safe."""
        filesystem, path = self._opened
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(content)
        filesystem.move(temp_path, f"{path}/{name}")

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))
