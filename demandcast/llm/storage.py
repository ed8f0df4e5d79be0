"""Binary files that tasks write to and read from a shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark import TaskContext


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Write ``<folder>/<name>`` so that it appears only once it is complete.

    Each attempt of a task writes under a name of its own and then takes the
    final one, so a task that is retried after a lost executor, or runs
    twice, leaves one whole file.
    """
    system, path = fs.FileSystem.from_uri(folder)
    context = TaskContext.get()
    attempt = context.taskAttemptId() if context else 0
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{attempt}"
    with system.open_output_stream(part, compression=None) as out:
        yield out
    system.move(part, f"{path}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    """Open ``<folder>/<name>`` for reading at any position."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")


def file_names(folder: str) -> list[str]:
    """Names of the complete files in ``folder``, in order; none if it does not exist."""
    system, path = fs.FileSystem.from_uri(folder)
    found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(info.base_name for info in found if info.is_file and not info.base_name.startswith("."))
