"""Files that tasks write side by side in a shared folder.

Each attempt of a task writes a file of its own, and Spark keeps the rows of one attempt only. A file
counts if those rows name it, so that tasks can be run again, or twice at once, without harm.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyspark import TaskContext

from roadstar.llm.shared import file_system


def make_folder(folder: str) -> str:
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return folder


def new_file(folder: str, ending: str) -> tuple[str, NativeFile]:
    """Path and output stream of a file for this attempt of the task."""
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{ending}"
    system, inner = file_system(path)
    return path, system.open_output_stream(inner, compression=None)


def open_file(path: str) -> NativeFile:
    system, inner = file_system(path)
    return system.open_input_file(inner)
