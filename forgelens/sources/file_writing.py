"""Write binary files from Spark tasks, since Spark has no built-in writer for them.

This module is pickled by value for the executors, so it must not import from the package.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def write_files(
    batches: Iterable[pa.RecordBatch], folder_url: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``body`` to the file ``name`` in the folder. Null bodies produce empty files."""
    filesystem, root = FileSystem.from_uri(quote(folder_url, safe=":/@"))
    for batch in batches:
        for name, body in zip(batch["name"].to_pylist(), batch["body"]):
            path = f"{root}/{name}"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(path, compression=None) as file:
                file.write(body.as_py() or b"")
        yield batch.select(["name"])
