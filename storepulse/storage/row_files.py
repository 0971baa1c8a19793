"""Write one small text file per row to a mounted file system.

On a mounted file system, Spark's writer may spawn a process per file and folder to set permissions,
and then commits the folders sequentially from the driver. With one file per row, that overhead far
exceeds the write time. Here each task writes directly to the final location instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that must be escaped in Hive-style partition folder names.
_RESERVED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_row_files(
    df: DataFrame, directory: str, partition_by: Sequence[str]
) -> dict[str, int]:
    """Write each row's single non-partition column as a UTF-8 line in its own partition folder.

    `directory` must be new and shared by all executors, and rows must be unique on `partition_by`.
    Files are written atomically under a fixed name, so task retries are idempotent.

    Returns:
        The bytes written per top-level partition, keyed by folder name.
    """
    (content_column,) = (name for name in df.columns if name not in partition_by)

    def format_partition_name(column: str, value: str | None) -> str:
        escaped = _RESERVED.sub(
            lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION
        )
        return f"{column}={escaped}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".draft-{uuid.uuid4().hex}"
        for batch in batches:
            partitions, sizes = [], []
            for *values, content in zip(*batch.columns):
                names = [
                    format_partition_name(c, value.as_py())
                    for c, value in zip(partition_by, values)
                ]
                folder = Path(directory, *names)
                folder.mkdir(parents=True, exist_ok=True)
                partitions.append(names[0])
                sizes.append(
                    (folder / temp_name).write_bytes((content.as_py() or b"") + b"\n")
                )
                (folder / temp_name).replace(folder / "part-00000.txt")
            columns = [pa.array(partitions, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.record_batch(columns, ["part", "size"])

    cast_df = df.selectExpr(
        *(f"string(`{name}`)" for name in partition_by), f"binary(`{content_column}`)"
    )
    sizes_df = cast_df.mapInArrow(write_batches, "part string, size long")
    return dict(sizes_df.groupBy("part").sum("size").collect())
