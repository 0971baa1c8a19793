"""Read CSV files in parallel, even when quoted fields contain line breaks.

The leads export is a single file, the largest of the five, and has multiline notes. Spark's
`multiLine` mode would read it in one task, because a task starting mid-file can't tell whether it
is inside a quoted field. That mode would also accept a file truncated inside a quoted field.

Instead, the files are read twice as plain lines. The first pass computes each split's final quote
state for both possible initial states. A running aggregate over those flags, one small row per
split, resolves the actual initial states. In the second pass, each task assembles its records
locally and parses them into cells in batches. Only records that cross a split boundary ("seams")
are shuffled. If no line leaves a quote open, every line is a record and the text stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.operators.skew import union_all
from storepulse.sources import csv_bytes
from storepulse.sources.csv_text import ends_inside_quotes
from storepulse.storage.paths import read_lines
from storepulse.storage.scratch import materialize

# Longer than any real header. The cap is needed because a file without line feeds is one line.
MAX_HEADER_BYTES = 1 << 20

# Metadata takes about 60 bytes per split. This many splits cover 128 TB at Spark's default size.
_MAX_BROADCAST_SPLITS = 1_000_000

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_INPUT_CHANGED_MESSAGE = "the files or the size of splits changed between the passes"

# Pickle the parsing kernel by value so executors don't need this library installed.
cloudpickle.register_pickle_by_value(csv_bytes)


@dataclass(frozen=True)
class SplitFiles:
    """Input lines (`exports`) and split metadata (`splits`), both tagged with an `export` index.

    Each split row has file-level columns (`file`, `first_line`, `is_utf8`), position flags
    (`has_header`, `is_last`) and quote states (`starts_inside`, `ends_inside`). `spans_lines` is
    true if any line in the split, parsed on its own, leaves a quote open.
    """

    exports: Mapping[int, DataFrame]
    splits: DataFrame

    @classmethod
    def scan(cls, spark: SparkSession, *paths: str) -> SplitFiles:
        """Run the first pass over all `paths` in one job. Each path is a file or a folder."""
        # Without this setting, Spark sizes splits by the current core count, so losing an
        # executor would shift the split boundaries between passes.
        if not spark.conf.get(_MIN_SPLITS_SETTING, None):
            spark.conf.set(_MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
        exports = [
            _read_lines_with_quote_state(spark, p).withColumn("export", F.lit(i))
            for i, p in enumerate(paths)
        ]
        # Assign line IDs per export so they match the IDs generated in the second pass.
        numbered_exports = (
            df.withColumn("number", F.monotonically_increasing_id()) for df in exports
        )
        splits = materialize(
            _with_quote_states(_summarize_splits(union_all(numbered_exports)))
        )
        return cls(dict(enumerate(exports)), splits)

    @property
    def lines(self) -> DataFrame:
        """The union of the lines of all exports."""
        return union_all(self.exports.values())

    def of_export(self, number: int) -> SplitFiles:
        """Select one export by index. The second pass processes one export at a time."""
        return SplitFiles(
            {number: self.exports[number]}, self.splits.filter(f"export = {number}")
        )

    def one_line_records(self, layout: Column, split_count: int) -> DataFrame:
        """Return one record per line: the fast path for `records` when no split `spans_lines`."""
        line_id_cols = (
            "first_number",
            "last_number",
            F.expr("IF(has_header, filled, -1) AS header"),
        )
        metadata = self.splits.select(
            "split", layout.alias("layout"), "is_utf8", *line_id_cols
        )
        lines = self.lines.selectExpr(
            "split", "binary(line) AS text", "monotonically_increasing_id() AS number"
        )
        metadata = (
            F.broadcast(metadata) if split_count <= _MAX_BROADCAST_SPLITS else metadata
        )
        in_split_range = "number BETWEEN first_number AND last_number"
        return (
            lines.join(metadata, "split", "left")
            .filter(
                f"IF({in_split_range}, text NOT IN (X'', X'0D'), raise_error('{_INPUT_CHANGED_MESSAGE}'))"
            )
            .selectExpr(
                "layout", "number = header AS is_header", f"{decoded('text')} AS record"
            )
            .withColumn("cells", F.lit(None).cast("array<string>"))
        )

    def records(
        self,
        layout: Column,
        split_count: int,
        has_seams: bool,
        widths: Sequence[int] = (),
    ) -> DataFrame:
        """Return each non-empty record as either raw `record` text or parsed `cells`.

        `is_header` flags the first record of each file. Records are tagged with `layout`, a bigint
        expression over the split metadata. The caller derives `split_count` and `has_seams`
        (whether any split starts inside quotes) from `splits`.

        Parsing into cells requires `widths`, the column count of each layout. Headers, records that
        cross a split boundary and batches containing a record with too many cells stay unparsed.
        """
        state_cols = ("has_header", "starts_inside", "first_seam", "last_seam")
        lines = self.lines.selectExpr("split", "offset", "binary(line) AS line")

        def join_split_metadata(splits: DataFrame, how: str) -> DataFrame:
            metadata = splits.select(
                "split", layout.alias("layout"), "is_utf8", *state_cols
            )
            if split_count <= _MAX_BROADCAST_SPLITS:
                return lines.join(F.broadcast(metadata), "split", how)
            numbered_lines = lines.withColumn("number", F.monotonically_increasing_id())
            joined = numbered_lines.repartition("split").join(metadata, "split", how)
            return joined.sortWithinPartitions("split", "number")

        records = _as_records(join_split_metadata(self.splits, "left"), widths)
        if has_seams:
            sorted_fragments = (
                "sort_array(collect_list(struct(offset, string(text) AS text))).text"
            )
            boundary_splits = self.splits.filter("starts_inside OR ends_inside")
            fragments = _as_records(
                join_split_metadata(boundary_splits, "inner")
            ).filter("seam IS NOT NULL")
            reassembled = fragments.groupBy("seam", "layout", "is_utf8").agg(
                F.expr("max(is_header) AS is_header"),
                F.expr(rf"binary(array_join({sorted_fragments}, '\n')) AS text"),
            )
            records = records.filter("seam IS NULL").unionByName(
                reassembled, allowMissingColumns=True
            )
        return records.selectExpr(
            "layout", "is_header", f"{decoded('text')} AS record", "cells"
        )


def decoded(text: str) -> str:
    """Build SQL that decodes a record using its file's encoding and strips the CR of a CRLF."""
    stripped = f"substring({text}, 1, length({text}) - int(endswith({text}, X'0D')))"
    return f"IF(is_utf8, string({stripped}), decode({stripped}, 'ISO-8859-1'))"


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible initial states.

    Escaped (doubled) quotes affect neither flag. If the last unescaped quote doesn't start a field,
    the line always ends outside quotes. Only the few remaining lines need a regex match.
    """
    tail = (
        """IF(contains(line, '"'), substring_index(replace(line, '""'), '"', -2), '')"""
    )
    may_open_quote = F.expr("""startswith(tail, '"') OR contains(tail, ',"')""")
    reopens_quote = may_open_quote & ends_inside_quotes(F.concat(F.lit('"'), "line"))
    lines = read_lines(spark, path).withColumn("tail", F.expr(tail))
    return lines.withColumns(
        {
            "split": F.xxhash64("file", "offset"),
            "from_outside": may_open_quote & ends_inside_quotes(F.col("line")),
            "from_inside": ~F.col("tail").contains('"') | reopens_quote,
        }
    ).drop("tail")


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Aggregate lines with a monotonically increasing `number` to one row per split.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. A split's final
    state is the one set by its last resetting line, inverted once for each toggling line after it.
    """
    is_non_empty = r"line NOT IN ('', '\r')"
    line_prefix = f"substring(binary(line), 1, {MAX_HEADER_BYTES})"
    # Encode the last resetting line as 2 * number + its resulting quote state.
    last_reset = (
        "max(2 * number + int(from_outside)) FILTER (WHERE from_outside = from_inside)"
    )
    splits = lines.groupBy("export", "file", "offset", "split").agg(
        F.expr("bool_and(is_valid_utf8(line)) AS is_utf8"),
        F.expr(f"first({line_prefix}) FILTER (WHERE {is_non_empty}) AS first_line"),
        F.expr(f"min(number) FILTER (WHERE {is_non_empty}) AS filled"),
        F.expr("min(number) AS first_number"),
        F.expr("max(number) AS last_number"),
        F.expr("bool_or(from_outside) AS spans_lines"),
        F.expr(f"{last_reset} AS settled"),
        F.expr("bool_and(from_inside) AS stays_inside"),
        F.expr(
            "collect_list(number) FILTER (WHERE from_outside > from_inside) AS flips"
        ),
    )
    toggles_since_reset = F.expr(
        "size(filter(flips, number -> 2 * number > coalesce(settled, -1)))"
    )
    return splits.withColumn("flips", toggles_since_reset)


def _with_quote_states(splits: DataFrame) -> DataFrame:
    """Resolve each split's initial and final quote state with a window over its file.

    Applies the rule from `_summarize_splits` across splits, of which a terabyte has only thousands.
    """
    file_window = Window.partitionBy("export", "file")
    running_window = file_window.orderBy("offset")
    last_reset = F.last(F.expr("settled + flips + flipped"), ignorenulls=True).over(
        running_window
    )
    # A split entirely inside a quoted field inherits the seam ID of the unfinished record.
    seam_id = F.last(
        F.expr("IF(starts_inside AND stays_inside, NULL, split)"), ignorenulls=True
    )
    return (
        splits.withColumns(
            {
                "is_utf8": F.bool_and("is_utf8").over(file_window),
                "has_header": F.isnotnull("first_line")
                & (F.count("first_line").over(running_window) == 1),
                "first_line": F.first("first_line", ignorenulls=True).over(
                    running_window
                ),
                "flipped": F.sum("flips").over(running_window),
                "is_last": F.lead("offset").over(running_window).isNull(),
            }
        )
        .withColumn(
            "ends_inside",
            (F.coalesce(last_reset, F.lit(0)) + F.col("flipped")) % 2 == 1,
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(running_window)
        )
        .withColumn("last_seam", seam_id.over(running_window))
        .withColumn("first_seam", F.lag("last_seam").over(running_window))
    )


def _as_records(lines: DataFrame, widths: Sequence[int] | None = None) -> DataFrame:
    """Assemble lines into records within each partition. A window would shuffle every line.

    A partial record at the start or end of a split is emitted as its own row with a `seam` ID.
    The `cells` column is omitted when `widths` is None.
    """
    schema = "text binary, layout long, is_utf8 boolean, offset long, seam long, is_header boolean"
    null_cells = {}
    if widths is not None:
        schema += ", cells array<string>"
        null_cells = {"cells": pa.scalar(None, pa.list_(pa.string()))}

    def slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def concat_lines(chunks: list[pa.Array], record_ends: np.ndarray) -> pa.Array:
        offsets = np.append(0, record_ends + sum(map(len, chunks[:-1]))).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks)), b"\n"
        )

    def process_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        (split,) = first_batch[:1].to_pylist()
        if split["starts_inside"] is None:
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)

        def build_batch(
            texts: pa.Array, seam_id: int | None, is_header: bool, **overrides
        ) -> pa.RecordBatch:
            constants = {name: split[name] for name in ("layout", "is_utf8", "offset")}
            constants |= {
                "seam": pa.scalar(seam_id, pa.int64()),
                "is_header": is_header,
                **null_cells,
            }
            columns = {
                name: pa.repeat(value, len(texts)) for name, value in constants.items()
            }
            return pa.record_batch({"text": texts} | columns | overrides)

        def parse_records(texts: pa.Array) -> pa.RecordBatch:
            if widths and len(texts):
                cells = csv_bytes.fields(texts, split["is_utf8"])
                # Keep the raw text if a record has too many cells; the error message includes it.
                if pc.max(cells.value_lengths()).as_py() <= widths[split["layout"]]:
                    return build_batch(
                        pa.nulls(len(texts), texts.type), None, False, cells=cells
                    )
            return build_batch(texts, None, False)

        buffered = []
        in_seam = split["starts_inside"]
        header_pending = split["has_header"]
        for batch in chain([first_batch], batches):
            texts = batch["line"].cast(pa.binary())
            record_ends = csv_bytes.find_record_ends(texts, in_seam or bool(buffered))
            if len(record_ends):
                records, buffered, texts = (
                    concat_lines([*buffered, texts], record_ends),
                    [],
                    texts[record_ends[-1] :],
                )
                if in_seam:
                    yield build_batch(records[:1], split["first_seam"], False)
                    records, in_seam = records[1:], False
                records = records.filter(
                    pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
                )
                if header_pending and len(records):
                    yield build_batch(records[:1], None, True)
                    records, header_pending = records[1:], False
                yield parse_records(records)
            buffered += [texts] if len(texts) else []
        if buffered:
            yield build_batch(
                concat_lines(buffered, np.array([len(buffered[-1])])),
                split["last_seam"],
                header_pending,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, split_batches in groupby(
            slice_by_split(batches), lambda batch: batch["split"][0]
        ):
            yield from process_split(split_batches)

    return lines.mapInArrow(process_partition, schema)
