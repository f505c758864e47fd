"""Flat token files: little-endian token ids with a separator after each document and no index.

To count tokens per document, files are split into blocks that tasks search for the separator
independently. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the start offset of the document that continues into it.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.llm.arrays import to_list_array, lengths_to_offsets
from civiclake.session import materialize, get_shuffle_partitions
from civiclake.sources.files import Folder, arrow_file_system


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Index the token files at `path`, which may be a file, folder or glob pattern.

    Returns one row per document with `file`, `doc_index` (within the file), `token_start`, `n_tokens`
    (excluding the separator) and `terminated`. Consecutive separators delimit an empty document. Tokens
    after a file's last separator form an unterminated document. Documents may span blocks but not files.
    Empty files and folders produce no rows; a file truncated in the middle of an id raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize
    truncation_error = F.raise_error(
        F.concat(
            "path", F.lit(f" does not hold a whole number of {token_bytes}-byte ids")
        )
    )
    token_count = F.when(
        F.col("length") % token_bytes == 0, F.expr(f"length DIV {token_bytes}")
    ).otherwise(truncation_error)
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    blocks = files.select(
        F.col("path").alias("file"), token_count.alias("file_tokens")
    ).selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS block_start"
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                ends = _find_document_ends(
                    **block,
                    block_tokens=block_tokens,
                    separator=separator,
                    dtype=np.dtype(dtype),
                )
                if len(ends):
                    yield batch.slice(row_index, 1).append_column(
                        "ends", to_list_array(ends, np.array([0, len(ends)]))
                    )

    schema = "file STRING, file_tokens BIGINT, block_start BIGINT, ends ARRAY<BIGINT>"
    repartitioned = blocks.repartition(
        get_shuffle_partitions(spark), "file", "block_start"
    )
    return _build_document_index(
        materialize(repartitioned.mapInArrow(scan_blocks, schema))
    )


def _find_document_ends(
    file: str,
    file_tokens: int,
    block_start: int,
    block_tokens: int,
    separator: int,
    dtype: np.dtype,
) -> np.ndarray:
    file_system, path = arrow_file_system(file)
    count = min(block_tokens, file_tokens - block_start)
    with file_system.open_input_file(path) as source:
        ids = np.frombuffer(
            source.read_at(count * dtype.itemsize, block_start * dtype.itemsize),
            dtype,
            count,
        )
    ends = np.flatnonzero(ids == separator) + block_start
    return (
        np.append(ends, file_tokens)
        if block_start + count == file_tokens and ids[-1] != separator
        else ends
    )


def _build_document_index(blocks: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.selectExpr(
        "file",
        "block_start",
        "size(ends) AS documents",
        "array_max(ends) + 1 AS next_start",
    )
    block_offsets = summaries.select(
        "file",
        "block_start",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("next_start").over(preceding_window), F.lit(0)).alias(
            "open_start"
        ),
    )
    spans_expr = "transform(ends, (stop, i) -> struct(if(i = 0, open_start, ends[i - 1] + 1) AS start, stop AS stop))"
    documents = blocks.join(block_offsets, ["file", "block_start"]).selectExpr(
        "file",
        "file_tokens",
        "documents_before",
        f"posexplode({spans_expr}) AS (number, span)",
    )
    return documents.selectExpr(
        "file",
        "documents_before + number AS doc_index",
        "span.start AS token_start",
        "span.stop - span.start AS n_tokens",
        "span.stop < file_tokens AS terminated",
    )


def write_token_files(
    documents: DataFrame, path: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Write `documents` (doc_id, ids) to a new folder, with one atomically written file per partition.

    Returns each row's `doc_id`, `file`, `token_start` and `n_tokens`. A null array is an empty document, and
    other columns are ignored. An id that is null or does not fit `dtype` raises an error. A separator within
    `ids` is not escaped, so readers will split the document there.
    """
    folder = Folder(documents.sparkSession, path)
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = arrow_file_system(uri)
        file_name = f"tokens-{TaskContext.get().partitionId():06}.bin"
        tokens_written = 0
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink:
            for batch in chain([first_batch], batches):
                ids = (
                    batch["ids"]
                    .flatten()
                    .cast(pa.from_numpy_dtype(np.dtype(dtype)))
                    .to_numpy()
                )
                offsets = lengths_to_offsets(
                    pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
                )
                sink.write(np.insert(ids, offsets[1:], separator))
                starts = tokens_written + offsets[:-1] + np.arange(len(batch))
                tokens_written += len(ids) + len(batch)
                columns = [
                    batch["doc_id"],
                    pa.repeat(f"{uri}/{file_name}", len(batch)),
                    starts,
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "file", "token_start", "n_tokens"]
                )
        file_system.move(temp_path, f"{root}/{file_name}")

    input_df = documents.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return materialize(
        input_df.mapInArrow(
            write_partition,
            "doc_id BIGINT, file STRING, token_start BIGINT, n_tokens BIGINT",
        )
    )
