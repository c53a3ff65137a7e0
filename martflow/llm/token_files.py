"""Token counts of documents in flat token files that have no index.

Such a file is one row of token ids, each document ended by a separator id. Files
are cut into blocks, and each task searches its block for separators with one
vectorised comparison. A prefix scan over the blocks of a file, one narrow row
each, then tells every block where the document that it begins in has started,
and how many documents lie before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.common import stored

BLOCK_BYTES = 4 << 20


def _separators(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """The positions of all separators in each block, counted in tokens from the start of the file."""
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    tokens = np.frombuffer(source.read_at(size - size % width, start), dtype)
                ends = np.flatnonzero(tokens == separator) + start // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([start]), pa.array([start // width + len(tokens)]),
                     pa.array([ends], pa.list_(pa.int64()))], ["file", "start", "stop", "ends"])

    return blocks.mapInArrow(search, "file string, start long, stop long, ends array<long>")


def document_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the files of ``folder``: file, number, start, n_tokens, complete.

    ``number`` counts the documents of a file from 0, ``start`` is the position of the first
    token, and n_tokens leaves out the separator. Two separators in a row hold an empty
    document. Tokens after the last separator are a document with complete = false;
    bytes that don't fill a last token are ignored. Empty files hold no documents.
    """
    block_bytes -= block_bytes % np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
             .where(F.col("length") > 0).select(F.col("path").alias("file"), "length"))  # content is never read here
    blocks = (files.select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
              .select("file", "start", F.least(F.lit(block_bytes), F.col("length") - F.col("start")).alias("size")))
    n_tasks = int(blocks.count()) or 1
    found = stored(_separators(blocks.repartition(min(n_tasks, 100_000)), separator, dtype), "separators")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("file", "start", "stop", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open_since"),
        F.lead("start").over(Window.partitionBy("file").orderBy("start")).isNull().alias("is_last"))
    joined = found.join(scan, ["file", "start"])
    whole = joined.select("file", "n_before", "open_since", "ends", F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("n_before") + F.col("i")).alias("number"),
        F.when(F.col("i") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("i") - 1) + 1).alias("start"), "end",
        F.lit(True).alias("complete"))
    since = F.coalesce(F.array_max("ends") + 1, F.col("open_since"))
    rest = joined.where("is_last").select("file", (F.col("n_before") + F.size("ends")).alias("number"), since.alias("start"),
                                          F.col("stop").alias("end"), F.lit(False).alias("complete")).where("end > start")
    return whole.unionByName(rest).select("file", "number", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "complete")
