"""Tokens per document in flat token files that have no index.

Such a file is nothing but token ids, each document closed by a separator id.
Files are cut into blocks that tasks search independently. A document may start
in one block and end in another, so a prefix scan over the blocks of a file
carries the last separator and the number of documents forward.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm.storage import full_uri, open_store

BLOCK_TOKENS = 8 << 20


def _scan(batches: Iterable[pa.RecordBatch], separator: int, dtype: str, size: int) -> Iterator[pa.RecordBatch]:
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for path, block in zip(batch["path"].to_pylist(), batch["block"].to_pylist(), strict=True):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                tokens = np.frombuffer(file.read_at(size * width, block * size * width), dtype=dtype)
            ends = np.flatnonzero(tokens == separator) + block * size
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([block]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                names=["path", "block", "ends"])


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, ordinal, n_tokens)`` of every document in the token files below ``folder``.

    ``ordinal`` numbers the documents of a file from 0. Separators are not counted,
    so two in a row stand for an empty document. Tokens after the last separator
    are a document too. Empty files have none. A file whose size is no multiple of
    the token width is refused.
    """
    store, root = open_store(folder := full_uri(spark, folder))
    width = np.dtype(dtype).itemsize
    files = [(folder + f.path[len(root):], f.size) for f in store.get_file_info(FileSelector(root, recursive=True))
             if f.is_file and not f.base_name.startswith((".", "_"))]
    if odd := [path for path, size in files if size % width]:
        raise ValueError(f"not a whole number of {width}-byte tokens: {odd[0]}")
    table = spark.createDataFrame([(p, s // width) for p, s in files if s], "path string, total long")
    blocks = table.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / block_tokens))).alias("block"))
    found = blocks.repartition("path", "block") \
        .mapInArrow(lambda b: _scan(b, separator, dtype, block_tokens), "path string, block long, ends array<long>")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_block = F.col("block") == F.floor((F.col("total") - 1) / block_tokens)
    scanned = (
        found.join(F.broadcast(table), "path")
        .withColumn("last", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)))
        .withColumn("first_ordinal", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
        .withColumn("edges", F.concat(F.array("last"), "ends"))
        .withColumn("edges", F.when(last_block & (F.element_at("edges", -1) < F.col("total") - 1),
                                    F.concat("edges", F.array("total"))).otherwise(F.col("edges")))
    )
    sizes = F.expr("transform(slice(edges, 2, size(edges)), (e, i) -> e - edges[i] - 1)")
    return scanned.select("path", "first_ordinal", F.posexplode(sizes).alias("at", "n_tokens")) \
        .select("path", (F.col("first_ordinal") + F.col("at")).alias("ordinal"), "n_tokens")
