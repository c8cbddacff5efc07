"""Token-id files: documents in id order, entropy-coded in independent blocks.

A folder holds two Parquet tables.  ``frequencies`` is the table that all
blocks share.  ``blocks`` has one row per block of about 200,000 ids: the
documents in it, how many ids come before it, its checkpoints, code words and
checksum.  Blocks lie in ``run=`` folders whose order is that of the documents;
a reader that wants some documents only is led to them by the ``start`` and
``first_doc`` columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.llm.encoder import encoder
from carespan.llm.rans import Block, FrequencyTable, decode_blocks, encode_blocks
from carespan.llm.scratch import written
from carespan.llm.texts import text_slices

END_ID = 2
BLOCK_IDS = 200_000
CODED_COLUMNS = ["n_ids", "states", "segment_words", "words", "checksum"]


def few_rows(batch: pa.RecordBatch, most: int = 8):
    """A batch of blocks in parts that are coded at once."""
    for first in range(0, batch.num_rows, most):
        yield batch.slice(first, most)


def _small_type(tokenizer: str) -> str:
    """The shortest number type that holds every id of a tokenizer."""
    return "<u2" if max(encoder(tokenizer).bytes) < 1 << 16 else "<u4"


def _raw_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of neighbouring documents in id order, not yet compressed."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["run", "local_start", "doc_ids", "lengths", "ids"]

    def encode(batches):
        coder, small, run = encoder(tokenizer), _small_type(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=small)
        keys, ids, held, start = [], [], 0, 0

        def block():
            return pa.record_batch(
                [pa.array([run]), pa.array([start]), pa.array([keys], type=pa.list_(key_type)),
                 pa.array([list(map(len, ids))], type=pa.list_(pa.int64())),
                 pa.array([np.concatenate(ids).tobytes()], type=pa.binary())],
                names=names)

        for batch in batches:
            key_type = batch.schema.field(0).type
            for some_keys, texts in text_slices(batch):
                for key, text in zip(some_keys.to_pylist(), texts.to_pylist()):
                    keys.append(key)
                    ids.append(np.append(coder.encode(text).astype(small), end))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        yield block()
                        keys, ids, held, start = [], [], 0, start + held
        if keys:
            yield block()

    # Ties are broken by the text's hash, so that a rerun gives the same order.
    ordered = (docs.select("doc_id", "text")
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return ordered.mapInArrow(
        encode, f"run bigint, local_start bigint, doc_ids array<{kind}>, lengths array<bigint>, "
                "ids binary")


def _count_ids(blocks: DataFrame, small: str) -> FrequencyTable:
    """Counts over all documents; the result has a row per vocabulary entry at most."""
    def count(batches):
        totals = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype=small))
                if len(found) > len(totals):
                    found, totals = totals, found
                totals[:len(found)] += found
        ids = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(ids), pa.array(totals[ids])], names=["id", "n"])

    rows = (blocks.select("ids").mapInArrow(count, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")).collect())
    return FrequencyTable.from_counts(np.array([r["id"] for r in rows], dtype=np.int64),
                                      np.array([r["n"] for r in rows], dtype=np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents, each closed by ``end_id``, to a new folder.

    Documents are in ascending ``doc_id`` order, null ids first and repeated ids
    in a fixed order.  A null text is an empty document; other columns are
    ignored.  An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    raw = written(_raw_blocks(docs, tokenizer, end_id), "token-ids")
    small = _small_type(tokenizer)
    table = _count_ids(raw, small)
    spark.createDataFrame(list(zip(table.ids.tolist(), table.shares.tolist())),
                          "id bigint, share bigint").coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches):
        for batch in batches:
            for part in few_rows(batch):
                ids = [np.frombuffer(row.as_buffer(), dtype=small) for row in part.column("ids")]
                coded = encode_blocks(ids, table)
                columns = [pa.array([getattr(b, name) for b in coded]) for name in CODED_COLUMNS]
                kept = part.drop_columns(["ids"])
                yield pa.record_batch([*kept.columns, *columns], names=[*kept.schema.names, *CODED_COLUMNS])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema if f.name != "ids")
    coded = raw.mapInArrow(encode, f"{fields}, n_ids bigint, states binary, segment_words binary, "
                                   "words binary, checksum bigint")
    # One number per run; a run is a shuffle partition.
    sizes = {r["run"]: r["n"] for r in raw.groupBy("run").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n")).collect()}
    before, starts = 0, []
    for run in sorted(sizes):
        starts.append((run, before))
        before += sizes[run]
    offsets = F.broadcast(spark.createDataFrame(starts, "run bigint, before bigint"))
    placed = coded.join(offsets, "run").select(
        F.format_string("%08d", "run").alias("run"), (F.col("before") + F.col("local_start")).alias("start"),
        F.col("doc_ids")[0].alias("first_doc"), "doc_ids", "lengths", *CODED_COLUMNS)
    # A partitioned folder without rows would hold no schema.
    placed.write.partitionBy(*["run"][:len(starts)]).parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds
    little-endian 32-bit numbers.
    """
    rows = sorted(spark.read.parquet(f"{path}/frequencies").select("id", "share").collect())
    table = FrequencyTable(*np.array(rows, dtype=np.int64).reshape(-1, 2).T.copy())
    blocks = spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "lengths", *CODED_COLUMNS)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches):
        for batch in batches:
            for part in few_rows(batch):
                starts, keys, lengths, *coded = part.columns
                coded = [Block(*fields) for fields in zip(*(c.to_pylist() for c in coded))]
                for i, ids in enumerate(decode_blocks(coded, table)):
                    own = lengths[i].values.to_numpy()
                    reach = np.concatenate([[0], np.cumsum(own)])
                    # The ids of all documents lie in one buffer already.
                    data = pa.Array.from_buffers(pa.binary(), len(own), [
                        None, pa.py_buffer((4 * reach).astype(np.int32)), pa.py_buffer(ids)])
                    yield pa.record_batch(
                        [keys[i].values, pa.array(starts[i].as_py() + reach[:-1]), pa.array(own), data],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
