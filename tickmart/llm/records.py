"""Binary record files of token ids, with an offset index for sequential and shuffled reads.

Dataset directory layout:

    format.json        the token id dtype and the end-of-document id
    records/NNNNN.rec  one framed record per document, with its token ids as the payload
    index/             Parquet: the file, offset and size of each document's record
    files/             Parquet: the global token offset of each file; written last

Executors read and write the record files directly, so the directory must be on shared storage that
PyArrow can open, such as HDFS, S3, GCS or a mounted file system.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.llm import arrays, framing, text
from tickmart.llm.tokens import Encoder, Vocabulary
from tickmart.sources.files import HadoopFolder

_INDEX_SCHEMA = (
    "doc_id long, file int, offset long, size long, start long, n_tokens long"
)
_FILES_SCHEMA = "file int, ids_before long"
_READ_BYTES = 4 << 20


def write_records(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, files: int | None = None
) -> None:
    """Tokenize each document in full and write one record per row, in ascending ``doc_id`` order.

    A single shuffle range-partitions the texts by id into ``files`` files, by default one per
    input partition. Each file is written to a temporary path and renamed on completion. Task
    retries are idempotent.

    A null or empty text produces a record containing only the end token, and long texts are never
    split. Rows with duplicate ids each get a record, ordered by text hash, and null ids sort
    first. Other columns are ignored. Empty input produces a dataset with no records. Raises
    ``FileExistsError`` if ``folder`` already contains a dataset.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type()
    target = HadoopFolder(spark, folder)
    if target.names("format.json"):
        raise FileExistsError(folder)
    target.publish_text(
        "format.json", json.dumps({"ids": id_type, "end_id": vocabulary.end_id})
    )
    folder = target.resolve()
    docs = text.select_id_and_text(docs)
    partitioned = docs.repartitionByRange(
        files or max(1, docs.rdd.getNumPartitions()), "doc_id"
    )
    index = partitioned.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        partial(_write_file, vocabulary, id_type, folder), _INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")

    saved_index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    file_totals = saved_index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    ids_before = F.sum("ids").over(Window.orderBy("file")) - F.col("ids")
    file_totals.select("file", ids_before.alias("ids_before")).write.parquet(
        f"{folder}/files"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record with ``doc_id``, ``file``, byte ``offset`` and ``size``,
    ``n_tokens``, and the global token offset as ``start``.
    """
    file_offsets = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    global_index = index.join(file_offsets, "file").withColumn(
        "start", F.expr("ids_before + start")
    )
    return global_index.select(*index.columns)


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Return the index rows with each record's ``ids``, verified against its checksums.

    Rows are returned in write order, or in a random order determined by ``shuffle_seed``. Only the
    index is sorted; records are then fetched by offset. A corrupt record raises
    ``CorruptRecordError``.
    """
    source = HadoopFolder(spark, folder)
    id_type = json.loads(source.read_text("format.json"))["ids"]
    n_files = spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files").count()
    sort_keys = ["file", "offset"]
    if shuffle_seed is not None:
        sort_keys = [F.xxhash64(F.lit(shuffle_seed), "start"), *sort_keys]
    index = read_index(spark, folder).repartitionByRange(max(1, n_files), *sort_keys)
    return index.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(_fetch_records, id_type, source.resolve()),
        f"{_INDEX_SCHEMA}, ids array<int>",
    )


def _write_file(
    vocabulary: Vocabulary, id_type: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to its record file and yield index rows with a file-relative ``start``."""
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(vocabulary)
    file_id = TaskContext.get().partitionId()
    filesystem, root = _open_storage(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
    ids_written = 0
    with filesystem.open_output_stream(temp_path) as stream:
        for chunk in text.iter_chunks(itertools.chain([first_batch], batches)):
            ids, starts = encoder.encode(chunk["text"])
            records = framing.encode_records(
                arrays.to_binary(ids.astype(id_type), starts).to_pylist()
            )
            offsets = stream.tell() + arrays.counts_to_offsets(
                [len(record) for record in records]
            )
            stream.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": np.full(len(chunk), file_id, np.int32),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "start": ids_written + starts[:-1],
                    "n_tokens": np.diff(starts),
                }
            )
            ids_written += len(ids)
    filesystem.move(temp_path, _file_path(root, file_id))


def _fetch_records(
    id_type: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open_storage(folder)
    for batch in batches:
        for rows in arrays.iter_group_slices(
            arrays.counts_to_offsets(batch["size"].to_numpy()), _READ_BYTES
        ):
            payloads = pa.array(
                _read_payloads(filesystem, root, batch[rows]), pa.large_binary()
            )
            ids, offsets = arrays.from_binary(payloads, id_type)
            yield batch[rows].append_column(
                "ids", arrays.to_lists(ids.astype(np.int32), offsets)
            )


def _read_payloads(
    filesystem: fs.FileSystem, root: str, index: pa.RecordBatch
) -> list[bytes]:
    """Read payloads, opening each file once and coalescing contiguous records into one request."""
    file_ids, offsets, sizes = (
        index[name].to_numpy() for name in ("file", "offset", "size")
    )
    order = np.lexsort((offsets, file_ids))
    records = [b""] * len(index)
    for file_rows in np.split(order, arrays.runs(file_ids[order])[1:-1]):
        gaps = offsets[file_rows] - arrays.counts_to_offsets(sizes[file_rows])[:-1]
        with filesystem.open_input_file(
            _file_path(root, file_ids[file_rows[0]])
        ) as stream:
            for rows in np.split(file_rows, arrays.runs(gaps)[1:-1]):
                data = stream.read_at(sizes[rows].sum(), offsets[rows[0]])
                for row, start in zip(
                    rows, offsets[rows] - offsets[rows[0]], strict=True
                ):
                    records[row] = data[start : start + sizes[row]]
    locations = [
        f"byte {offset} of file {file_id}"
        for file_id, offset in zip(file_ids, offsets, strict=True)
    ]
    return framing.decode_records(records, locations)


def _open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(f"{folder}/records", safe=":/@"))


def _file_path(root: str, file_id: int) -> str:
    return f"{root}/{file_id:05d}.rec"
