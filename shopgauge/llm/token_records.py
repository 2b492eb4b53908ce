"""Token ids as length-delimited binary records, with a separate index for reads in any order.

A record file is a row of frames: the payload's length (8 bytes), the masked CRC-32 of
those bytes (4), the payload (token ids, little-endian) and its masked CRC-32 (4). The
index is a Parquet table with a row for each document: its file, offset and length. Only
files that the index names count, so files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopgauge.llm.word_tokens import word_tokens

INDEX = "doc_id long, part int, file string, offset long, length long, n_tokens long, before long, width int"

#: Frame bytes besides the payload.
FRAMING = 16

#: At most this many bytes of a file are read at once, or one frame if that is longer.
READ_BYTES = 8 << 20


def masked(data: bytes) -> int:
    """A CRC-32 turned and shifted, so that the checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(data: bytes) -> bytes:
    """The payload of one frame; raises ValueError if the frame is damaged."""
    length, crc = struct.unpack_from("<QI", data)
    payload = data[12 : 12 + length]
    if crc != masked(data[:8]) or len(data) != length + FRAMING or struct.unpack_from("<I", data, 12 + length)[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def write_records(docs: DataFrame, path: str, folder: str, end: int) -> None:
    """Encodes every text, adds the id ``end``, and writes the records in ascending doc_id order.

    ``docs`` needs doc_id and text; a null text counts as empty and gives a record of ``end``
    alone. Rows with the same doc_id each get a record, in the order of their texts' hashes;
    null doc_ids come first. ``folder`` must be new, on storage that all machines share.
    """
    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def write(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyarrow import fs

        encoder, part = word_tokens(path), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        name, offset, before = f"{part:06d}-{uuid.uuid4().hex}.records", 0, 0
        last, width = np.array([end], encoder.dtype).tobytes(), int(encoder.dtype[-1])
        store.create_dir(f"{root}/data")
        with store.open_output_stream(f"{root}/data/{name}", buffer_size=1 << 20) as out:
            for batch in batches:
                rows = []
                for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                    payload = encoder.packed(text.as_buffer().to_pybytes()) + last
                    out.write(frame(payload))
                    n = len(payload) // width
                    rows.append((key, part, name, offset, len(payload) + FRAMING, n, before, width))
                    offset, before = offset + len(payload) + FRAMING, before + n
                if rows:
                    kinds = [pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4, pa.int32()]
                    arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in INDEX.split(", ")])

    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start``: how many ids all documents before this one have.

    Each file's ids are summed first; the running total is over one row for each file.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return index.join(files, "part").withColumn("start", F.col("base") + F.col("before")).drop("base", "before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of the records that ``index`` lists, in any order.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            files, at, size, width = (batch.column(c).to_pylist() for c in ("file", "offset", "length", "width"))
            counts, sums, i = [], [], 0
            while i < len(files):
                j = i + 1
                while j < len(files) and files[j] == files[i] and at[j] == at[j - 1] + size[j - 1] and at[j] + size[j] - at[i] <= READ_BYTES:
                    j += 1
                if files[i] != name:
                    name, file = files[i], store.open_input_file(f"{root}/data/{files[i]}")
                data = file.read_at(at[j - 1] + size[j - 1] - at[i], at[i])
                for k in range(i, j):
                    ids = np.frombuffer(unframe(data[at[k] - at[i] : at[k] - at[i] + size[k]]), f"<u{width[k]}")
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                i = j
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return index.select("doc_id", "start", "file", "offset", "length", "width").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
