"""Read and write binary token files for training, with Elias-Fano encoded document boundaries.

A folder holds ``shards/*.tokens`` and the Parquet table ``manifest``, which lists the files in
order with their starting token offsets. Each file is little-endian and has four sections:

- the concatenated token ids of its documents, 16-bit if the vocabulary allows, otherwise 32-bit;
- the document boundaries within those tokens, as an Elias-Fano sequence;
- the 64-bit document ids, omitting nulls, which sort first;
- a footer with the counts, the token id width and the magic bytes ``EFTOKEN1``.

Each task attempt writes uniquely named files, which become part of the output only when Spark
commits the manifest. Readers therefore never open a partial file left by a lost executor.
"""

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from classmill.llm.arrays import sizes_to_offsets, slice_by_budget
from classmill.llm.corpus import doc_id, materialize
from classmill.llm.elias_fano import EliasFano
from classmill.llm.texts import text_blocks
from classmill.llm.tokenizing import ENCODING_BLOCK_BYTES, Encoder, Vocabulary
from classmill.operators.ordering import running_totals
from classmill.session import get_parallelism
from classmill.sources import filesystem

_MAGIC = b"EFTOKEN1"
# Token count, boundary index size in bytes, non-null document id count, token id width, magic.
_FOOTER_FORMAT = "<QQQB8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)

_TEXT_BYTES_PER_TASK = 64 << 20
_MIN_TEXT_BYTES_PER_TASK = 1 << 20
_IDS_PER_BATCH = 1 << 20

_WRITTEN_FILE_SCHEMA = (
    "task int, sequence int, file string, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenFileSettings:
    """``end_id`` is appended to every document. Files roll over at ``ids_per_file`` tokens."""

    end_id: int = 0
    ids_per_file: int = 16 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    settings: TokenFileSettings = TokenFileSettings(),
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``folder`` in ascending id order; return the manifest.

    The folder must be accessible to both Spark and Arrow and must not already contain a manifest.
    Null or empty text is encoded as just the end token. Null ids sort first, duplicate rows are all
    written, and texts with the same id are ordered by hash. Texts are never truncated or split
    across files. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    token_dtype = np.dtype(
        "<u2" if max(vocabulary.size - 1, settings.end_id) < 1 << 16 else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(batches, vocabulary.encoder(), settings.end_id)
        for sequence, first in enumerate(encoded):
            entry = _write_file(
                f"{folder}/shards", first, encoded, token_dtype, settings.ids_per_file
            )
            sort_keys = {"task": TaskContext.get().partitionId(), "sequence": sequence}
            columns = {
                name: pa.array([value], pa.int32()) for name, value in sort_keys.items()
            }
            yield pa.record_batch(
                columns | {name: [value] for name, value in entry.items()}
            )

    # Use the input partition id as a tiebreaker so range partitioning can split duplicate rows.
    texts = documents.select(doc_id(), "text", spark_partition_id().alias("origin"))
    order = ["doc_id", xxhash64("text"), "origin"]
    ordered = texts.repartitionByRange(
        _num_write_tasks(texts), *order
    ).sortWithinPartitions(*order)
    files = materialize(ordered.mapInArrow(write_partition, _WRITTEN_FILE_SCHEMA))
    start = (col("running_n_tokens") - col("n_tokens")).alias("start")
    manifest = running_totals(files, [], ["task", "sequence"], ["n_tokens"])
    manifest.select("file", start, "n_tokens", "n_documents").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of token files as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the end
    token, as little-endian 32-bit integers.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenFile(f"{folder}/shards/{entry['file']}") as file:
                    yield from _read_document_batches(file, entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    n_tasks = max(1, min(manifest.count(), 4 * get_parallelism(spark)))
    return manifest.repartitionByRange(n_tasks, "start").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenFile:
    """Random-access reader for one token file. Only the document boundaries are held in memory."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._file = fs.open_input_file(path)
        footer = self._file.read_at(
            _FOOTER_SIZE, max(self._file.size() - _FOOTER_SIZE, 0)
        )
        if not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is no complete token file")
        n_tokens, index_size, self._named, width, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._id_type = np.dtype(f"<u{width}")
        self._names_at = n_tokens * width + index_size
        self.boundaries = EliasFano.from_bytes(
            self._file.read_at(index_size, n_tokens * width)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.ids_of(index, index + 1)

    def ids_of(self, first: int, stop: int) -> np.ndarray:
        """Return the token ids of documents ``[first, stop)``, using two Elias-Fano selects."""
        start, end = (
            self.boundaries.select(i) * self._id_type.itemsize for i in (first, stop)
        )
        return np.frombuffer(self._file.read_at(end - start, start), self._id_type)

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order, including nulls."""
        non_null_ids = np.frombuffer(
            self._file.read_at(8 * self._named, self._names_at), "<i8"
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


_EncodedBlock = tuple[pa.Array, np.ndarray, np.ndarray]


def _num_write_tasks(texts: DataFrame) -> int:
    """Choose a task count that is a multiple of the core count, or lower to avoid small files."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(cores, total_bytes // _MIN_TEXT_BYTES_PER_TASK)
    return max(1, min_tasks, cores * round(total_bytes / _TEXT_BYTES_PER_TASK / cores))


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_EncodedBlock]:
    """Yield the document ids, token ids and token counts for each block of texts."""
    for batch in batches:
        for block in text_blocks(batch["text"], ENCODING_BLOCK_BYTES):
            token_ids, offsets = encoder.encode(block)
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            yield batch["doc_id"][block.rows], terminated_ids, np.diff(offsets) + 1


def _write_file(
    folder: str,
    block: _EncodedBlock,
    remaining: Iterator[_EncodedBlock],
    token_dtype: np.dtype,
    target_tokens: int,
) -> dict:
    """Stream ``block`` to a new file, then append blocks until it reaches ``target_tokens``."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    name = f"{uuid.uuid4().hex}.tokens"
    doc_ids, counts, n_tokens = [], [], 0
    with fs.open_output_stream(f"{path}/{name}") as file:
        while block:
            block_doc_ids, token_ids, block_counts = block
            file.write(token_ids.astype(token_dtype))
            doc_ids.append(block_doc_ids.drop_null().to_numpy().astype("<i8"))
            counts.append(block_counts)
            n_tokens += len(token_ids)
            block = next(remaining, None) if n_tokens < target_tokens else None
        boundaries = EliasFano.encode(sizes_to_offsets(np.concatenate(counts)))
        index = boundaries.to_bytes()
        non_null_ids = np.concatenate(doc_ids)
        footer = struct.pack(
            _FOOTER_FORMAT,
            n_tokens,
            len(index),
            len(non_null_ids),
            token_dtype.itemsize,
            _MAGIC,
        )
        file.write(index + non_null_ids.tobytes() + footer)
    return {"file": name, "n_documents": boundaries.count - 1, "n_tokens": n_tokens}


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = file.doc_ids()
    offsets = file.boundaries.decode()
    for part in slice_by_budget(offsets, _IDS_PER_BATCH):
        batch_offsets = offsets[part.start : part.stop + 1]
        token_ids = file.ids_of(part.start, part.stop).astype("<u4")
        packed = [
            token_ids[start:end].tobytes()
            for start, end in pairwise(batch_offsets - batch_offsets[0])
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[part],
                "start": file_start + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": pa.array(packed, pa.binary()),
            }
        )
