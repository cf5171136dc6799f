"""Read and write a corpus as binary files of Simple-8b encoded token ids, sorted by ascending `doc_id`.

A folder contains `part-<number>.s8b` files and a Parquet table `manifest`, which is written last as a commit marker.
Each file is a sequence of frames of whole documents. A frame consists of `MAGIC`, the length of each of `SECTIONS` as a
64-bit integer, and then those sections, each padded to a multiple of 8 bytes; everything is little-endian. The manifest
has one row per frame: its `file`, byte `offset` and `size`, corpus-wide token offset `start`, and token count `n_ids`.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinshelf.llm.arrays import append_to_rows, to_binary
from twinshelf.llm.documents import select_texts
from twinshelf.llm.simple8b import EncodedIds, decode, encode
from twinshelf.llm.storage import Workspace, create_file, new_folder, open_file
from twinshelf.llm.tasks import Columns, map_batches, split_batches_by_text_size
from twinshelf.llm.tokenization import make_tokenizer_loader
from twinshelf.session import get_task_count
from twinshelf.sources.files import escape_glob, get_qualified_path

EOS_TOKEN_ID = 1
MAGIC = b"S8BTOK01"
SECTIONS = {
    "doc_ids": "<i8",
    "doc_id_is_null": "?",
    "doc_bounds": "<i8",
    "codebook": "<u4",
    "word_offsets": "<u4",
    "escape_offsets": "<u4",
    "escapes": "<u4",
    "words": "<u8",
}
MANIFEST_SCHEMA = "file string, offset long, size long, start long, n_ids long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_token_id: int = EOS_TOKEN_ID
) -> None:
    """Tokenize the documents, append `eos_token_id` to each, and write them to a folder that must not exist yet.

    Null or empty text produces only the EOS token. Null doc ids sort first, and rows with duplicate ids are all
    written, ordered by a hash of their text. Extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    get_tokenizer = make_tokenizer_loader(spark, tokenizer_path)
    folder = new_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.s8b"
        sizes, counts = [], []
        with create_file(f"{folder}/{file_name}") as stream:
            for batch in split_batches_by_text_size(chain([first_batch], batches)):
                ids, bounds = append_to_rows(
                    *get_tokenizer().ids(batch["text"]), eos_token_id
                )
                sizes.append(
                    stream.write(_serialize_frame(batch["doc_id"], ids, bounds))
                )
                counts.append(len(ids))
        offsets, starts = np.cumsum([sizes, counts], axis=1) - [sizes, counts]
        yield {
            "file": [file_name] * len(sizes),
            "offset": offsets,
            "size": sizes,
            "start": starts,
            "n_ids": counts,
        }

    sorted_docs = select_texts(docs, F.xxhash64("text").alias("tie_break")).orderBy(
        "doc_id", "tie_break"
    )
    with Workspace(spark) as workspace:
        frames_df = workspace.table(
            map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA)
        )
        # This unpartitioned window processes only one row per file, not one per document.
        file_start = F.sum(F.sum("n_ids")).over(Window.orderBy("file")) - F.sum("n_ids")
        joined_df = frames_df.join(
            frames_df.groupBy("file").agg(file_start.alias("before")), "file"
        )
        manifest_df = joined_df.withColumn(
            "start", F.col("before") + F.col("start")
        ).drop("before")
        manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, its corpus-wide token offset `start`, n_tokens, and packed uint32 `ids`."""
    folder = get_qualified_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for frame, sections, encoded_ids in _read_frames(folder, batches):
            bounds = sections["doc_bounds"]
            yield {
                "doc_id": pa.array(
                    sections["doc_ids"], mask=sections["doc_id_is_null"]
                ),
                "start": frame["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary(decode(encoded_ids, 0, frame["n_ids"]), bounds),
            }

    return map_batches(
        _read_manifest(spark, folder),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at corpus positions [`start`, `stop`), as one row of `start` and `ids` per overlapping frame.

    The range is clamped to the corpus. An empty range, a reversed range or an empty corpus returns no rows.
    """
    folder = get_qualified_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for frame, _, encoded_ids in _read_frames(folder, batches):
            first = max(start - frame["start"], 0)
            end = min(stop - frame["start"], frame["n_ids"])
            yield {
                "start": [frame["start"] + first],
                "ids": [decode(encoded_ids, first, end).tobytes()],
            }

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(stop)
    )
    return map_batches(
        _read_manifest(spark, folder).filter(overlaps_range),
        read_partition,
        "start long, ids binary",
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/manifest").repartition(
        get_task_count(spark), "file", "offset"
    )


def _serialize_frame(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
) -> bytes:
    values = {
        "doc_ids": doc_ids.fill_null(0),
        "doc_id_is_null": doc_ids.is_null(),
        "doc_bounds": bounds,
    }
    values |= encode(token_ids)._asdict()
    sections = [
        np.asarray(values[name]).astype(dtype) for name, dtype in SECTIONS.items()
    ]
    lengths = np.array([len(section) for section in sections], dtype="<u8")
    return MAGIC + b"".join(
        section.tobytes() + bytes(-section.nbytes % 8)
        for section in [lengths, *sections]
    )


def _read_frames(
    folder: str, manifest_batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, dict[str, np.ndarray], EncodedIds]]:
    for frame in chain.from_iterable(batch.to_pylist() for batch in manifest_batches):
        with open_file(f"{folder}/{frame['file']}") as stream:
            data = stream.read_at(frame["size"], frame["offset"])
        if len(data) != frame["size"] or not data.startswith(MAGIC):
            raise ValueError(
                f"{frame['file']} has no whole frame at byte {frame['offset']}"
            )
        lengths = np.frombuffer(data, "<u8", len(SECTIONS), len(MAGIC))
        sections, offset = {}, len(MAGIC) + lengths.nbytes
        for (name, dtype), length in zip(SECTIONS.items(), lengths):
            sections[name] = np.frombuffer(data, dtype, length, offset)
            offset += sections[name].nbytes + -sections[name].nbytes % 8
        yield frame, sections, EncodedIds(
            *(sections[name] for name in EncodedIds._fields)
        )
