"""Encode and decode text with SentencePiece BPE models, matching the library's output exactly.

A sequence of pieces is the BPE encoding of its text if and only if re-encoding each adjacent pair from its characters
reproduces that pair (Berglund and van der Merwe, 2023). Instead of running merges over the whole text, the encoder
therefore picks the longest piece compatible with the previous one, and backtracks when there is none.
"""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from twinshelf.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    from_strings,
    to_binary,
    to_lists,
)
from twinshelf.llm.documents import select_texts
from twinshelf.llm.tasks import Columns, map_text_batches, cache_per_worker
from twinshelf.llm.tokenization import WordEncodingCache
from twinshelf.llm.words import Words

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "\u2581"
PAIR_CACHE_SIZE = 500_000
NO_PIECE = -1
IDS_SCHEMA = "doc_id long, ids array<int>"

# Used to check that a model uses BPE, skips normalization, adds one leading space and has byte fallback.
MODEL_PROBE_TEXT = "  Unbelievably  \ufb01ne \uff21\u0301 tokenizations,\t1234\n\U0001faf6 internationalisation "


def encode_documents(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, without BOS or EOS tokens.

    With `round_trip`, the IDs are also decoded into `text` in the same pass. Null or empty text produces no tokens.
    Rows with a null or duplicate `doc_id` are encoded normally. Other columns are ignored, and empty input produces
    empty output.
    """
    get_model = _make_model_loader(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoded = {
            "doc_id": batch["doc_id"],
            "ids": to_lists(*get_model().encode(batch["text"])),
        }
        return (
            encoded | {"text": list(get_model().decode(encoded["ids"]))}
            if round_trip
            else encoded
        )

    return map_text_batches(
        select_texts(docs),
        encode_batch,
        f"{IDS_SCHEMA}, text string" if round_trip else IDS_SCHEMA,
    )


def decode_documents(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Null IDs are skipped, and out-of-vocabulary IDs fail the job.
    """
    get_model = _make_model_loader(encoded_docs.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(list(get_model().decode(id_lists)), pa.string())

    return encoded_docs.withColumn("text", decode("ids"))


class BacktrackingEncoder:
    """Backtracking BPE encoder for strings whose characters are all in the vocabulary."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        self._scores = scores
        self._spelling = {NO_PIECE: ""} | {
            piece_id: piece for piece, piece_id in ids.items()
        }
        self._size = {piece_id: len(piece) for piece, piece_id in ids.items()}
        self._longest_prefix = {
            piece_id: next(
                (
                    ids[piece[:end]]
                    for end in range(len(piece) - 1, 0, -1)
                    if piece[:end] in ids
                ),
                NO_PIECE,
            )
            for piece, piece_id in ids.items()
        }
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in ids.items():
            self._automaton.add_word(piece, (len(piece) - 1, piece_id))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode `text` as piece IDs in linear time.

        Only one valid sequence ends at any position, so a failed position is never retried.
        """
        longest_match = [NO_PIECE] * (len(text) + 1)
        for last_index, (start_offset, piece_id) in self._automaton.iter(text):
            longest_match[last_index - start_offset] = piece_id
        failed_bitset = bytearray(len(text) // 8 + 1)
        piece_lengths = self._size
        longest_prefix = self._longest_prefix
        is_compatible = self._fits

        piece_ids = [NO_PIECE]
        position = 0
        piece_id = longest_match[0]
        while piece_id != NO_PIECE:
            end = position + piece_lengths[piece_id]
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                piece_ids[-1], piece_id
            ):
                piece_ids.append(piece_id)
                position, piece_id = end, longest_match[end]
            elif (piece_id := longest_prefix[piece_id]) == NO_PIECE:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece_id = piece_ids.pop()
                position -= piece_lengths[piece_id]
        return piece_ids[1:]

    def _fits(self, left_id: int, right_id: int) -> bool:
        cache_key = left_id << 32 | right_id
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= PAIR_CACHE_SIZE:
                self._compatible.clear()
            pair = [
                piece
                for piece in (self._spelling[left_id], self._spelling[right_id])
                if piece
            ]
            is_compatible = self._compatible[cache_key] = (
                self._merge("".join(pair)) == pair
            )
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair forms a vocabulary piece."""
        parts, get_score = list(text), self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, -np.inf) for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -np.inf:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts


class PieceModel:
    """Batch encoder and decoder for a SentencePiece model. Uses literal spaces internally, not `SPACE_MARKER`."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in regular_ids
        }
        alphabet = set("".join(vocab))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if (
            spans_words
            or not alphabet <= vocab.keys()
            or not all(map(processor.is_byte, self._byte_ids))
        ):
            raise ValueError(
                "the model must fall back to bytes, and its pieces must not span words"
            )

        self._backtracker = BacktrackingEncoder(
            vocab,
            {piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()},
        )
        self._alphabet = frozenset(alphabet)
        self._foreign = re.compile(f"([^{re.escape(''.join(sorted(alphabet)))}]+)")
        self._stands_alone = np.array(
            [byte < 128 and chr(byte) not in alphabet for byte in range(256)]
        )
        self._memo = WordEncodingCache(lambda words: map(self._encode_word, words))

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        self._has_space = np.array(
            [
                piece_bytes.get(piece_id, b"")[:1] == b" "
                for piece_id in range(len(processor))
            ]
        )
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        # Map special IDs to an invalid UTF-8 byte so that their rows fall back to the SentencePiece decoder.
        self._surfaces = pa.array(
            [piece_bytes.get(piece_id, b"\xff") for piece_id in range(len(processor))]
        )

        if self.encode(pa.array([MODEL_PROBE_TEXT]))[0].tolist() != processor.encode(
            MODEL_PROBE_TEXT
        ):
            raise ValueError(
                "the model must be of the merge type, add a leading space and not normalize text"
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text.

        No piece crosses the start of a run of spaces, so texts are split there and each distinct word is encoded once.
        """
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, bounds = from_strings(prefixed_texts)
        is_space = data == ord(" ")
        is_standalone = self._stands_alone[data]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | is_standalone[1:] | is_standalone[:-1]
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        dict_encoded = to_binary(data, word_bounds).dictionary_encode()
        return self._memo.ids(
            Words(
                dict_encoded.dictionary,
                dict_encoded.indices.to_numpy(),
                np.searchsorted(word_bounds, bounds),
            )
        )

    def decode(self, id_lists: pa.Array) -> Iterator[str]:
        """Decode each ID list by concatenating its pieces' bytes and stripping the leading space added by encoding."""
        ids = id_lists.flatten()
        bounds = lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        if ids.null_count:
            ids, bounds = (
                ids.drop_null(),
                lengths_to_bounds(np.asarray(ids.is_valid()))[bounds],
            )
        for start, stop in pairwise(bounds.tolist()):
            token_ids = ids[start:stop]
            data, _ = from_strings(self._surfaces.take(token_ids))
            prefix_length = int(
                len(token_ids) and self._has_space[token_ids[0].as_py()]
            )
            try:
                yield data[prefix_length:].tobytes().decode()
            except UnicodeDecodeError:
                yield self._library.decode(token_ids.to_pylist())

    def _encode_word(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return self._backtracker.encode(word)
        ids = []
        for index, part in enumerate(self._foreign.split(word)):
            ids += (
                [self._byte_ids[byte] for byte in part.encode()]
                if index % 2
                else self._backtracker.encode(part)
            )
        return ids


def _make_model_loader(spark: SparkSession, path: str) -> Callable[[], PieceModel]:
    """Validate the model file on the driver and return a loader that caches the model per worker."""
    model_proto = Path(path).read_bytes()
    PieceModel(model_proto)
    return cache_per_worker(spark, PieceModel, model_proto)
