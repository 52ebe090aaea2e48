"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of open windows (bins). A document goes into the best-fitting
window; if none fits, the fullest is emitted to make room. Windows still open at the end are merged,
a bounded number of partitions at a time. Only those windows are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    shiftleft,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockwright.llm import text_arrays as arrays
from stockwright.llm.frames import session_settings, settled, text_or_empty
from stockwright.llm.tokenizing import broadcast_tokenizer, get_worker_encoder

_ID_BYTES = 4
_BATCH_PIECES = 256
# Rows are large here, so keep batches small to leave memory for the tokenizer.
_SMALL_BATCHES = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.block.size": str(2 << 20),
}
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "task": pa.int32(),
        "window": pa.int64(),
        "offset": pa.int64(),
    }
)
_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and memory limits for the packer.

    Attributes:
        length: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to each document.
        open_windows: Maximum number of open windows per task.
        max_padding: Maximum unused capacity of an evicted window. A window with more is first
            filled with the start of the document that did not fit. Set this to ``length`` to split
            only long documents.
        fan_in: Number of tasks whose open windows are merged by one task.
    """

    length: int = 4096
    end_id: int = 2
    open_windows: int = 64
    max_padding: int = 32
    fan_in: int = 32

    def __post_init__(self) -> None:
        if min(self.length, self.open_windows) < 1 or self.fan_in < 2:
            raise ValueError(
                "length and open_windows must be at least 1, and fan_in at least 2"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill_from(self, piece: _Piece) -> _Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, tail = piece.cut(self.room)
        # Copy the bytes: a view would keep the whole document in memory, and Arrow never releases it.
        self.pieces.append(head._replace(ids=bytes(head.ids)))
        self.room -= head.length
        return tail


class _Packer:
    """Best-fit packer for one task. Open windows are kept sorted, fullest first."""

    def __init__(self, packing: PackingConfig) -> None:
        self.packing = packing
        self.limit = packing.open_windows
        self.windows: list[_Window] = []

    def place(self, piece: _Piece) -> Iterator[_Window]:
        """Pack all of ``piece``, yielding any windows closed in the process."""
        while piece.length:
            best_fit = bisect_left(self.windows, piece.length, key=_remaining_capacity)
            if best_fit < len(self.windows):
                window = self.windows.pop(best_fit)
            elif piece.length >= self.packing.length or len(self.windows) < self.limit:
                window = _Window(self.packing.length)
            else:
                window = self.windows.pop(0)
                if window.room <= self.packing.max_padding:
                    yield window
                    continue
            piece = window.fill_from(piece)
            if window.room:
                insort(self.windows, window, key=_remaining_capacity)
            else:
                yield window

    def drain(self) -> Iterator[_Window]:
        """Close all windows by repeatedly repacking the emptiest one into the others."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self.limit = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        while self.windows:
            yield self.windows.pop()


def _pack_pieces(
    packing: PackingConfig, pieces: Iterable[_Piece], is_last: bool
) -> Iterator[pa.RecordBatch]:
    """Pack one task's pieces. Pieces in windows that remain open have a null ``window``."""
    packer = _Packer(packing)
    partition_id = TaskContext.get().partitionId()
    window_ids = count()

    def iter_window_rows(windows: Iterable[_Window], closed: bool) -> Iterator[tuple]:
        for window in windows:
            window_id = next(window_ids) if closed else None
            offset = 0
            for piece in window.pieces:
                yield *piece, piece.length, partition_id, window_id, offset
                offset += piece.length

    def iter_rows() -> Iterator[tuple]:
        for piece in pieces:
            yield from iter_window_rows(packer.place(piece), closed=True)
        yield from iter_window_rows(
            packer.drain() if is_last else packer.windows, closed=is_last
        )

    rows = iter_rows()
    while batch_rows := list(islice(rows, _BATCH_PIECES)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)


def _pack_texts(
    packing: PackingConfig, tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = get_worker_encoder(tokenizer)
    end_token = packing.end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_documents() -> Iterator[_Piece]:
        for batch in batches:
            for chunk in arrays.iter_slices(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                doc_ids = batch["doc_id"][chunk].to_pylist()
                bounds = offsets.tolist()
                for doc_id, start, stop in zip(doc_ids, bounds, bounds[1:]):
                    encoded = token_ids[start:stop].astype("<u4").tobytes() + end_token
                    yield _Piece(doc_id, 0, stop - start + 1, memoryview(encoded))

    return _pack_pieces(packing, tokenize_documents(), is_last=False)


def _pack_leftovers(
    packing: PackingConfig, is_last: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces = (
        _Piece(row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
        for batch in batches
        for row in batch.to_pylist()
    )
    return _pack_pieces(packing, pieces, is_last)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token is in exactly one piece.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the submitting machine. Each row has the
    ``doc_id``, the piece's ``start`` in the document, its ``length``, its token ``ids`` as
    little-endian uint32, the document's total ``doc_tokens``, a ``sequence_id`` and the ``offset``
    in that sequence. All sequences but one have at most ``max_padding`` unused token positions.
    Which documents share a sequence depends on the partitioning of ``docs``.

    A null or empty text produces only the end token. Every row is packed, including duplicates and
    rows with a null id. Ties between equally fitting windows go to the least recently updated one.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    packed_df = texts.mapInArrow(partial(_pack_texts, packing, tokenizer), schema)
    with session_settings(docs.sparkSession, _SMALL_BATCHES):
        levels = [settled(packed_df, "pieces")]
    tokenizer.destroy()

    num_tasks = (levels[0].agg(F.max("task")).first()[0] or 0) + 1
    is_last = False
    while not is_last:
        num_tasks = -(-num_tasks // packing.fan_in)
        is_last = num_tasks == 1
        unassigned_df = (
            levels[-1]
            .where("window IS NULL")
            .repartitionById(num_tasks, col("task") % num_tasks)
            .sortWithinPartitions(desc("length"), "doc_id", "start")
        )
        merged_df = unassigned_df.mapInArrow(
            partial(_pack_leftovers, packing, is_last), schema
        )
        levels.append(settled(merged_df, "merged-pieces"))

    def assign_sequence_ids(level: int, pieces: DataFrame) -> DataFrame:
        writer_id = col("task").cast("bigint") * len(levels) + level
        sequence_id = (shiftleft(writer_id, 32) + col("window")).alias("sequence_id")
        return pieces.where("window IS NOT NULL").select(
            "doc_id", "start", "length", "ids", "doc_tokens", sequence_id, "offset"
        )

    return reduce(
        DataFrame.union, [assign_sequence_ids(*level) for level in enumerate(levels)]
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``length`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids, length * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )
