"""Pack tokenized documents into training windows with the online sum-of-squares algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). An array counts the open windows at each
fill level, and every piece is assigned to the level that minimizes the sum of the squared counts. This keeps a few
windows open at every level, so later pieces often fill one exactly.

The algorithm is sequential, so pieces are hash-partitioned into bounded-size *lanes* that are packed independently.
Lane assignment and ordering depend only on the data, so results are deterministic across clusters and task retries.
Duplicate rows have the same hash, so a hot key (the ``crowd`` column) that would overflow a lane is tokenized once
and then salted with a copy number to spread it across lanes.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.buffers import slice_texts
from tallyhouse.llm.rows import column, document_key
from tallyhouse.llm.text import text_or_empty
from tallyhouse.llm.tokens import (
    ID_TYPE,
    Encoder,
    WordEncoder,
    supports_per_word_encoding,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import repartition_for_fanout
from tallyhouse.operators.staging import stage
from tallyhouse.session import get_fixed_partition_count

WINDOW = 1024
LANE_BYTES = 16 * 2**20
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, doc_crc32 long"
_ID_BYTES = ID_TYPE.itemsize
_TEXT_BYTES_PER_CHUNK = 4 * 2**20
_PIECES_PER_BATCH = 2048
_COPIES_PER_PAGE = 2**14
_BYTES_PER_ROW = 64
_MAX_OPEN_TOKENS = 2**24
_TEXT_BYTES_PER_TASK = 512 * 2**20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc: Any
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        remainder = self._replace(
            start=self.start + length, length=self.length - length, ids=tail
        )
        return self._replace(length=length, ids=head), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    *,
    end_id: int = 0,
    top_up: bool = True,
    lane_bytes: int = LANE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into windows, returning one row per piece.

    Each row has the document id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Each document is terminated with ``end_id`` and split into full windows plus one remainder, so a document that
    fits in a window stays intact. ``ids`` holds little-endian unsigned 32-bit integers. At the end of a lane (about
    ``lane_bytes`` of text), ``top_up`` splits pieces from the emptiest open windows to fill the others, leaving one
    window per lane to be padded. Disable it to avoid these extra splits at the cost of more padding.

    ``tokenizer_file`` is read on the driver and defaults to a file in ``$TOKENIZER_DIR``. Null or empty text yields
    only ``end_id``, and long texts are not truncated. Duplicate rows are each packed, and null ids are preserved.
    Ties between fill levels go to the fullest. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or lane_bytes < 1:
        raise ValueError("window and lane_bytes must be positive")
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = docs.select(
        column(id_col).alias("doc"), text_or_empty(column(text_col)).alias("text")
    )
    key_sizes = _compute_hot_key_sizes(texts, lane_bytes)
    total_bytes, n_hot_keys = key_sizes.agg(
        coalesce(F.sum("bytes"), lit(1)), count("crowd")
    ).first()
    n_lanes = math.ceil(total_bytes / lane_bytes)

    split_texts = partial(
        _tokenize_and_split, definition=definition, window=window, end_id=end_id
    )
    pieces = (
        _split_and_number_copies(texts, key_sizes, split_texts)
        if n_hot_keys
        else split_texts(texts).withColumn("copy", lit(0))
    )
    piece_hash = xxhash64("doc", "start", "ids", "doc_crc32", "copy")
    # The session's partitions are sized for text, and token ids can take up to _ID_BYTES times as much space.
    scaled_partitions = _ID_BYTES * get_fixed_partition_count(docs.sparkSession)
    n_tasks = min(
        n_lanes, max(scaled_partitions, math.ceil(total_bytes / _TEXT_BYTES_PER_TASK))
    )
    partitioned = (
        pieces.select(
            pmod(piece_hash, lit(n_lanes)).alias("lane"),
            piece_hash.alias("draw"),
            *Piece._fields,
        )
        .repartitionById(n_tasks, (col("lane") % n_tasks).cast("int"))
        .sortWithinPartitions("lane", "draw", "doc", "start", "doc_tokens")
        .drop("draw")
    )
    schema = (
        StructType([pieces.schema[name] for name in Piece._fields])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lane, rows in groupby(_iter_rows(batches), itemgetter(0)):
            for window_index, window_pieces in enumerate(
                pack_lane((Piece(*row[1:]) for row in rows), window, top_up)
            ):
                offset = 0
                for piece in window_pieces:
                    yield *piece, window_index * n_lanes + lane, offset
                    offset += piece.length

    packed = partitioned.mapInArrow(
        lambda batches: _iter_record_batches(pack_partition(batches), arrow_schema),
        schema,
    )
    return packed.withColumnRenamed("doc", id_col)


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``window`` and its piece ``lengths`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        "pieces", lit(b""), lambda ids, piece: concat(ids, piece["ids"])
    )
    padded_ids = rpad(
        token_ids, window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level where adding a piece minimizes the sum of squared ``counts``; 0 opens a new window.

    ``counts`` has an entry for every level from 0 to the window size. Empty and full windows are not counted.
    """
    window = len(counts) - 1
    source_counts = counts[: window - length + 1]
    target_counts = counts[length:]
    # Removing a window from a level with n windows changes the sum by 1 - 2n; adding one changes it by 1 + 2n.
    removal_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
    removal_delta[0] = 0
    total_delta = removal_delta + 1 + 2 * target_counts
    total_delta[-1] = removal_delta[-1]
    return window - length - int(total_delta[::-1].argmin())


def pack_lane(
    pieces: Iterable[Piece], window: int, top_up: bool = True
) -> Iterator[list[Piece]]:
    """Pack a stream of pieces into windows, yielding each window as soon as it is full.

    If piece lengths never add up to a full window, open windows would accumulate without bound. They are therefore
    flushed whenever they exceed the memory budget, as well as at the end of the stream.
    """
    counts = np.zeros(window + 1, np.int64)
    open_windows: dict[int, list[list[Piece]]] = defaultdict(list)
    open_tokens = 0
    for piece in pieces:
        level = choose_fill_level(counts, piece.length)
        window_pieces = open_windows[level].pop() if level else []
        counts[level] -= bool(level)
        window_pieces.append(piece)
        level += piece.length
        open_tokens += piece.length
        if level == window:
            open_tokens -= window
            yield window_pieces
        else:
            open_windows[level].append(window_pieces)
            counts[level] += 1
        if open_tokens > _MAX_OPEN_TOKENS:
            yield from _flush_windows(open_windows, window, top_up)
            open_windows.clear()
            counts[:] = open_tokens = 0
    yield from _flush_windows(open_windows, window, top_up)


def _flush_windows(
    open_windows: dict[int, list[list[Piece]]], window: int, top_up: bool
) -> Iterator[list[Piece]]:
    sorted_windows = deque(
        pieces for level in sorted(open_windows) for pieces in open_windows[level]
    )
    while sorted_windows:
        fullest_window = sorted_windows.pop()
        remaining_capacity = window - sum(piece.length for piece in fullest_window)
        while top_up and remaining_capacity and sorted_windows:
            piece = sorted_windows[0].pop()
            if piece.length > remaining_capacity:
                piece, remainder = piece.cut(remaining_capacity)
                sorted_windows[0].append(remainder)
            elif not sorted_windows[0]:
                sorted_windows.popleft()
            fullest_window.append(piece)
            remaining_capacity -= piece.length
        yield fullest_window


def _compute_hot_key_sizes(texts: DataFrame, lane_bytes: int) -> DataFrame:
    """Sum ``copies`` and ``bytes`` per hot key (``crowd``), grouping all other rows under a null key."""
    row_bytes = octet_length("text").cast("long") + _BYTES_PER_ROW
    row_sizes = texts.select(
        document_key("doc", "text").alias("crowd"),
        lit(1).alias("copies"),
        row_bytes.alias("bytes"),
    )
    totals = [F.sum(name).alias(name) for name in ("copies", "bytes")]
    hot_key = when((col("copies") > 1) & (col("bytes") > lane_bytes), col("crowd"))
    return stage(
        row_sizes.groupBy("crowd")
        .agg(*totals)
        .groupBy(hot_key.alias("crowd"))
        .agg(*totals)
    )


def _split_and_number_copies(
    texts: DataFrame,
    key_sizes: DataFrame,
    split_texts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split all texts into pieces, salting hot keys with a ``copy`` number. Copies are generated in batches."""
    hot_keys = key_sizes.select("crowd", "copies").dropna()
    keyed = texts.withColumn("crowd", document_key("doc", "text"))
    regular_pieces = split_texts(
        lookup_join(keyed, hot_keys, ["crowd"], "left_anti").drop("crowd")
    ).withColumn("copy", lit(0))

    distinct_hot_docs = lookup_join(keyed, hot_keys, ["crowd"], "inner").dropDuplicates(
        ["crowd"]
    )
    hot_pieces = split_texts(
        distinct_hot_docs.select(
            struct(col("doc").alias("id"), "copies").alias("doc"), "text"
        )
    )
    pages = hot_pieces.withColumn(
        "page", explode(sequence(lit(1), "doc.copies", lit(_COPIES_PER_PAGE)))
    )
    copy_numbers = sequence(
        "page", least("doc.copies", col("page") + _COPIES_PER_PAGE - 1)
    )
    salted_pieces = repartition_for_fanout(
        pages, "doc_crc32", "start", "page"
    ).withColumn("copy", explode(copy_numbers))
    return regular_pieces.unionByName(
        salted_pieces.withColumn("doc", col("doc.id")).drop("page")
    )


def _tokenize_and_split(
    texts: DataFrame, definition: str, window: int, end_id: int
) -> DataFrame:
    schema = StructType([texts.schema["doc"], *StructType.fromDDL(_PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    encoder_cls = WordEncoder if supports_per_word_encoding(definition) else Encoder
    end_id_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(definition)
            chunks = slice_texts(batch["text"], _TEXT_BYTES_PER_CHUNK)
            encoded = (
                ids + end_id_bytes
                for chunk in chunks
                for ids in encoder.encode(chunk).to_pylist()
            )
            for doc, ids in zip(batch["doc"].to_pylist(), encoded):
                n_tokens = len(ids) // _ID_BYTES
                checksum = crc32(ids)
                for start in range(0, n_tokens, window):
                    length = min(window, n_tokens - start)
                    yield doc, start, length, ids[
                        start * _ID_BYTES : (start + length) * _ID_BYTES
                    ], n_tokens, checksum

    sanitized = texts.withColumn("text", make_valid_utf8("text"))
    return sanitized.mapInArrow(
        lambda batches: _iter_record_batches(iter_pieces(batches), arrow_schema), schema
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _PIECES_PER_BATCH):
            yield from zip(
                *(
                    values.to_pylist()
                    for values in batch.slice(start, _PIECES_PER_BATCH).columns
                )
            )


def _iter_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            [list(values) for values in zip(*batch_rows)], schema=schema
        )
