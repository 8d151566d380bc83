"""Tests for sequence packing: tokenizer parity, the bin-packing heuristic and lossless round trips."""

import os
import random
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tallyhouse.llm import packing, queries
from tallyhouse.llm.packing import (
    DEFAULT_TOKENIZER,
    Piece,
    assemble_sequences,
    choose_fill_level,
    pack_documents,
    pack_lane,
)
from tallyhouse.llm.tokens import WordEncoder, supports_per_word_encoding
from tests.helpers import collect_multiset, settings, collect_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_colliding_columns,
    write_documents,
)


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, tokenizer_name=DEFAULT_TOKENIZER, end=(0,)):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


def get_contiguous_lengths(pieces, group_col, offset_col):
    """Return each group's total length, asserting that its pieces start at 0 and have no gaps or overlaps."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def assert_valid_packing(pieces, texts_by_id):
    """Assert that every token is packed exactly once and that at most one sequence is partially filled."""
    token_ids = dict(zip(texts_by_id, reference_token_ids(texts_by_id.values())))
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) // 4 for doc_id, ids in token_ids.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id]) // 4
        assert piece.ids_crc32 == crc32(
            token_ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
    sequence_lengths = sorted(
        get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    )
    assert set(sequence_lengths[1:]) <= {1024} and sequence_lengths[0] <= 1024


def get_packed_lengths(lengths, window, top_up):
    pieces = [
        Piece(doc_id, 0, length, bytes(4 * length), length)
        for doc_id, length in enumerate(lengths)
    ]
    return [
        sum(piece.length for piece in sequence)
        for sequence in pack_lane(pieces, window, top_up)
    ]


def test_per_word_encoding_matches_tokenizer():
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!é漢\0",
        "\N{GRINNING FACE}",
    ]
    fragments += ["'s", "the", "12", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    tokenizer_json = tokenizer_path().read_text("utf-8")
    assert supports_per_word_encoding(tokenizer_json)
    encoder = WordEncoder(tokenizer_json)
    encoded = [
        ids
        for start in range(0, 5000, 500)
        for ids in encoder.encode(pa.array(texts)[start : start + 500])
    ]
    assert [ids.as_py() for ids in encoded] == reference_token_ids(texts, end=())
    assert encoder.encode(pa.array([""])).to_pylist() == [b""]


def test_fill_level_minimises_sum_of_squares():
    rng = np.random.default_rng(1)
    for _ in range(500):
        counts, length = np.array([0, *rng.integers(0, 4, 11), 0]), int(
            rng.integers(1, 13)
        )
        costs = {}
        for level in (
            level for level in range(13 - length) if level == 0 or counts[level]
        ):
            updated_counts = counts.copy()
            updated_counts[[level, level + length]] += [-1, 1]
            costs[level] = (updated_counts[1:-1] ** 2).sum()
        assert choose_fill_level(counts, length) == max(
            level for level in costs if costs[level] == min(costs.values())
        )


def test_packing_is_efficient_without_top_up():
    lengths = np.random.default_rng(2).integers(1, 61, 20_000).tolist()
    sequence_lengths = get_packed_lengths(lengths, 100, top_up=False)
    assert sum(sequence_lengths) == sum(lengths) > 0.995 * 100 * len(sequence_lengths)


def test_packs_pieces_over_half_a_window_with_low_open_token_limit(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_OPEN_TOKENS", 599)
    assert get_packed_lengths([60] * 30, 100, top_up=False) == [60] * 30
    assert get_packed_lengths([60] * 31, 100, top_up=True) == [100] * 18 + [60]


def test_every_token_is_packed_once(spark, typical_dir, tmp_path):
    texts = [
        *pq.read_table(f"{typical_dir}/documents.parquet")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
    ]
    texts += [" a" * 1023, " a" * 1024]
    assert_valid_packing(
        queries.packed_pieces(spark, write_documents(tmp_path, texts)).collect(),
        dict(enumerate(texts)),
    )


def test_packed_sequences_are_independent_of_partitioning(spark):
    texts = [
        generate_text("copy" if doc_id % 3 == 0 else doc_id, doc_id % 17)
        for doc_id in range(600)
    ]
    docs = documents(spark, enumerate(texts))
    pieces_df = pack_documents(
        docs.coalesce(1), window=128, top_up=False, lane_bytes=10_000
    )
    rows = pieces_df.collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        repacked_df = pack_documents(
            docs.repartition(2), window=128, top_up=False, lane_bytes=10_000
        )
        assert set(repacked_df.collect()) == set(rows)

    assert len(rows) == len(texts)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 128, pad_id=7).collect()
    }
    unpacked = {
        row.doc_id: sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
        for row in rows
    }
    assert unpacked == dict(enumerate(reference_token_ids(texts)))
    for sequence in sequences.values():
        assert sequence.ids[4 * sum(sequence.lengths) :] == b"\7\0\0\0" * (
            128 - sum(sequence.lengths)
        )


def test_heavily_duplicated_rows_are_fully_packed_and_balanced_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_COPIES_PER_PAGE", 7)
    monkeypatch.setattr(packing, "_TEXT_BYTES_PER_TASK", 20_000)
    rows = (
        [(None, generate_text("crowd", 5))] * 2000
        + [(-1, None)] * 400
        + [(-2, generate_text("long", 60))] * 50
    )
    rows += [(i % 500, generate_text(i % 500, 5)) for i in range(600)]
    docs = documents(spark, rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        pieces_df = pack_documents(docs, window=128, top_up=False, lane_bytes=20_000)
        pieces = pieces_df.withColumn("task", spark_partition_id()).collect()
    pieces_per_task = Counter(piece.task for piece in pieces)
    assert len(pieces_per_task) > 10 and max(pieces_per_task.values()) < 2 * min(
        pieces_per_task.values()
    )

    encoded = zip(
        (doc_id for doc_id, _ in rows), reference_token_ids(text for _, text in rows)
    )
    expected = Counter(
        (doc_id, i // 4, ids[i : i + 512])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 512)
    )
    assert (
        Counter((piece.doc_id, piece.start, piece.ids) for piece in pieces) == expected
    )
    assert max(get_contiguous_lengths(pieces, "sequence_id", "offset").values()) <= 128

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repacked_df = pack_documents(
            docs.repartition(3), window=128, top_up=False, lane_bytes=20_000
        )
        assert set(collect_tuples(repacked_df)) == {piece[:-1] for piece in pieces}


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(spark):
    tokenizer_name = "word_bpe_49k.json"
    texts = ["Hello,  World\nagain", None]
    assert not supports_per_word_encoding(
        tokenizer_path(tokenizer_name).read_text("utf-8")
    )
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)),
        str(tokenizer_path(tokenizer_name)),
        end_id=9,
    )
    assert dict(collect_tuples(pieces_df, "doc_id", "ids")) == dict(
        enumerate(reference_token_ids(texts, tokenizer_name, end=[9]))
    )


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark):
    docs = with_colliding_columns(
        documents(spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, None, None, None)]),
        "start",
        "ids",
    )
    assert collect_multiset(pack_documents(docs.coalesce(1)), "doc_id", "length") == {
        (None, 2): 1,
        (1, 3): 2,
        (2, 1): 1,
    }


def test_empty_input(spark):
    assert collect_tuples(pack_documents(documents(spark, []))) == []
