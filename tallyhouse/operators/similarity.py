"""Similarity self-join that finds all text pairs within edit distance 2, using blocking to avoid a cross join.

Each *block* has *indexed* texts of one length, flagged by ``is_resident``. Every entry in the block, of that length
or up to two characters longer, is compared with them. A block with too many indexed texts is split using the
pigeonhole principle: if an indexed text is divided into four segments, two edits leave at least two intact, so any
match shares two segments with it at nearly the same positions. Each choice of two segments therefore defines a
smaller block, in which only the other two segments (half the text) can distinguish entries. Splitting repeats while
a block is oversized, so it adapts to common names and long shared prefixes without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.shaping import (
    explode_records,
    repartition_for_fanout,
    union_all,
)
from tallyhouse.operators.staging import stage

MAX_EDITS = 2

_NUM_SEGMENTS = 4
# Pairs of (the entry's extra length, the length change in the first edited segment). Equal-length texts are
# matched in the direction in which the insertion precedes the deletion.
_LENGTH_DELTAS = ((0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def find_similar_pairs(
    df: DataFrame,
    id_col: str,
    text: str,
    group_cols: Sequence[str],
    block_size: int = 64,
) -> DataFrame:
    """Return all row pairs (``id_a`` < ``id_b``) with equal ``group_cols`` and texts within edit distance 2.

    ``distance`` is the Levenshtein distance in code points. ``block_size`` controls how many texts, or duplicates of
    one text, are processed together. It affects performance but not the result.
    """
    key_cols = [*group_cols, text]
    texts = stage(
        df.groupBy(*key_cols).agg(
            F.min(id_col).alias("text_id"), count("*").alias("copies")
        )
    )
    # Salt each text's duplicates into buckets so that pairs for a very common text are generated by many tasks.
    texts = texts.withColumn("n_lots", ceil(col("copies") / block_size))
    salted_rows = lookup_join(df, texts, key_cols, "inner").select(
        "text_id",
        pmod(xxhash64(id_col), "n_lots").alias("lot"),
        col(id_col).alias("member"),
    )

    ref = struct("text_id", "n_lots")
    exact_matches = texts.filter("copies > 1").select(
        ref.alias("a"), ref.alias("b"), lit(0).alias("distance")
    )
    distinct_texts = texts.select(
        ref.alias("ref"), struct(*group_cols).alias("group"), col(text).alias("text")
    )
    return _expand_to_row_pairs(
        exact_matches.unionByName(_find_similar_texts(distinct_texts, block_size)),
        salted_rows,
    )


def _expand_to_row_pairs(text_pairs: DataFrame, salted_rows: DataFrame) -> DataFrame:
    """Expand text pairs into row pairs by joining each row of text ``a`` to every salt bucket of text ``b``."""
    probe_rows = lookup_join(
        salted_rows,
        text_pairs.withColumn("text_id", col("a.text_id")),
        ["text_id"],
        "inner",
    ).select(
        col("member").alias("visitor"),
        col("b.text_id").alias("text_id"),
        explode(sequence(lit(0), col("b.n_lots") - 1)).alias("lot"),
        "distance",
    )
    return (
        repartition_for_fanout(probe_rows, "text_id", "lot")
        .join(salted_rows, ["text_id", "lot"])
        .filter("distance > 0 OR visitor < member")
        .select(
            least("visitor", "member").alias("id_a"),
            greatest("visitor", "member").alias("id_b"),
            "distance",
        )
    )


def _find_similar_texts(texts: DataFrame, block_size: int) -> DataFrame:
    """Return the unique pairs (``a``, ``b``) of different texts in the same group that are within ``MAX_EDITS``."""
    entries = texts.withColumn("surplus", explode(sequence(lit(0), lit(MAX_EDITS))))
    indexed_length = length("text") - col("surplus")
    entries = entries.withColumns(
        {
            "block": xxhash64("group", indexed_length),
            "rest": col("text"),
            "is_resident": col("surplus") == 0,
        }
    )
    matches = []
    while True:
        # Indexed texts that differ in at most two characters all match each other, so splitting would save no work.
        splittable = entries.filter(col("is_resident") & (length("rest") > MAX_EDITS))
        oversized = stage(
            splittable.groupBy("block")
            .count()
            .filter(col("count") > block_size)
            .select("block")
        )
        matches.append(
            _compare(lookup_join(entries, oversized, ["block"], "left_anti"))
        )
        if oversized.isEmpty():
            return union_all(matches).distinct()
        entries = stage(
            _split_blocks(
                repartition_for_fanout(
                    lookup_join(entries, oversized, ["block"], "left_semi"), "ref"
                )
            )
        )


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per combination of two edited segments and their length changes."""
    edit_patterns = [
        {
            "first": first,
            "second": second,
            "for_surplus": total_delta,
            "growth": first_delta,
        }
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for total_delta, first_delta in _LENGTH_DELTAS
        # For adjacent segments, it does not matter which one changed length.
        if second > first + 1 or first_delta == total_delta // 2
    ]
    exploded = entries.select("*", explode_records(edit_patterns)).filter(
        "surplus = for_surplus"
    )

    indexed_length = length("rest") - col("surplus")
    first = col("first")
    second = col("second")
    first_delta = col("growth")

    def get_segment_start(segment: Column) -> Column:
        return floor(segment * indexed_length / _NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + first_delta,
        get_segment_start(second) + first_delta,
        get_segment_start(second + 1) + col("surplus"),
        length("rest"),
    ]
    prefix, first_edited, middle, second_edited, suffix = (
        col("rest").substr(start + 1, end - start)
        for start, end in pairwise(boundaries)
    )
    return exploded.withColumns(
        {
            "block": xxhash64("block", first, second, prefix, middle, suffix),
            "rest": concat(first_edited, second_edited),
            "is_resident": col("is_resident") & (first_delta == 0),
        }
    ).select(*entries.columns)


def _compare(entries: DataFrame) -> DataFrame:
    indexed_texts = entries.filter("is_resident").select(
        "block",
        "group",
        col("ref").alias("resident"),
        col("text").alias("resident_text"),
    )
    candidates = lookup_join(
        entries, indexed_texts, ["block", "group"], "inner"
    ).filter("ref != resident")
    distance = levenshtein("text", "resident_text", MAX_EDITS)
    return candidates.filter(distance >= 0).select(
        least("ref", "resident").alias("a"),
        greatest("ref", "resident").alias("b"),
        distance.alias("distance"),
    )
