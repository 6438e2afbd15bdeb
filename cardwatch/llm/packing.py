"""Pack documents into training sequences with best-fit packing (Ding et al., 2024) over a length histogram.

`tokenize_into_pieces` tokenizes, `pack_pieces` assigns each piece to a sequence, and `assemble_sequences`
concatenates the token IDs. Best-fit decreasing treats pieces of equal length as interchangeable, so it runs
on the counts per length, and the plan's size depends only on the capacity. Each piece is mapped to a slot
in the plan by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_text_batches,
    to_blobs,
)
from cardwatch.llm.documents import configure_small_batches, select_key_and_text
from cardwatch.llm.vocabularies import read_vocabulary
from cardwatch.llm.word_encoder import TOKEN_ID_DTYPE, WordEncoder
from cardwatch.schemas import LONG, build_schema
from cardwatch.sources.literals import create_local_df
from cardwatch.sources.scratch import materialize

MIN_SALTS = 64


class SlotRange(NamedTuple):
    """Slots in consecutive sequences, `per_sequence` in each, for `pieces` of one `length` starting at `first_rank`."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_into_pieces(
    documents: DataFrame, vocabulary_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece` index, `start` token offset, `length` and `ids`.

    `vocabulary_path` points to a `tokenizers` library file. Each document is encoded as its token IDs followed by
    `end_id`. It is split only if it exceeds `capacity`, into full pieces and a remainder. `ids` holds little-endian
    unsigned 32-bit integers.

    A null or empty text produces one piece containing only `end_id`. Rows are tokenized independently, regardless
    of ID. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(
        read_vocabulary(spark, vocabulary_path)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(broadcast_vocabulary.value)
        for texts in slice_text_batches(batches, 2 * SLICE_BYTES):
            ids, offsets = encoder.encode(texts["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            row_ids = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(row_ids)) - piece_offsets[row_ids]
            piece_lengths = np.minimum(
                doc_lengths[row_ids] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"].take(row_ids),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_blobs(
                        np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE),
                        lengths_to_offsets(piece_lengths),
                    ),
                }
            )

    texts = configure_small_batches(select_key_and_text(documents))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, replacing any existing columns with those names.

    Pieces require `doc_id`, `piece` and a `length` between 1 and `capacity`; any other length raises `ValueError`.
    Sequences are numbered from 0 and filled without gaps. Every row gets a unique slot: ties are broken by a
    content hash, and identical rows are interchangeable. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Lengths can be heavily skewed, so rank within each salt and then add a per-salt offset.
    num_salts = max(MIN_SALTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = pieces.select(
        F.struct("*").alias("row"),
        F.when(
            F.col("length").between(1, capacity), F.col("length").cast("long")
        ).alias("length"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts)).alias("salt"),
    )
    counts = materialize(salted.groupBy("length", "salt").count())
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = create_local_df(
        spark,
        plan_slots(histogram, capacity),
        build_schema(**dict.fromkeys(SlotRange._fields, LONG)),
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    ranked = salted.withColumn("rank", F.row_number().over(salt_window) - 1).join(
        counts.select("length", "salt", rank_offset.alias("earlier")),
        ["length", "salt"],
    )
    slot = F.col("earlier") + F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((slot >= 0) & (slot < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, keeping the pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, using as many sequences as per-piece packing would.

    Sequences with the same layout form a run, `(first_sequence, sequences)`. Each length splits at most two runs and
    a sequence holds fewer than sqrt(2 x capacity) distinct lengths, so the plan size is bounded regardless of counts.
    """
    plan, num_sequences = [], 0
    runs: list[tuple[int, int, int]] = []
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := total - rank:
            best_fit_index = bisect_left(runs, (length,))
            is_new = best_fit_index == len(runs)
            free_space, first_sequence, available = (
                (capacity, num_sequences, remaining)
                if is_new
                else runs.pop(best_fit_index)
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    used * per_sequence,
                    per_sequence,
                    first_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, used))
            if is_new:
                num_sequences += used
            elif used < available:
                insort(runs, (free_space, first_sequence + used, available - used))
    return plan
