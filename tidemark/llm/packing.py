"""Pack tokenised documents into fixed-length sequences by bin completion.

Only the number of pieces of each length matters for a plan, and there are at most ``CAPACITY`` lengths. The plan takes the
longest piece left, completes its sequence with the filling that wastes least, and repeats that sequence as often as
the counts allow. Documents never pass through the driver: each piece gets its rank among those of its length and
looks its place up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.text import releasing, text_slices
from tidemark.llm.tokens import encoder, read_tokenizer
from tidemark.session import ensure_importable

CAPACITY = 2048
#: Partial fillings tried for one sequence before the best one so far is taken.
TRIES = 2000
#: Pieces of one length that are ranked together.
RANKED = 50_000


def complete(counts: np.ndarray, room: int, tries: int = TRIES) -> list[int]:
    """Lengths that fill ``room`` with least waste, longest first.

    Branch and bound: the first branch always takes the longest piece that fits (best fit), which gives the first
    incumbent. Longer pieces go first, so a filling that another dominates by holding one longer piece in place of
    shorter ones comes later and only replaces it if it wastes less. A branch ends when even all pieces up to its next
    length cannot beat the incumbent; the search ends at no waste.
    """
    lengths = np.flatnonzero(counts[:room + 1])[::-1]
    if len(lengths) == 0:
        return []
    # all tokens in pieces of this length or shorter: the most that a branch can still add
    supply = np.cumsum((lengths * counts[lengths])[::-1])[::-1]
    best, least, left = [], room, tries
    stack = [(0, room, ())]
    while stack and left > 0:
        at, free, taken = stack.pop()
        if free < least:
            best, least = list(taken), free
            if free == 0:
                break
        at = max(at, len(lengths) - int(np.searchsorted(lengths[::-1], free, side="right")))
        if at >= len(lengths) or free - min(free, int(supply[at])) >= least:
            continue
        left -= 1
        length = int(lengths[at])
        stack.append((at + 1, free, taken))
        used = taken.count(length)
        if used < counts[length]:
            stack.append((at if used + 1 < counts[length] else at + 1, free - length, (*taken, length)))
    return best


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for so many pieces of each length: (length, first rank, end rank, first sequence, offset, per sequence).

    Pieces of one length with ranks from the first to before the end go to successive sequences, ``per sequence`` to
    each, one after the other from the offset on.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.items():
        counts[length] = n
    ranks, places, sequence = np.zeros(capacity + 1, np.int64), [], 0
    longest = capacity
    while True:
        while longest > 0 and counts[longest] == 0:
            longest -= 1
        if longest == 0:
            return places
        counts[longest] -= 1
        filling = [longest, *complete(counts, capacity - longest)]
        counts[longest] += 1
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((counts[lengths] // uses).min())
        offset = 0
        for length, use in zip(lengths[::-1].tolist(), uses[::-1].tolist()):
            first = int(ranks[length])
            places.append((length, first, first + times * use, sequence, offset, use))
            ranks[length] += times * use
            offset += length * use
        counts[lengths] -= uses * times
        sequence += times


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Cut every document (doc_id, text) into pieces of at most ``capacity`` ids, a closing id 0 included.

    Returns doc_id, piece (from 0), start (the document's ids before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers) and, if asked for, ids. A null text counts as empty and is one piece.
    """
    ensure_importable()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column(1)):
                rows, piece, start, length, crc, kept = [], [], [], [], [], []
                for row, ids in enumerate(words.encode(batch.column(1).slice(first, end - first).to_pylist()), first):
                    ids = np.append(ids, np.uint32(0)).astype("<u4")
                    for k, a in enumerate(range(0, len(ids), capacity)):
                        own = ids[a:a + capacity]
                        rows.append(row), piece.append(k), start.append(a), length.append(len(own)), crc.append(zlib.crc32(own.tobytes()))
                        if with_ids:
                            kept.append(own.astype(np.int32))
                columns = [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.record_batch(columns + [pa.array(kept, pa.list_(pa.int32()))] * with_ids, names + ["ids"] * with_ids)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(releasing(run), schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is between 1 and ``capacity``.

    The pieces of a sequence follow each other without a gap from offset 0. All other columns stay; pieces that are
    equal in every column still get places of their own, and no pieces give no sequences.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    sizes = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``capacity`` rows
    places = spark.createDataFrame(plan_sequences(sizes, capacity) or [(0, 0, 0, 0, 0, 1)],
                                   "place_length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, place_offset bigint, uses bigint")
    # ranks within a length, counted in parts so that a frequent length is shared by many tasks
    part = F.pmod(F.xxhash64(*pieces.columns[:2]), F.lit(max(1, sum(sizes.values()) // RANKED)))
    parted = stored(pieces.withColumn("place_part", part), "pieces")
    before = (parted.groupBy(F.col("length").alias("part_length"), F.col("place_part").alias("part_number")).agg(F.count("*").alias("n"))
              .withColumn("part_first", F.sum("n").over(Window.partitionBy("part_length").orderBy("part_number")) - F.col("n")))
    ranked = (parted.withColumn("place_rank", F.row_number().over(Window.partitionBy("length", "place_part").orderBy(*pieces.columns[:2])) - 1)
              .join(before, (F.col("length") == F.col("part_length")) & (F.col("place_part") == F.col("part_number")))
              .withColumn("place_rank", F.col("place_rank") + F.col("part_first")))
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("place_length")) & (F.col("place_rank") >= F.col("first_rank"))
                         & (F.col("place_rank") < F.col("end_rank")))
    since = F.col("place_rank") - F.col("first_rank")
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.floor(since / F.col("uses"))).alias("sequence_id"),
                         (F.col("place_offset") + since % F.col("uses") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack whole documents (doc_id, text); ``tokenizer`` is the path of its JSON file."""
    return pack(token_pieces(docs, read_tokenizer(tokenizer), capacity, with_ids), capacity)


def packing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
