"""Best-fit packing of documents into training sequences of several lengths.

Documents are placed from the longest to the shortest into the open sequence
with the least room left that still fits.  Where none fits, the sequence length
with the least cost for each word that the remaining pieces can really fill in it is
opened: three texts of 600 words fill 2048 better than one fills 1024.  At the end each
sequence shrinks to the shortest permitted length that holds its contents.
Documents longer than every sequence are cut into pieces; nothing is dropped.

Each task packs its own documents in blocks, so nothing is shuffled and at most
one badly filled sequence is left for each block.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, table

#: Permitted sequence lengths, in words.
LENGTHS = (1024, 2048, 4096, 8192)
#: Pieces that are packed together.
BLOCK = 50_000
#: Cost of a sequence besides its length, and the length at which attention costs
#: as much as everything else.
OVERHEAD, ATTENTION = 64, 32_768

Piece = tuple[int, int, int]
"""(length, document, first word)"""


def cost(length: int) -> float:
    """What a sequence of this length costs to train on."""
    return OVERHEAD + length * (1 + length / ATTENTION)


def fillable(room: int, sizes: list[int], counts: Counter[int]) -> int:
    """How many words of the remaining pieces fit into ``room``, the longest taken
    first.  ``sizes`` are their different lengths in rising order."""
    used, at = 0, len(sizes)
    while at := min(at, bisect_right(sizes, room - used)):
        at -= 1
        if not sizes[at]:
            break
        used += sizes[at] * min(counts[sizes[at]], (room - used) // sizes[at])
    return used


def pack(pieces: list[Piece], lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, int, list[Piece]]]:
    """Sequences as (length, used, pieces).  No piece is longer than the longest
    permitted length; pieces without words take no room."""
    lengths = tuple(sorted(lengths))
    counts = Counter(p[0] for p in pieces)
    sizes = sorted(counts)
    rooms: list[tuple[int, int]] = []
    bins: list[tuple[int, list[Piece]]] = []
    for piece in sorted(pieces, key=lambda p: -p[0]):
        size = piece[0]
        counts[size] -= 1
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            while sizes[-1] > size:
                sizes.pop()
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / max(1, fillable(n - size, sizes, counts) + size))
            number = len(bins)
            bins.append((room, []))
        bins[number][1].append(piece)
        insort(rooms, (room - size, number))
    out = []
    for _, held in bins:
        used = sum(p[0] for p in held)
        out.append((next(n for n in lengths if n >= used), used, held))
    return out


def pack_documents(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS, block: int = BLOCK) -> DataFrame:
    """Pack documents (doc_id, n_words) into sequences.

    Returns one row for each sequence: sequence_id, length, used, doc_ids, starts
    (first word of each piece in its document) and sizes.  Every row of ``sizes``
    is placed, also repeated ones; a null size counts as 0.
    """
    longest = max(lengths)
    names = ["sequence_id", "length", "used", "doc_ids", "starts", "sizes"]
    many = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33

        def packed(pieces: list[Piece]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for length, used, held in pack(pieces, lengths):
                rows.append((number, length, used, [p[1] for p in held], [p[2] for p in held], [p[0] for p in held]))
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                zip(*rows), [pa.int64(), pa.int32(), pa.int32(), many, many, many])], names)

        pieces: list[Piece] = []
        for batch in batches:
            for doc_id, size in zip(batch.column("doc_id").to_pylist(), batch.column("n_words").to_pylist()):
                for start in range(0, max(size, 1), longest):
                    pieces.append((min(longest, size - start), doc_id, start))
                    if len(pieces) >= block:
                        yield packed(pieces)
                        pieces = []
        if pieces:
            yield packed(pieces)

    return (sizes.select(F.col("doc_id").cast("long"), F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"))
            .mapInArrow(run, "sequence_id long, length int, used int, doc_ids array<long>, starts array<long>, "
                             "sizes array<long>"))


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every document; a null text has none."""
    return docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(f"[^{SPACE}]+")), F.lit(0)).alias("n_words"))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences that hold every document."""
    return pack_documents(count_words(table(spark, data_dir, "documents")))


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences that hold every one of ``docs``."""
    return pack_documents(count_words(docs))
