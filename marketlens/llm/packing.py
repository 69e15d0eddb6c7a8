"""Pack tokenized documents into training sequences of similar cost.

The cost of a piece of a document is its tokens plus a share of their square,
as attention looks at every pair of them. Within a group of documents the
costliest piece goes first, each to the sequence of lowest cost that has room
for it. A piece that fits nowhere is cut, so that no room is left over. Groups are
consecutive documents of one partition: nothing is shuffled, and no task
holds more than one group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokens import encoder, read_tokenizer
from marketlens.llm.words import slices

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Some consecutive tokens of a document."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int


def rooms(tokens: int, length: int) -> np.ndarray:
    """Sizes of sequences that hold exactly ``tokens``: full ones, and one for each binary digit of the rest."""
    rest = tokens % length
    return np.array([length] * (tokens // length) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1])


def balanced(lengths: list[int], room: np.ndarray, attention: float) -> Iterator[tuple[int, int, int, int]]:
    """Deal pieces to sequences: piece, first token, tokens and sequence of each part.

    ``room`` is the space of each sequence; all of it together must suffice.
    """
    room, cost = room.copy(), np.zeros(len(room))
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        done = 0
        while done < lengths[piece]:
            left = lengths[piece] - done
            fits = np.flatnonzero(room >= left)
            sequence = int(fits[cost[fits].argmin()] if len(fits) else room.argmax())
            part = min(left, int(room[sequence]))
            room[sequence] -= part
            cost[sequence] += part + attention * part * part
            yield piece, done, part, sequence
            done += part


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, attention: float = 1 / 24576, group_tokens: int = 1 << 20
) -> DataFrame:
    """Pieces of all documents (doc_id, text), each with its place in a sequence of at most ``length`` tokens.

    ``tokenizer`` is the file of a tokenizer that drops blanks. Each document ends with
    ``end_id``, so null and blank texts are one token long. ``start`` counts the document's tokens before
    the piece, ``ids`` holds its tokens as little-endian 32-bit numbers, ``offset`` is its place in the sequence. All
    sequences are full, but for a few at the end of each partition, whose lengths are powers of two.
    ``attention`` is the weight of a squared length in the cost; the default suits a model 4096 wide.
    Repeated rows are documents of their own, and other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def table(pieces: list[Piece], sequences: int) -> tuple[pa.RecordBatch, int]:
        lengths = [len(p.ids) for p in pieces]
        room = rooms(sum(lengths), length)
        used, rows = [0] * len(room), []
        for i, first, part, sequence in balanced(lengths, room, attention):
            piece = pieces[i]
            ids = piece.ids[first : first + part].astype("<u4").tobytes()
            rows.append((piece.doc_id, piece.start + first, part, ids, piece.doc_tokens, sequences + sequence, used[sequence]))
            used[sequence] += part
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names), len(room)

    types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, waiting, tokens = encoder(definition.value).encode, [], 0
        sequences = TaskContext.get().partitionId() << 40
        for batch in batches:
            types[0] = batch.column(0).type
            for low, high in slices(batch.column(1)):
                ids, counts = tokenize(batch.column(1)[low:high])
                ends = np.cumsum(counts)
                for doc_id, a, b in zip(batch.column(0)[low:high].to_pylist(), (ends - counts).tolist(), ends.tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    for start in range(0, len(own), length):
                        waiting.append(Piece(doc_id, start, own[start : start + length], len(own)))
                    tokens += len(own)
                    if tokens >= group_tokens:
                        # What exceeds whole sequences waits for the next group.
                        over, later = tokens % length, []
                        while over:
                            last = waiting.pop()
                            cut = max(0, len(last.ids) - over)
                            if cut:
                                waiting.append(last._replace(ids=last.ids[:cut]))
                            later.append(last._replace(start=last.start + cut, ids=last.ids[cut:]))
                            over -= len(last.ids) - cut
                        out, n = table(waiting, sequences)
                        yield out
                        waiting, sequences, tokens = later[::-1], sequences + n, tokens % length
        if waiting:
            yield table(waiting, sequences)[0]

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {key}, {PIECES}")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; returns the place and a checksum of each piece.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    pieces = pack(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
