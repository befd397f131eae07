"""Vector bin packing of token ids into training sequences.

A sequence has three limits at once: tokens, segments and tokens that bear loss. The packer fills
one sequence at a time; of the waiting examples that fit it takes the one whose demand has the
largest dot product with what the sequence has left, so a sequence short of segments draws long
examples and one short of loss-bearing tokens draws prompts. What no whole example fits is filled
with the beginning of one, so padding only remains where the segment or loss limit binds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.bpe import encoder, word_tokenizer_path
from wayfarer.llm.corpus import bound_batches, read_table

END_OF_DOCUMENT = 2
# Examples that wait for a sequence at a time; bounds memory and the cost of each choice.
WAITING = 2048
TOKEN_BYTES = 4


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``tokens`` must be a power of two."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1 or self.tokens & (self.tokens - 1):
            raise ValueError("limits must be positive, and tokens a power of two")


@dataclass
class Packer:
    """Packs a stream of examples; emits (example, start, length, sequence, offset) per piece.

    An example is a number, its tokens and how many of its first tokens (its prompt) bear no loss.
    """

    limits: Limits
    sequence: int = 0
    names: np.ndarray = field(default_factory=lambda: np.zeros(WAITING, np.int64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(WAITING, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(WAITING, np.int64))
    prompts: np.ndarray = field(default_factory=lambda: np.zeros(WAITING, np.int64))
    waiting: int = 0

    def add(self, name: int, size: int, prompt: int) -> Iterator[tuple[int, int, int, int, int]]:
        start, limits = 0, self.limits
        # Whole sequences of one example need no choice.
        while size - start >= limits.tokens:
            length = self._most(limits.tokens, max(0, prompt - start), limits.loss_tokens)
            yield name, start, length, self.sequence, 0
            self.sequence += 1
            start += length
        if start < size:
            while self.waiting == WAITING:
                yield from self._fill(limits.tokens)
            n = self.waiting
            self.names[n], self.starts[n], self.sizes[n], self.prompts[n] = name, start, size - start, max(0, prompt - start)
            self.waiting += 1

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Pack what waits. The last tokens go to sequences of smaller powers of two."""
        while self.waiting:
            left = int(self.sizes[: self.waiting].sum())
            yield from self._fill(min(self.limits.tokens, 1 << (left.bit_length() - 1)))

    @staticmethod
    def _most(tokens: int, prompt: int, loss: int) -> int:
        """How many tokens of an example fit beside both limits."""
        return min(tokens, prompt + loss)

    def _fill(self, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
        limits = self.limits
        tokens, segments, loss, offset = capacity, limits.segments, limits.loss_tokens, 0
        while tokens and segments and self.waiting:
            sizes, prompts = self.sizes[: self.waiting], self.prompts[: self.waiting]
            bears = np.maximum(sizes - prompts, 0)
            fits = (sizes <= tokens) & (bears <= loss)
            # Demands and what is left, each as a share of the sequence's limit.
            gain = sizes * (tokens / limits.tokens**2) + segments / limits.segments**2 + bears * (loss / limits.loss_tokens**2)
            if fits.any():
                best = int(np.argmax(np.where(fits, gain, -1.0)))
                length = int(sizes[best])
            else:
                room = np.minimum(np.minimum(sizes, tokens), prompts + loss)
                best = int(np.argmax(room))
                length = int(room[best])
                if length <= 0:
                    break
            yield int(self.names[best]), int(self.starts[best]), length, self.sequence, offset
            tokens, segments, offset = tokens - length, segments - 1, offset + length
            loss -= max(0, length - int(prompts[best]))
            self._shorten(best, length)
        self.sequence += 1

    def _shorten(self, at: int, length: int) -> None:
        self.starts[at] += length
        self.sizes[at] -= length
        self.prompts[at] = max(0, self.prompts[at] - length)
        if not self.sizes[at]:
            self.waiting -= 1
            for column in (self.names, self.starts, self.sizes, self.prompts):
                column[at] = column[self.waiting]


def pack(
    examples: DataFrame, limits: Limits = Limits(), key: str = "doc_id", ids: str = "ids", prompt: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Pack examples into sequences: one row per piece, with its place and its ids.

    ``ids`` holds packed little-endian unsigned 32-bit token ids, ``prompt`` how many of the first
    bear no loss (none by default; null counts as none). An example longer than a sequence or than
    what one has left is cut, and each token lies in exactly one piece. Examples without tokens
    have no piece. Each task packs the rows of its own partition, without a shuffle.

    With ``tokenizer``, a vocabulary file, ``ids`` holds texts instead. The task that packs them also
    encodes them and closes each with the end-of-document id; a null text is an empty one.
    """
    given = examples.select(
        F.col(key).alias("key"), F.col(ids).alias("ids"), (F.coalesce(F.col(prompt), F.lit(0)) if prompt else F.lit(0)).cast("long").alias("prompt")
    )
    key_type = given.schema["key"].dataType.simpleString()
    end_id = END_OF_DOCUMENT.to_bytes(TOKEN_BYTES, "little") if tokenizer else b""
    if tokenizer:
        bound_batches()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, sequence=TaskContext.get().partitionId() << 40)
        held: dict[int, tuple] = {}  # examples with tokens not yet placed: key, all tokens' number, first token left, those left
        number = 0
        names = "key", "start", "length", "n_tokens", "piece", "sequence_id", "offset"

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            out, placed = [], {}
            for name, start, length, sequence, offset in pieces:
                own, size, first, left = held[name]
                at = (start - first) * TOKEN_BYTES
                out.append((own, start, length, size, left[at : at + length * TOKEN_BYTES], sequence, offset))
                placed[name] = start + length
            for name, end in placed.items():
                own, size, first, left = held.pop(name)
                if end < size:
                    held[name] = own, size, end, left[(end - first) * TOKEN_BYTES :]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        types = None
        for batch in batches:
            types = types or [batch.schema.field("key").type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            pieces: list[tuple] = []
            coded = batch.column(1) if tokenizer is None else encoder(tokenizer).encode(batch.column(1))
            for own, tokens, prompt_tokens in zip(batch.column(0), coded, batch.column(2)):
                tokens = (tokens.as_py() or b"") + end_id
                size = len(tokens) // TOKEN_BYTES
                if size:
                    held[number] = own.as_py(), size, 0, tokens
                    pieces += packer.add(number, size, min(size, max(0, prompt_tokens.as_py())))
                    number += 1
                if len(pieces) >= WAITING:
                    yield rows(pieces)
                    pieces = []
            if pieces:
                yield rows(pieces)
        if pieces := list(packer.finish()):
            yield rows(pieces)

    schema = f"key {key_type}, start long, length long, n_tokens long, piece binary, sequence_id long, offset long"
    return given.mapInArrow(packed, schema).withColumnRenamed("key", key)


def packed_documents(docs: DataFrame, limits: Limits = Limits(), path: str | None = None) -> DataFrame:
    """Where each token of the documents lies in the packed sequences, with a checksum per piece."""
    return pack(docs, limits, ids="text", tokenizer=path or word_tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("piece").alias("ids_crc32"), F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
