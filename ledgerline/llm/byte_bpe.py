"""Byte-level BPE encoding and decoding with a public vocabulary.

The rank file becomes a sentencepiece BPE model: each byte is mapped to one
character, each token is a piece whose score is its negative rank, and nothing
is normalised.  Texts are cut by the vocabulary's split pattern and each part is
encoded on its own, so the ids equal those of the vocabulary's own encoder.
Decoding maps ids back to bytes.  The vocabulary file must be readable where the
job is started; the tasks get its content.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import ready_for_python, table

#: How texts are cut before encoding.  ``\s`` is spelt out, as the regex module's
#: own class also has the four separators U+001C to U+001F.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Words whose ids a task remembers before it starts afresh; results don't depend on it.
REMEMBERED = 500_000
#: A space next to other white space, where words can't be told by spaces alone.
ODD_SPACE = re.compile(r"\s | \s|^ | \Z").search
#: Byte b as a character: U+0100 + b, all letters to which nothing is done.
BYTE_CHARS = {b: 0x100 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """A protocol buffer field: bytes, small integer or float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    key, body = (number << 3 | 2, value) if isinstance(value, bytes) else (number << 3, b"")
    out = bytearray([key])
    n = len(value) if isinstance(value, bytes) else value
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n]) + body


def as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which token i has id i."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, as_chars(t).encode()) + _field(2, float(-i)) + _field(3, normal)
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, identity)


class Encoder:
    """Encodes and decodes texts.

    It remembers the ids of parts and of words, as little-endian unsigned 32-bit
    integers.  A word is what follows a single space that stands between two
    other characters; the split pattern always cuts before that space, so words
    can be encoded on their own."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.split = regex.compile(PATTERN).findall
        self.word_starts = re.compile(r"(?<=\S) (?=\S)").split
        self.whole = {t: struct.pack("<I", i) for i, t in enumerate(tokens)}
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _parts_of(self, word: str) -> tuple[str, ...]:
        """The parts of a word, with the space before it."""
        if word.isalpha():
            return (" " + word,)
        if word[-1] in ".," and word[:-1].isalpha():
            return " " + word[:-1], word[-1]
        return tuple(self.split(" " + word))

    def _learn_parts(self, parts: list[str]) -> None:
        ids = self.model.encode([as_chars(part.encode()) for part in parts], num_threads=1)
        for part, found in zip(parts, ids):
            # A part that is a token itself has that id, even if no merges lead to it.
            self.parts[part] = self.whole.get(part.encode()) or struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for known in (self.words, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        cut = [self.word_starts(text) if ODD_SPACE(text) else text.split(" ") for text in texts]
        firsts = [self.split(words.pop(0)) for words in cut]
        new = {word: self._parts_of(word) for word in set().union(*cut).difference(self.words)}
        self._learn_parts(list(set(chain(*new.values(), *firsts)).difference(self.parts)))
        of_part, of_word = self.parts.__getitem__, self.words.__getitem__
        for word, parts in new.items():
            self.words[word] = of_part(parts[0]) if len(parts) == 1 else b"".join(map(of_part, parts))
        for first, words in zip(firsts, cut):
            yield np.frombuffer(b"".join(chain(map(of_part, first), map(of_word, words))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder_of(ranked: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(ranked))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; null texts are empty."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(vocabulary)))
    ready_for_python(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokens.value)
        for batch in batches:
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([i.astype("i4") for i in ids], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again, and return only digests:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``.  Null texts are empty."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(vocabulary)))
    ready_for_python(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokens.value)
        for batch in batches:
            rows = []
            for ids in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            counts, sums, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sums, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, by the vocabulary in the
    folder that environment variable TOKENIZER_DIR names."""
    return token_digests(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
