"""Byte-level BPE encoding and decoding of whole tables with the tokenizers library."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecraft.llm.pieces import MAX_LETTERS, PieceEncoder

# Pieces given to the tokenizer library in one call, and rows of one result batch.
PIECES_AT_ONCE = 20_000
ROWS_AT_ONCE = 500


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves; the other bytes, in
    order, get the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """The two tokens that merging makes ``token`` of, by the ranks below its own."""
    own, parts = ranks[token], [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, own), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= own:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class ByteBpe:
    """A byte-level BPE vocabulary that tasks can share; made from a vocabulary file read once, where the job starts.

    Each worker remembers pieces with up to ``max_letters`` characters together.
    More of them save time and cost about 12 bytes of memory each.
    """

    def __init__(self, definition: str, max_letters: int = MAX_LETTERS) -> None:
        self._definition = definition
        self._max_letters = max_letters
        vocabulary = json.loads(definition)["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.vocabulary_size = len(tokens)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._encoder: PieceEncoder | None = None

    @classmethod
    def from_json(cls, path: str, max_letters: int = MAX_LETTERS) -> ByteBpe:
        """From a ``tokenizers`` file of a byte-level BPE with the usual split pattern."""
        with open(path, encoding="utf-8") as f:
            return cls(f.read(), max_letters)

    @classmethod
    def from_ranks(cls, path: str) -> ByteBpe:
        """From a file of base64 tokens and their ranks; a rank is both the id and the priority of its merge."""
        from tokenizers import Tokenizer, models

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        chars = byte_characters()
        named = lambda token: "".join(chars[b] for b in token)
        merges = [_parts(t, ranks) for t in sorted((t for t in ranks if len(t) > 1), key=ranks.get)]
        model = models.BPE({named(t): r for t, r in ranks.items()}, [(named(m[0]), named(m[1])) for m in merges if m], ignore_merges=True)
        return cls(Tokenizer(model).to_str())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoder": None}

    def _piece_encoder(self) -> PieceEncoder:
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.encode_special_tokens = True

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids, lengths = [], []
            for i in range(0, len(pieces), PIECES_AT_ONCE):
                part = pieces[i : i + PIECES_AT_ONCE]
                found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
                ids.append(np.array(found.ids, np.int32))
                lengths.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
            return np.concatenate(ids), np.concatenate(lengths)

        return PieceEncoder(encode, self._max_letters)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; a null text has none. A worker keeps the pieces it has met."""
        if self._encoder is None:
            self._encoder = self._piece_encoder()
        return self._encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids. A character may be split over ids, so parts of a text need not be valid UTF-8."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        take = np.arange(int(ends[-1]) if ends.size else 0) + np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._bytes[take].tobytes()

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each id in ``text`` and the one after its last; ids that share a character all cover it."""
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        ends = np.cumsum(self._lengths[ids])
        return character[ends - self._lengths[ids]], character[ends - 1] + 1


def encode(docs: DataFrame, vocabulary: ByteBpe, with_offsets: bool = False) -> DataFrame:
    """``doc_id`` and the ``ids`` of its whole text, as little-endian unsigned 32-bit integers.

    ``with_offsets`` adds ``starts`` and ``ends``: the characters that each id
    covers. A null text counts as empty and has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS_AT_ONCE):
                part = b.slice(at, ROWS_AT_ONCE)
                texts = part.column(1).to_pylist()
                ids = list(shared.value.encode(texts))
                columns = {"doc_id": part.column(0), "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())}
                if with_offsets:
                    spans = [shared.value.offsets(t or "", x) for t, x in zip(texts, ids)]
                    columns |= {name: pa.array([s[k] for s in spans], pa.list_(pa.int32())) for k, name in enumerate(("starts", "ends"))}
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + ", starts array<int>, ends array<int>" * with_offsets
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Adds ``decoded``, the bytes that the column ``ids`` stands for; null ids give null.

    Cast it to string for whole texts. Parts of a text may begin or end within a character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    names = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, ROWS_AT_ONCE):
                part = b.slice(at, ROWS_AT_ONCE)
                ids = part.column(names.index("ids")).to_pylist()
                texts = [None if x is None else shared.value.decode(np.frombuffer(x, "<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names)

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
