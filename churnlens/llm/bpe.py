"""Byte-pair encoding and decoding of documents with reuse of content-defined chunks.

Chunk ends depend only on the characters around them, so passages that documents share give the
same chunks wherever they stand. A task encodes each chunk once. Where two chunks meet, the text
from the last sure piece end of the first to the first sure one of the second is encoded anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.pretokens import PieceMemory, byte_letters, character_class, is_plain, load_tokenizer

#: One in so many places ends a chunk.
CHUNK_CHARACTERS = 512
#: So many encoded chunks are kept in a Python process; beyond it the memory starts anew.
KEPT_CHUNKS = 10_000

#: No piece holds a white-space character behind another character, so one always ends here.
_SURE_END = re.compile(r"(?<=\S)(?=\s)")
_LAST_SURE_END = re.compile(r".*\S(?=\s)", re.DOTALL)


def content_chunks(text: str) -> list[str]:
    """`text` cut wherever a rolling hash of four characters is small."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if len(codes) < 2 * CHUNK_CHARACTERS:
        return [text]
    rolling = codes[3:] * np.uint32(0x9E3779B1)
    for i, factor in enumerate((0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)):
        rolling += codes[i : len(codes) - 3 + i] * np.uint32(factor)
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x2C1B3C6D)
    cuts = [0, *(np.flatnonzero(rolling < 2**32 // CHUNK_CHARACTERS) + 4).tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


class ChunkEncoder:
    """Encodes and decodes as the tokenizers library does with lower-casing word-end encoders.

    That is a tokenizer that normalises white space and case, splits by words, digits and
    runs of signs, drops white space and has no decoder. Any text with characters on which
    Unicode versions could differ, or with a special token, is encoded by the library itself.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._tokens = [self.tokenizer.id_to_token(i) for i in range(size)]
        letter, digit = character_class("L"), character_class("N")
        self._split = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{digit}]|[^\s{letter}{digit}]+").findall
        letters, model = byte_letters(), self.tokenizer.model
        self._pieces = PieceMemory(
            lambda piece: np.array([t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(letters))], dtype=np.int32).tobytes()
        )
        self._chunks: dict[str, bytes] = {}

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text.lower())))

    def _encode_chunk(self, text: str) -> bytes:
        if (found := self._chunks.get(text)) is None:
            if len(self._chunks) >= KEPT_CHUNKS:
                self._chunks.clear()
            found = self._chunks[text] = self._encode_plain(text)
        return found

    def encode(self, text: str) -> np.ndarray:
        """The token ids of the whole text, without added special tokens."""
        if not is_plain(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)
        found, join = [], []
        for chunk in content_chunks(text):
            first = _SURE_END.search(chunk)
            if first is None:  # the join goes on through this chunk
                join.append(chunk)
                continue
            last = _LAST_SURE_END.match(chunk).end()
            found.append(self._encode_plain("".join([*join, chunk[: first.start()]])))
            found.append(self._encode_chunk(chunk[first.start() : last]))
            join = [chunk[last:]]
        found.append(self._encode_plain("".join(join)))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as the library decodes where the file names no decoder."""
        return " ".join(map(self._tokens.__getitem__, ids.tolist()))


@cache
def _encoder(path: str) -> ChunkEncoder:
    """One for each Python process, so that tasks that follow each other share what it has encoded."""
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of `docs` (doc_id, text): token ids and the text decoded from them.

    The tokenizer file must lie at the same path on every executor. A null text counts as
    empty: no ids and an empty decoded text. Rows that repeat are encoded each; other columns are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 250):  # bounds what is held at once
                part = batch[at : at + 250]
                ids = [encoder.encode(text or "") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(encode, f"doc_id {id_type}, ids array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): size and digests of what encode_documents returns."""
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
