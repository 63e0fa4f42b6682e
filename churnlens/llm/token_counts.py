"""Token counts of whole texts by a transducer compiled from a byte-level BPE tokenizer.

The tokenizer's split pattern cuts a text into pieces; the transducer reads each piece, and its
transitions carry token counts. What a whole piece emits is kept, as most pieces repeat. A long
text is read in chunks: each chunk maps what stood open before it to a count and to what it
leaves open, and these maps are composed pairwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.pretokens import PieceMemory, byte_letters, character_class, is_plain, load_tokenizer
from churnlens.llm.token_transducer import TokenTransducer

#: Texts are read in chunks of so many characters.
CHUNK_CHARACTERS = 1 << 16

#: White space as Unicode has it; `\s` also takes four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A piece never goes on from another character to white space, so in between no piece is open.
_CLOSED = re.compile(rf"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_LAST_CLOSED = re.compile(rf".*[^{_SPACE}](?=[{_SPACE}])", re.DOTALL)


class ChunkMap(NamedTuple):
    """What a chunk does to any state: `head` completes the piece open before it, `count` tokens
    follow, and `tail` stays open. Without a closed place, all of it is `head` and count is None."""

    head: str
    count: int | None
    tail: str


class CountingTransducer:
    """Counts tokens as the tokenizers library does with byte-level BPE and its own split pattern."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        letter, digit = character_class("L"), character_class("N")
        self._plain_pieces = re.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
        ).findall
        self._split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        letters = byte_letters()
        transducer = TokenTransducer(self.tokenizer.model, set(self.tokenizer.get_vocab(with_added_tokens=False)))
        self._emitted = PieceMemory(transducer.count)
        self._emitted_plain = PieceMemory(lambda piece: transducer.count(piece.encode().decode("latin-1").translate(letters)))

    def _run(self, text: str) -> int:
        if is_plain(text):
            return sum(map(self._emitted_plain.__getitem__, self._plain_pieces(text)))
        # Which characters are letters changes with the version of Unicode, so the tokenizer splits these.
        return sum(self._emitted[piece] for piece, _ in self._split(text))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _CLOSED.search(chunk)
        if first is None:
            return ChunkMap(chunk, None, "")
        last = _LAST_CLOSED.match(chunk).end()
        return ChunkMap(chunk[: first.start()], self._run(chunk[first.start() : last]), chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row; the order in which more are composed doesn't matter."""
        if left.count is None:
            return ChunkMap(left.head + right.head, right.count, right.tail)
        if right.count is None:
            return ChunkMap(left.head, left.count, left.tail + right.head)
        return ChunkMap(left.head, left.count + self._run(left.tail + right.head) + right.count, right.tail)

    def count(self, text: str) -> int:
        """The number of tokens of the whole text. A special token's string in it is one token."""
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count_ordinary, parts))

    def _count_ordinary(self, text: str) -> int:
        if len(text) <= CHUNK_CHARACTERS:
            return self._run(text)
        maps = [self.chunk_map(text[at : at + CHUNK_CHARACTERS]) for at in range(0, len(text), CHUNK_CHARACTERS)]
        while len(maps) > 1:
            maps = [self.compose(*pair) if len(pair) == 2 else pair[0] for pair in (maps[i : i + 2] for i in range(0, len(maps), 2))]
        return self._run(maps[0].head) + (maps[0].count or 0) + self._run(maps[0].tail)


@cache
def _transducer(path: str) -> CountingTransducer:
    """One for each Python process, so that tasks that follow each other share its transitions."""
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of `docs` (doc_id, text).

    n_bytes is the size in UTF-8, over_limit whether there are more than `limit` tokens. A
    null text counts as empty. The tokenizer file must lie at the same path on every executor.
    Rows that repeat are counted each; other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(tokenizer_path)
        for batch in batches:
            texts = batch["text"]
            sizes = np.array([transducer.count(text or "") for text in texts], dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len((t or "").encode()) for t in texts], "n_tokens": sizes})

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInPandas(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
