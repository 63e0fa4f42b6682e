"""Rearranging documents so that a model learns to fill in the middle.

A text is cut between lines into prefix, middle and suffix, and the middle is moved to the end. A Fenwick
tree over blocks of the text keeps how many lines and characters each block holds: a descent of its
levels finds the block of a cut, and only that block is searched for the line's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of a block.
BLOCK = 1024


class LineIndex:
    """Where the lines of a UTF-8 text end. A line holds its line feed; the last one may lack it."""

    def __init__(self, data: bytes) -> None:
        self._bytes = np.frombuffer(data, dtype=np.uint8)
        self.lines = data.count(b"\n") + (bool(data) and not data.endswith(b"\n"))
        size = -(-len(data) // BLOCK)
        starts = np.arange(0, len(data), BLOCK)
        sums = np.zeros((size + 1, 2), dtype=np.int64)
        if size:
            sums[1:, 0] = np.add.reduceat(self._bytes == 10, starts, dtype=np.int64)
            sums[1:, 1] = np.add.reduceat(self._starts_character(self._bytes), starts, dtype=np.int64)
        # Node i of the tree sums the lowest set bit of i blocks, up to block i.
        sums, at = np.cumsum(sums, axis=0), np.arange(size + 1)
        self._tree = sums - sums[at & (at - 1)]

    @staticmethod
    def _starts_character(data: np.ndarray) -> np.ndarray:
        return (data & 0xC0) != 0x80

    def end(self, line: int) -> tuple[int, int]:
        """(bytes, characters) up to the end of so many lines."""
        if line == 0:
            return 0, 0
        block, characters, left = 0, 0, line
        for step in reversed(range((len(self._tree) - 1).bit_length())):
            ahead = block + (1 << step)
            if ahead < len(self._tree) and self._tree[ahead, 0] < left:
                block, left = ahead, left - int(self._tree[ahead, 0])
                characters += int(self._tree[ahead, 1])
        own = self._bytes[block * BLOCK : (block + 1) * BLOCK]
        feeds = np.flatnonzero(own == 10)
        # A last line without a line feed leads beyond the last block.
        size = int(feeds[left - 1]) + 1 if len(feeds) else 0
        return min(block * BLOCK + size, len(self._bytes)), characters + int(np.count_nonzero(self._starts_character(own[:size])))


def rearrange(text: str | None, doc_id: object, seed: int, rate: int, spm: int) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, characters of the prefix, characters of the middle, output) of one text; see fill_in_middle."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    index = LineIndex(data)
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or h3 % 100 >= rate:
        return index.lines, "plain", None, None, text
    first, last = sorted((h1 % (index.lines + 1), h2 % (index.lines + 1)))
    (a, before), (b, until) = index.end(first), index.end(last)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:a], data[a:b], data[b:]))
    if h4 % 100 < spm:
        return index.lines, "spm", before, until - before, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.lines, "psm", before, until - before, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of `docs` (doc_id, text).

    `rate` % of the texts are cut at two random line ends, n lines in all; `spm` % of these put the suffix
    first (form `spm`), the others the prefix (`psm`). The rest, empty texts and those that hold a mark
    stay as they are (`plain`), with null lengths. Cuts depend on `seed` and doc_id only, so rows with the
    same doc_id and text give the same output. A null text counts as empty, a null doc_id as an
    empty one; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # bounds what is held at once
                part = batch[at : at + 500]
                rows = [rearrange(text, name, seed, rate, spm) for text, name in zip(part["text"], part["name"])]
                found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
                yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(doc_id=part["doc_id"].to_numpy())

    # The id as text, as a column of whole numbers with nulls reaches Python as fractions.
    named = docs.select("doc_id", "text", F.col("doc_id").cast("string").alias("name"))
    return named.mapInPandas(apply, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that `output` was made from."""
    parts = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    before, after = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(
        F.when(F.col(form) == "spm", F.concat(after, F.get(parts, F.lit(2)), before)).otherwise(F.concat(before, F.get(parts, F.lit(2)), after))
    )


def output_digests(rearranged: DataFrame) -> DataFrame:
    """What fill_in_middle returns, with digests of the output and of the text rebuilt from it instead of the output."""
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
