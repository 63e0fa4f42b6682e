"""Finding benchmark items in documents, with a few edits allowed.

An item cut into one piece more than edits are allowed keeps at least one piece unchanged. The
pieces of all items are searched at once, and where one is found, the item's edit distance to
the text around it decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items are searched in blocks of about so many characters, each of which every task holds at once.
BLOCK_CHARACTERS = 4_000_000

_SPACED = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def plain_words(text: str) -> str:
    """The words in lower case with one space between, as UTF-8 read byte by byte; ASCII signs separate words."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()).decode("latin-1")


def least_distance(item: str, text: str) -> int:
    """The smallest edit distance between `item` and any part of `text`, by Myers' bit vectors."""
    ones, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, letter in enumerate(item):
        where[letter] = where.get(letter, 0) | 1 << i
    more, less, distance = ones, 0, len(item)
    least = distance
    for letter in text:
        equal = where.get(letter, 0)
        across = (((equal & more) + more) ^ more) | equal | less
        up, down = less | (ones & ~(across | more)), more & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & ones, down << 1 & ones
        more, less = down | (ones & ~((equal | less) | up)), up & (equal | less)
        least = min(least, distance)
    return least


class ItemSearch:
    """Searches texts for items; `edits` is the share of an item's characters that may differ."""

    def __init__(self, items: list[tuple[object, str]], edits: float, shortest: int) -> None:
        self._items = []
        self._pieces = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for key, text in items:
            words = plain_words(text or "")
            if not words:
                continue
            budget = math.floor(edits * len(words)) if len(words) >= shortest else 0
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(words[start:end], []).append((len(self._items), end))
            self._items.append((key, words, budget, len(words) < shortest))
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[object, int]]:
        """(key, distance, length) of each item in the text."""
        if not self._items:
            return []
        words, found, tried = plain_words(text), {}, set()
        for at, places in self._pieces.iter(words):
            for i, end in places:
                _, item, budget, short = self._items[i]
                start = at + 1 - end
                if found.get(i) == 0 or (i, start) in tried:
                    continue
                if short and (words[start - 1 : start].strip() or words[at + 1 : at + 2].strip()):
                    continue  # part of a longer word
                tried.add((i, start))
                if words.startswith(item, max(start, 0)) and start >= 0:
                    found[i] = 0
                    continue
                around = words[max(0, start - budget) : start + len(item) + budget]
                if (distance := least_distance(item, around)) <= budget:
                    found[i] = min(distance, found.get(i, distance))
        return [(self._items[i][0], distance, len(self._items[i][1])) for i, distance in found.items()]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, shortest: int = 20) -> DataFrame:
    """(doc_id, item_id, distance, length) for each item of `benchmark` (item_id, text) that a text of `docs` (doc_id, text) holds.

    Texts are compared as lower-case words, whatever stands between them. An item is found where
    at most the share `edits` of its characters has to change; distance counts them. Items of
    fewer than `shortest` characters must stand there exactly, as whole words; as these can be common
    words, the item's length is returned for callers to decide by. Items without words are never found,
    nor is anything in null texts. Items are searched block by block.
    """
    benchmark = benchmark.where("text is not null").select("item_id", "text")
    docs = docs.where("text is not null").select("doc_id", "text")
    types = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    blocks = math.ceil((benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARACTERS)
    found = None
    for block in range(max(blocks, 1)):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == block)
        items = [tuple(row) for row in own.distinct().collect()]

        def search(batches: Iterator[pd.DataFrame], items: list = items) -> Iterator[pd.DataFrame]:
            index = ItemSearch(items, edits, shortest)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"]) for hit in index.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "length"])

        part = docs.mapInPandas(search, f"doc_id {types[0]}, item_id {types[1]}, distance int, length int")
        found = part if found is None else found.unionByName(part)
    return found
