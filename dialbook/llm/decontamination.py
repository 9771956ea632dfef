"""Find benchmark passages in documents, also when slightly edited.

A passage within e edits of a test item leaves at least one of any e + 1 pieces
of the item untouched.  So each item is cut into that many pieces, an
Aho-Corasick automaton finds exact piece hits in the whole text, and around each
hit Myers' bit-parallel algorithm measures the edit distance to the full item.
Short items must occur exactly, as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Edits allowed per character of an item, and the length from which an item may have any.
ERROR_RATE, EDITABLE = 0.05, 24
# The shortest item that is searched for, in letters of an alphabet.  A character that
# stands for a syllable or a word counts as two.
SHORTEST = 12
KANA_AND_IDEOGRAPHS = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
SYLLABLES = re.compile(f"[{KANA_AND_IDEOGRAPHS}\uac00-\ud7af]")
# Scripts without blanks between words, also Thai, Lao, Burmese and Khmer.
UNSPACED = re.compile(f"[{KANA_AND_IDEOGRAPHS}\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")
# Characters of test items that one automaton holds; more items make more automata.
BLOCK_CHARS = 8_000_000
MATCHES = "array<struct<item_id:long,distance:int>>"


def plain(text: str | None) -> str:
    """Lower-case letters and digits with single blanks between words."""
    return " ".join(re.findall(r"[^\W_]+", text.lower())) if text else ""


def tells_a_passage(item: str) -> bool:
    """Whether a plain item is long enough, in its script, to be more than a common phrase."""
    return len(item) + len(SYLLABLES.findall(item)) >= SHORTEST


def between_words(text: str, at: int) -> bool:
    """Whether a word may end or begin before this position of a plain text."""
    around = text[max(0, at - 1):at + 1]
    return at in (0, len(text)) or " " in around or bool(UNSPACED.search(around))


def edit_distance(item: str, text: str, limit: int) -> int | None:
    """Least edits that turn ``item`` into some substring of ``text``, or None above ``limit``."""
    places: dict[str, int] = {}
    for at, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << at
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    # bit i: the distance of item[:i + 1] is one more (up) or less (down) than that of item[:i]
    up, down, distance, best = full, 0, len(item), len(item)
    for char in text:
        same = places.get(char, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(level | up)), up & level
        distance += bool(rise & last) - bool(fall & last)
        # a match may begin anywhere in the text, so no edit enters from the left
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(same | down | rise)), rise & (same | down)
        best = min(best, distance)
    return best if best <= limit else None


class PassageFinder:
    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item, text, int(len(text) * error_rate) if len(text) >= EDITABLE else 0)
                      for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Every item that occurs in the text, with its least distance, by item id."""
        text, found, seen = plain(text), {}, {}
        for end, places in self.pieces.iter(text) if len(self.pieces) else ():
            for number, offset in places:
                item, wanted, edits = self.items[number]
                start = end + 1 - offset
                # hits of several pieces of one passage ask for the same stretch
                if found.get(item) == 0 or abs(start - seen.get(number, -len(text) - edits - 1)) <= edits // 2:
                    continue
                if len(wanted) < EDITABLE and not (between_words(text, start) and between_words(text, end + 1)):
                    continue
                seen[number] = start
                stretch = text[max(0, start - 2 * edits):start + len(wanted) + 2 * edits]
                distance = edit_distance(wanted, stretch, edits)
                if distance is not None:
                    found[item] = min(distance, found.get(item, distance))
        return [{"item_id": i, "distance": d} for i, d in sorted(found.items())]


def passage_finders(benchmark: DataFrame, text: Column, error_rate: float = ERROR_RATE,
                    block_chars: int = BLOCK_CHARS) -> Iterator[Column]:
    """Columns that list the test items found in ``text``, one for each block of items.

    ``benchmark`` has item_id and text.  Items of fewer than EDITABLE letters, digits
    and blanks are found without edits and as whole words only.  Those of fewer than
    SHORTEST, where a character for a syllable or a word counts as two, are too common
    to tell and take no part, nor do null ones.  Equal items are all reported.
    """
    context = benchmark.sparkSession.sparkContext

    def finder(items: list[tuple[int, str]]) -> Column:
        shared = context.broadcast(items)

        @pandas_udf(MATCHES)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            passages = PassageFinder(shared.value, error_rate)
            for texts in batches:
                yield pd.Series([passages.find(t) for t in texts], dtype=object)

        return found(text)

    block, held = [], 0
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    for item, wanted in rows.toLocalIterator():
        wanted = plain(wanted)
        if not tells_a_passage(wanted):
            continue
        if block and held + len(wanted) > block_chars:
            yield finder(block)
            block, held = [], 0
        block.append((item, wanted))
        held += len(wanted)
    yield finder(block)


def find_passages(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row (doc_id, item_id, distance) for each document and test item found in it.

    Letter case, punctuation and white space are ignored.  Null and empty texts have
    no rows; a repeated document has its rows each time.
    """
    found = None
    for passages in passage_finders(benchmark, F.col("text"), error_rate):
        part = documents.select("doc_id", F.explode(passages).alias("m")).select("doc_id", "m.item_id", "m.distance")
        found = part if found is None else found.unionByName(part)
    return found


def without_passages(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no test item; null texts stay."""
    for passages in passage_finders(benchmark, F.col("text"), error_rate):
        documents = documents.where(F.size(passages) == 0)
    return documents
