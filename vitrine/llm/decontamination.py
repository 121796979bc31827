"""Find benchmark items inside documents: SimHash fingerprints of item-sized windows, then exact similarity.

Every run of words as long as an item's window gets a 64-bit SimHash. Runs
within a few bits of an item's fingerprint are looked up by blocks of bits, which
misses none of them, and are then compared with the item by their shingles.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import row_key

SHINGLE = 5
SIMILARITY = 0.8
# Benchmark items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
# Fingerprints of a copy's window and of the item's may differ by this many bits.
RADIUS = 7
# Fingerprints are looked up by four blocks of 16 bits, one of which differs by at most a quarter of the radius.
BLOCKS, BLOCK_BITS = 4, 16
# Words whose windows are looked up at once: their bit counts then fit the processor's cache.
PIECE_WORDS = 1 << 14
# Distinct words whose hashes are kept by a task.
_CACHE_WORDS = 1 << 17


def word_of(piece: str) -> str:
    """A piece of text between white space, as a word: letters and digits only, in lower case."""
    word = piece.lower()
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


def tokens(text: str | None) -> list[str]:
    """The words of a text; pieces without a letter or digit are none."""
    return [w for w in map(word_of, (text or "").split()) if w]


def shingle_counts(words: list, n: int = SHINGLE) -> Counter:
    """How often each run of ``n`` words occurs; a shorter list is one shingle."""
    return Counter(zip(*(words[i:] for i in range(n)))) if len(words) >= n else Counter([tuple(words)])


def shingle_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two texts' shingle counts."""
    common = sum(min(n, a[s]) for s, n in b.items() if s in a)
    return common / (a.total() + b.total() - common)


class Words(dict):
    """Numbers of words by their spelling in a text (0: no word), with each word's hash."""

    def __init__(self):
        self.numbers = {"": 0}
        self.hashes = array("Q", [0])

    def __missing__(self, piece: str) -> int:
        word = word_of(piece)
        number = self.numbers.get(word)
        if number is None:
            number = self.numbers[word] = len(self.hashes)
            self.hashes.append(xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42))
        self[piece] = number
        return number

    def of(self, text: str) -> np.ndarray:
        pieces = text.split()
        found = np.fromiter(map(self.__getitem__, pieces), np.int32, len(pieces))
        return found[found > 0]


def window_words(size: int) -> int:
    """Length of the windows that stand for an item of ``size`` words.

    An item has one at its start and one at its end. They leave out as many words
    as a copy may lack at one end, so such a copy still holds one of them whole.
    Longer ones are rounded down to three leading bits, so that few different ones are searched.
    """
    spare = int((1 - SIMILARITY) * max(0, size - SHINGLE + 1) + 1e-9)
    length = size - spare
    step = 1 << max(0, length.bit_length() - 3)
    return length // step * step


def window_prints(hashes: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(length, SimHash of every run of so many words), from the words' hashes.

    A bit is set where it is set in over half of the words. Running totals of each bit serve all lengths.
    """
    lengths = list(lengths)
    # A machine word holds the counts of several bits side by side. Running totals overflow from one
    # count into the next, but the difference of two of them is the window's own counts again.
    count = np.min_scalar_type(max(lengths, default=1))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(count, copy=False).view(np.uint64)
    totals = np.concatenate([np.zeros_like(bits[:1]), np.cumsum(bits, axis=0, dtype=np.uint64)])
    for length in lengths:
        ones = (totals[length:] - totals[:-length]).view(count)
        yield length, np.packbits(ones > length // 2).view(np.uint64)


class NearPrints:
    """Finds all pairs of a given and a stored fingerprint within the radius."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        near = [sum(1 << b for b in c) for n in range(RADIUS // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), n)]
        slots = self._slots(prints)[:, None] ^ np.array(near)
        order = np.argsort(slots, axis=None, kind="stable")
        self.owners = order // (BLOCKS * len(near))
        self.counts = np.bincount(slots.ravel(), minlength=BLOCKS << BLOCK_BITS)
        self.starts = np.cumsum(self.counts) - self.counts
        self.known = self.counts > 0

    @staticmethod
    def _slots(prints: np.ndarray) -> np.ndarray:
        """Four table places for each fingerprint, one per block of its bits."""
        return (prints.view(np.uint16).reshape(-1, BLOCKS) + (np.arange(BLOCKS) << BLOCK_BITS)).ravel()

    def pairs(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(place in ``prints``, place in the stored ones); a pair can come up once per block."""
        slots = self._slots(prints)
        at = np.flatnonzero(self.known.take(slots))
        slots = slots[at]
        n = self.counts[slots]
        # The entries of one table place follow each other.
        entries = np.arange(n.sum()) + np.repeat(self.starts[slots] - np.cumsum(n) + n, n)
        at, stored = np.repeat(at // BLOCKS, n), self.owners[entries]
        close = np.flatnonzero(np.bitwise_count(prints[at] ^ self.prints[stored]) <= RADIUS)
        return zip(at[close].tolist(), stored[close].tolist())


def best_place(item: Counter, size: int, words: list[int], low: int, high: int) -> tuple[float, int]:
    """(similarity, -start) of the run of ``size`` words most like ``item`` that starts in ``low..high``.

    Runs are cut short by the end of the text; of equal ones the first counts.
    """
    n = min(SHINGLE, size)
    runs = list(zip(*(words[low + i : high + size] for i in range(n))))
    width, total = size - n + 1, item.total()
    held, common, best = dict.fromkeys(item, 0), 0, (0.0, 0)
    for end in range(min(width - 1, len(runs))):
        if runs[end] in held:
            held[runs[end]] += 1
            common += held[runs[end]] <= item[runs[end]]
    for start in range(min(high - low + 1, len(runs))):
        end = start + width - 1
        if end < len(runs) and runs[end] in held:
            held[runs[end]] += 1
            common += held[runs[end]] <= item[runs[end]]
        similarity = common / (total + min(width, len(runs) - start) - common)
        best = max(best, (similarity, -(low + start)))
        if runs[start] in held:
            common -= held[runs[start]] <= item[runs[start]]
            held[runs[start]] -= 1
    return best


class Matcher:
    """Finds a set of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self._start()

    def _start(self) -> None:
        self.known = Words()
        words = {i: self.known.of(t).tolist() for i, t in self.items}
        self.sizes = {i: len(w) for i, w in words.items() if w}
        self.shingles = {i: shingle_counts(words[i]) for i in self.sizes}
        # By window length: the fingerprints, and the item and place in it that each belongs to.
        self.windows: dict[int, tuple[NearPrints, list[tuple[int, int]]]] = {}
        by_length: dict[int, list[tuple[int, int]]] = {}
        for i, size in self.sizes.items():
            length = window_words(size)
            by_length.setdefault(length, []).extend((i, at) for at in sorted({0, size - length}))
        for length, owners in by_length.items():
            runs = [self._hashes(np.array(words[i][at : at + length])) for i, at in owners]
            prints = [next(window_prints(run, [length]))[1] for run in runs]
            self.windows[length] = NearPrints(np.concatenate(prints)), owners

    def _hashes(self, words: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.known.hashes, np.uint64)[words]

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, similarity): the best place of each item in each text."""
        if len(self.known) > _CACHE_WORDS:
            self._start()
        words = [self.known.of(t) for t in texts]
        bounds = np.cumsum([0, *map(len, words)])
        # Texts are searched as one run of words; windows across two of them are left out.
        run = self._hashes(np.concatenate([np.empty(0, np.int32), *words]))
        places: dict[tuple[int, int], set[int]] = {}
        longest = max(self.windows, default=1)
        for at in range(0, len(run), PIECE_WORDS):
            piece = run[at : at + PIECE_WORDS + longest - 1]
            fitting = [n for n in self.windows if n <= len(piece)]
            for length, prints in window_prints(piece, fitting):
                near, owners = self.windows[length]
                for place, owner in near.pairs(prints[:PIECE_WORDS]):
                    text = int(np.searchsorted(bounds, place + at, "right")) - 1
                    if place + at + length <= bounds[text + 1]:
                        item, offset = owners[owner]
                        places.setdefault((text, item), set()).add(max(0, place + at - int(bounds[text]) - offset))
        for (text, item), found in sorted(places.items()):
            similarity, at = self._best(item, words[text].tolist(), found)
            if similarity >= SIMILARITY:
                yield text, item, -at, similarity

    def _best(self, item: int, words: list[int], found: set[int]) -> tuple[float, int]:
        """The best run that starts near one of the places ``found``; words put in or left out move it a little."""
        size, best, spans = self.sizes[item], (0.0, 0), []
        slack = size - window_words(size)
        for place in sorted(found):
            low, high = max(0, place - slack), place + slack
            if spans and low <= spans[-1][1] + 1:
                spans[-1][1] = high
            else:
                spans.append([low, high])
        for low, high in spans:
            best = max(best, best_place(self.shingles[item], size, words, low, high))
        return best


@lru_cache(maxsize=1)
def _matcher(items: tuple[tuple[int, str], ...]) -> Matcher:
    """One matcher per Python worker, so its words outlive a task."""
    return Matcher(list(items))


def _search(items: list[tuple[int | None, str]]):
    # Numbered by place, as item ids can be null or repeated.
    wanted = tuple(enumerate(text for _, text in items))
    item_ids = pd.array([i for i, _ in items], "Int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _matcher(wanted)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                ids = part["doc_id"].to_numpy()
                rows = [(ids[n], i, w, s) for n, i, w, s in matcher.find(list(part["text"]))]
                found = pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "similarity"])
                yield found.assign(item_id=item_ids[found["item_id"].to_numpy(np.int64)])

    return run


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): every document that holds a benchmark item.

    An item counts as held where a run of as many words has a five-word shingle
    similarity of 0.8 or more with it; the best place found is reported. Null and
    wordless texts hold nothing and are not items. Different texts with one
    item_id, or with none, are different items. Rows with a null doc_id are not reported. The benchmark is read in passes of bounded size.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    )
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna(subset=["text"]).distinct()
    found, block = None, []
    schema = "doc_id long, item_id long, first_word long, similarity double"

    def search(found, block):
        hits = texts.mapInPandas(_search(block), schema)
        return hits if found is None else found.unionByName(hits)

    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) >= ITEMS_PER_PASS:
            found, block = search(found, block), []
    if block or found is None:
        found = search(found, block)
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = contaminated(docs.withColumn("__row", row_key()), benchmark, id_col="__row")
    return docs.join(leaks.select(F.col("doc_id").alias("__leak")).distinct(), row_key() == F.col("__leak"), "left_anti")
