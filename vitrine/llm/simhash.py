"""SimHash near-duplicates: fingerprints, all links within a bit distance, groups.

Fingerprints are compared bit-sliced: a block stores bit ``b`` of 64
fingerprints in one machine word, so one XOR compares a bit of 64 pairs, and
carry-save adders keep 64 distances as vertical counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.graph import connected_components
from vitrine.llm.tables import row_key
from vitrine.operators.sequence import checkpoint_dir

# Rows of one candidate bucket that are compared in one task; larger buckets are cut into
# pieces of this size and every pair of pieces is compared.
PIECE_ROWS = 16_384
# Small buckets are compared together until a block has this many rows.
BLOCK_ROWS = 1_024
# Shingles hashed before their bits are summed; bounds memory for very long texts.
_SLICE = 1 << 18


def simhash(text: str | None, words: int) -> int:
    """64-bit SimHash of a text's word shingles (ASCII lower case, ASCII white space)."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    last = ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _SLICE):
        hashes = np.array(
            [digest(joined[s:e], 42) for s, e in zip(starts[at : at + _SLICE], last[at : at + _SLICE])],
            dtype=">u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(doc_id, fp) for every row; ``fp`` holds the 64 bits as a signed long.

    A null or blank text has fingerprint zero. Other columns are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "fp": [simhash(t, words) for t in batch["text"]]}
            )

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Nullable ids travel as strings would lose speed; pandas' float form would lose digits.
    known = picked.filter(F.col("doc_id").isNotNull()).mapInPandas(run, "doc_id long, fp long")
    unknown = (
        picked.filter(F.col("doc_id").isNull())
        .withColumn("doc_id", F.lit(0).cast("long"))
        .mapInPandas(run, "doc_id long, fp long")
        .withColumn("doc_id", F.lit(None).cast("long"))
    )
    return known.unionByName(unknown)


def _bucket_keys(fp: Column, radius: int, blocks: int) -> Column:
    """Every choice of ``blocks - radius`` blocks of bits, as one key each.

    ``radius`` changed bits touch at most ``radius`` blocks, so two fingerprints
    within the radius agree on at least one choice.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), fp.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


class VerticalCounters:
    """Distances of many pairs at once: bit k of every count in one array of words."""

    def __init__(self, shape: tuple[int, ...], radius: int):
        self.radius = radius
        self.digits = [np.zeros(shape, np.uint64) for _ in range(radius.bit_length())]
        self.over = np.zeros(shape, np.uint64)

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        """Add two bit planes: a carry-save adder for the ones, then the carry ripples up."""
        ones = self.digits[0]
        half = x ^ y
        carry = (x & y) | (half & ones)
        self.digits[0] = ones ^ half
        for k in range(1, len(self.digits)):
            carry, self.digits[k] = self.digits[k] & carry, self.digits[k] ^ carry
        self.over |= carry

    def exceeded(self) -> np.ndarray:
        """Lanes whose count is above the radius."""
        above, equal = self.over.copy(), ~self.over
        for k in range(len(self.digits) - 1, -1, -1):
            if self.radius >> k & 1:
                equal &= self.digits[k]
            else:
                above |= equal & self.digits[k]
                equal &= ~self.digits[k]
        return above

    def keep(self, alive: np.ndarray) -> None:
        self.digits = [d[alive] for d in self.digits]
        self.over = self.over[alive]


def _close_pairs(fps: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) within ``radius`` bits, a tile of queries at a time."""
    n = len(fps)
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(fps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")
    masks = (0 - bits[:n].astype(np.uint64)).T.copy()
    tile = max(1, 16_384 // words)
    for at in range(0, n, tile):
        query = masks[:, at : at + tile]
        first = at // 64  # words below hold only earlier rows, which were queries before
        lanes = planes[:, first:]
        counts = VerticalCounters((query.shape[1], lanes.shape[1]), radius)
        for b in range(0, 24, 2):
            counts.add(lanes[b] ^ query[b][:, None], lanes[b + 1] ^ query[b + 1][:, None])
        # Words whose 64 pairs are all too far apart are abandoned here.
        q, w = np.nonzero(~counts.exceeded())
        counts.keep((q, w))
        for b in range(24, 64, 2):
            counts.add(lanes[b, w] ^ query[b, q], lanes[b + 1, w] ^ query[b + 1, q])
        near = ~counts.exceeded()
        hit = np.nonzero(near)[0]
        lane = np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(lane)
        i, j = q[hit[row]] + at, (w[hit[row]] + first) * 64 + bit
        real = (i < j) & (j < n)
        yield i[real], j[real]


def _links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among ``fps``: at most one edge per fingerprint."""
    root = np.arange(len(fps))
    for i, j in _close_pairs(fps, radius):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root]).tolist() != root.tolist():
                root = up
    child = np.nonzero(root != np.arange(len(fps)))[0]
    return fps[child], fps[root[child]]


def _compare(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def edges(unit: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
            a, b = _links(np.unique(fps), radius)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        unit, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            unit = np.concatenate([unit, batch["unit"].to_numpy(np.int64)])
            fps = np.concatenate([fps, batch["fp"].to_numpy(np.int64).view(np.uint64)])
            starts = np.nonzero(np.diff(unit))[0] + 1  # the last bucket may go on in the next batch
            done = 0
            for cut in starts:
                if cut - done >= BLOCK_ROWS:
                    yield edges(unit[done:cut], fps[done:cut])
                    done = cut
            unit, fps = unit[done:], fps[done:]
        if len(unit):
            yield edges(unit, fps)

    return run


def close_links(fps: DataFrame, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct fingerprints ``fps.fp`` within ``radius`` bits.

    The edges of each candidate bucket form a spanning forest of its links, so
    a group of thousands of near copies gives thousands of edges, not millions.
    A bucket of any size is compared whole: beyond ``PIECE_ROWS`` it is cut into
    pieces, and every pair of pieces is one unit of work.
    """
    if not 0 < radius < blocks:
        raise ValueError("radius must be at least 1 and below the number of blocks")
    keyed = fps.select("fp", F.explode(_bucket_keys(F.col("fp"), radius, blocks)).alias("key"))
    large = keyed.groupBy("key").count().filter(F.col("count") > PIECE_ROWS)
    pieces = large.select("key", F.ceil(F.col("count") / PIECE_ROWS).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("n", F.lit(1))).cast("int")
    units = (
        keyed.join(pieces, "key", "left")
        .select("fp", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1)).alias("other"))
        .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )
    return (
        units.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInPandas(_compare(radius), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """(doc_id, fp, component_id) per row: the smallest doc_id reachable over close links.

    Texts with equal fingerprints are linked. Rows with a null id take part as
    links but never name a group; a group of such rows alone has a null name.
    Repeated rows give repeated result rows.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    labels = connected_components(close_links(classes, radius), "a", "b")
    rooted = classes.join(labels, classes.fp == labels.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group.

    The document with the smallest doc_id stays, once if its row is repeated.
    Different texts with one doc_id are different documents. Rows with a null
    doc_id all stay.
    """
    keyed = docs.withColumn("__row", row_key())
    groups = near_duplicate_groups(keyed, "__row", words=words, radius=radius).select(F.col("doc_id").alias("__row"), "component_id")
    named = keyed.filter(F.col("doc_id").isNotNull()).select("__row", "doc_id").distinct().join(groups.distinct(), "__row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "__row")).alias("first"))
    stay = first.select(F.col("first.__row").alias("__row"))
    kept = keyed.join(stay, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
    return kept.unionByName(docs.filter(F.col("doc_id").isNull()))
