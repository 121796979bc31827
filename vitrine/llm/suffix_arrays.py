"""Remove text that repeats across a corpus, with suffix arrays built by induced sorting.

Every ``length``-byte string of a text belongs to the smallest hash of the
32-byte strings inside it (its anchor), so equal strings share an anchor
wherever they stand. Anchors that occur once are dropped. The passages around
the others are dealt out by anchor into shards; a suffix array and the common
prefixes of its neighbours show which strings of a shard are equal.

Text that a large part of the corpus shares doesn't gather in one task. Each
task sends on only the earliest copies of a passage, and the strings of an
anchor with very many passages are dealt out one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored

LENGTH = 100
_GRAM = 32
# Bytes of passages in one suffix array.
SHARD_BYTES = 1 << 16
# Bytes of a text that are hashed at once.
_PIECE = 1 << 20
# A run of strings with one anchor is cut after so many; only periodic text has longer ones.
_RUN = 2_000
# Passages of one anchor that are compared in one task; the strings of more are dealt out one by one.
ANCHOR_ROWS = 1 << 15
# Anchors or passages that a task remembers having sent on.
_REMEMBERED = 1 << 16
# Passages that a task hands back at once.
_FRAME_ROWS = 1 << 15
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xFF51AFD7ED558CCD)]


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Suffixes of ``s`` in order, by induced sorting; its last number must be its only smallest one."""
    n = len(s)
    if n < 3:
        return np.arange(n)[::-1].copy()
    # A suffix is smaller than the next one (S) if the next different number is larger.
    change = np.append(np.nonzero(s[1:] != s[:-1])[0], n - 1)
    after = change[np.searchsorted(change, np.arange(n - 1))]
    small = np.append(s[after] < s[np.minimum(after + 1, n - 1)], True)
    leftmost = np.nonzero(small[1:] & ~small[:-1])[0] + 1
    sizes = np.bincount(s)
    tails = np.cumsum(sizes)
    text, is_small = s.tolist(), small.tolist()

    def induce(order: list[int]) -> list[int]:
        out = [-1] * n
        end = tails.tolist()
        for i in reversed(order):
            end[text[i]] -= 1
            out[end[text[i]]] = i
        head = (tails - sizes).tolist()
        for i in out:
            if i > 0 and not is_small[i - 1]:
                c = text[i - 1]
                out[head[c]] = i - 1
                head[c] += 1
        end = tails.tolist()
        for at in range(n - 1, -1, -1):
            i = out[at]
            if i > 0 and is_small[i - 1]:
                c = text[i - 1]
                end[c] -= 1
                out[end[c]] = i - 1
        return out

    # Sort the substrings between leftmost-smaller places, and name them by rank.
    marked = np.zeros(n, bool)
    marked[leftmost] = True
    first = np.array(induce(leftmost.tolist()))
    ranked = first[marked[first]]
    following = np.zeros(n, np.int64)
    following[leftmost] = np.append(leftmost[1:], n - 1)
    names, name, last = np.zeros(n, np.int64), 0, []
    for i, end in zip(ranked.tolist(), following[ranked].tolist()):
        own = text[i : end + 1]
        if own != last:
            name, last = name + 1, own
        names[i] = name
    reduced = names[leftmost] - 1
    order = suffix_array(reduced) if name < len(leftmost) else np.argsort(reduced)
    return np.array(induce(leftmost[order].tolist()))


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how much it shares with the one before it in ``order``."""
    before = np.full(len(s), -1)
    before[order[1:]] = order[:-1]
    text, out, shared = s.tolist(), [], 0
    for i, j in enumerate(before.tolist()):
        if j < 0:
            shared = 0
        else:
            while text[i + shared] == text[j + shared]:
                shared += 1
        out.append(shared)
        shared = max(0, shared - 1)
    return np.array(out)


def _gram_hashes(text: bytes) -> np.ndarray:
    """A hash of every 32-byte string of ``text``."""
    h = _BYTES[np.frombuffer(text, np.uint8)]
    width = 1
    for odd in _ODD:
        h = h[:-width] * odd + h[width:]
        width *= 2
    h ^= h >> np.uint64(29)
    h *= _ODD[0]
    return h


def anchors(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(anchor, start, count): the runs of successive ``length``-byte strings with one anchor.

    A run whose anchor stands in it twice may repeat itself, and comes twice.
    """
    grams = length - _GRAM + 1
    for at in range(0, len(text) - length + 1, _PIECE):
        each = h = _gram_hashes(text[at : at + _PIECE + length - 1])
        width = 1
        while 2 * width <= grams:
            h = np.minimum(h[:-width], h[width:])
            width *= 2
        if grams > width:
            h = np.minimum(h[: width - grams], h[grams - width :])
        cuts = np.concatenate([[0], np.nonzero(h[1:] != h[:-1])[0] + 1, [len(h)]])
        values = h[cuts[:-1]]
        # Places of anchors: a string that begins there, or one that ends with it, has it as its smallest.
        place = np.arange(len(each))
        own = (each == h[np.minimum(place, len(h) - 1)]) | (each == h[np.maximum(place - grams + 1, 0)])
        own = np.nonzero(own)[0]
        twice = np.zeros(len(each) + 1, np.int64)
        twice[own[1:][each[own[1:]] == each[own[:-1]]] + 1] = 1
        twice = np.cumsum(twice)
        again = twice[np.minimum(cuts[1:] + grams - 1, len(each))] > twice[cuts[:-1]]
        for key, start, end, more in zip(values.view(np.int64).tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), again.tolist()):
            for s in range(start, end, _RUN):
                for _ in range(1 + more):
                    yield key, at + s, min(_RUN, end - s)


def _has_company(keys: np.ndarray, sent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` need not be counted, since two of the same were or are sent on; and the keys sent on twice."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    third = np.zeros(len(keys), bool)
    third[order[2:]] = ranked[2:] == ranked[:-2]
    met = third | np.isin(keys, sent)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    return met, np.union1d(sent, twice) if len(sent) < _REMEMBERED else twice


def _find_anchors(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = np.empty(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at : at + 128]
                keys, rows, starts, counts = [], [], [], []
                for row, text in zip(part["row"].tolist(), part["text"]):
                    before = len(keys)
                    for key, start, count in anchors(bytes(text), length):
                        keys.append(key)
                        starts.append(start)
                        counts.append(count)
                    rows += [row] * (len(keys) - before)
                met, sent = _has_company(np.array(keys, np.int64), sent)
                yield pd.DataFrame({"key": keys, "row": rows, "start": starts, "count": counts, "met": met})

    return run


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by key, those whose key has another row, here or (``met``) elsewhere."""
    last, pending = None, None  # the key before this batch, and its row if it has had no company yet
    for batch in batches:
        if not len(batch):
            continue
        key = batch["key"].to_numpy()
        if pending is not None and key[0] == last:
            yield pending
        same = key[1:] == key[:-1]
        again = np.append(same, False) | np.insert(same, 0, key[0] == last) | batch["met"].to_numpy()
        yield batch[again]
        last, pending = key[-1], None if again[-1] else batch[-1:]


def _equal_strings(passages: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Groups of equal ``length``-byte strings, as places in the passages joined with one byte between."""
    joined = np.concatenate([np.append(np.frombuffer(p, np.uint8).astype(np.int64) + 2, 1) for p in passages] + [[0]])
    order = suffix_array(joined)
    shared = common_prefixes(joined, order)[order]
    ends = np.nonzero(joined == 1)[0]
    left = ends[np.minimum(np.searchsorted(ends, order), len(ends) - 1)] - order
    fits = left >= length
    # Suffixes too short for a string stand between groups, never inside one.
    linked = (shared >= length) & fits
    group = np.cumsum(~linked)
    for members in np.split(order[fits], np.nonzero(np.diff(group[fits]))[0] + 1):
        if len(members) > 1:
            yield members


def _shared_start(a: bytes, b: bytes) -> int:
    """How many first bytes of ``a`` and ``b`` are equal."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _longest_shared(texts: list[bytes]) -> list[int]:
    """How many first bytes each text has in common with the one among the others most like it."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    out = [0] * len(texts)
    for i, j in zip(order, order[1:]):
        shared = _shared_start(texts[i], texts[j])
        out[i], out[j] = max(out[i], shared), shared
    return out


def _common_parts(key: int, passages: list[bytes]) -> list[tuple[int, int]] | None:
    """(start, end) of the part of each passage that others can share, or None if an anchor stands in one twice.

    Equal strings of these passages lie alike around their one anchor, so none
    reaches beyond what a passage shares with another on either side of it.
    """
    places = []
    for passage in passages:
        found = np.nonzero(_gram_hashes(passage).view(np.int64) == key)[0]
        if len(found) != 1:
            return None
        places.append(int(found[0]))
    before = _longest_shared([p[:at][::-1] for p, at in zip(passages, places)])
    after = _longest_shared([p[at:] for p, at in zip(passages, places)])
    return [(at - b, at + a) for at, b, a in zip(places, before, after)]


def _merged(rows: list[int], starts: list[int], sizes: list[int]) -> pd.DataFrame:
    """The spans (row, start, size) with those of one row joined where they touch or overlap."""
    row, start, size = (np.array(v, np.int64) for v in (rows, starts, sizes))
    order = np.lexsort((start, row))
    row, start, size = row[order], start[order], size[order]
    if len(row):
        # Each row gets a range of its own, so one running maximum serves all.
        base = np.cumsum(np.append(False, row[1:] != row[:-1])) << 40
        ends = np.maximum.accumulate(base + start + size)
        first = np.nonzero(np.append(True, (base + start)[1:] > ends[:-1]))[0]
        last = np.append(first[1:], len(row)) - 1
        row, start, size = row[first], start[first], ends[last] - base[last] - start[first]
    return pd.DataFrame({"row": row, "start": start, "size": size})


def _later_copies(length: int):
    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["size"] > 0
        out_row, out_start, out_count = (rows.loc[known, c].tolist() for c in ("row", "start", "size"))
        rows = rows[~known]
        passages, owners = [], []
        rows = rows.sort_values(["key", "doc", "row", "start"]).drop_duplicates(["row", "start"])
        columns = (rows[c].tolist() for c in ("key", "doc", "row", "start", "passage"))
        for key, group in groupby(zip(*columns), itemgetter(0)):
            first: dict[bytes, tuple[int, int, int]] = {}
            for _, doc, row, start, passage in group:
                passage = bytes(passage)
                if passage in first:
                    # All strings of an equal passage stand earlier.
                    out_row.append(row)
                    out_start.append(start)
                    out_count.append(len(passage))
                else:
                    first[passage] = (doc, row, start)
            parts = _common_parts(key, list(first)) if len(first) > 1 else None
            if parts:
                shared: dict[bytes, tuple[int, int, int]] = {}
                for (passage, (doc, row, start)), (low, high) in zip(first.items(), parts):
                    part = passage[low:high]
                    if len(part) < length:
                        continue
                    if part in shared:
                        out_row.append(row)
                        out_start.append(start + low)
                        out_count.append(len(part))
                    else:
                        shared[part] = (doc, row, start + low)
                if len(shared) > 1:
                    passages += shared
                    owners += shared.values()
                continue
            for passage, owner in first.items():
                core = passage[len(passage) - length : length]
                if len(first) > 1 or len(core) < _GRAM or passage.find(core, len(passage) - length + 1) >= 0:
                    passages.append(passage)
                    owners.append(owner)
        if passages:
            bounds = np.cumsum([0, *(len(p) + 1 for p in passages)])
            for members in _equal_strings(passages, length):
                which = np.searchsorted(bounds, members, "right") - 1
                places = sorted((*owners[w][:2], owners[w][2] + int(m - bounds[w])) for w, m in zip(which.tolist(), members))
                for _, row, start in places[1:]:
                    out_row.append(row)
                    out_start.append(start)
                    out_count.append(length)
        return _merged(out_row, out_start, out_count)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at : at + 2_000]
                held = part if held is None else pd.concat([held, part], ignore_index=True)
                if held["passage"].str.len().sum() >= SHARD_BYTES:
                    whole = held["key"].to_numpy() != held["key"].iloc[-1]
                    yield shard(held[whole])
                    held = held[~whole]
        if held is not None:
            yield shard(held)

    return run


class _Earliest(dict):
    """The earliest place at which a task has met each passage."""

    def later(self, passage: bytes, place: tuple[int, int, int]) -> bool | None:
        """Whether an equal passage stands earlier; None if this very place is known."""
        first = self.get(passage)
        if first is not None and first <= place:
            return None if first == place else True
        if len(self) >= _REMEMBERED:
            self.clear()
        self[passage] = place
        return False


def _passages(length: int):
    """Passages to compare (size 0), and spans already known to repeat earlier ones (size above 0)."""
    columns = ["key", "doc", "row", "start", "passage", "size"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        earliest = _Earliest()
        found, copies = [], []

        def send(key: int, doc: int, row: int, start: int, passage: bytes) -> None:
            later = earliest.later(passage, (doc, row, start))
            if later:
                copies.append((row, start, len(passage)))
            elif later is False:
                found.append((key, doc, row, start, passage, 0))

        def frames() -> Iterator[pd.DataFrame]:
            yield pd.DataFrame(found, columns=columns)
            if copies:
                spans = _merged(*map(list, zip(*copies)))
                # Dealt out by text, not by anchor.
                yield spans.assign(key=spans["row"], doc=0, passage=b"")[columns]
            found.clear()
            copies.clear()

        for batch in batches:
            for row, doc, text, runs in zip(batch["row"].tolist(), batch["doc"].tolist(), batch["text"], batch["runs"]):
                text = bytes(text)
                for r in runs:
                    start, count = r["start"], r["count"]
                    passage = text[start : start + count + length - 1]
                    if not r["large"]:
                        send(r["key"], doc, row, start, passage)
                    elif count > 1 and earliest.later(passage, (doc, row, start)):
                        copies.append((row, start, len(passage)))
                    else:
                        for i in range(count):
                            string = passage[i : i + length]
                            send(xxhash.xxh64_intdigest(string) - (1 << 63), doc, row, start + i, string)
                    if len(found) + len(copies) >= _FRAME_ROWS:
                        yield from frames()
            yield from frames()

    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            text, kept, done, merged = bytes(text), [], 0, 0
            removed = 0
            for start, end in sorted((s["start"], s["start"] + s["size"]) for s in (spans if spans is not None else ())):
                if start > done or not merged:
                    kept.append(text[done:start])
                    merged += 1
                    removed += end - start
                elif end > done:
                    removed += end - done
                done = max(done, end)
            kept.append(text[done:])
            rest = b"".join(kept)
            rows.append((doc_id, len(text), removed, merged, hashlib.sha256(rest).hexdigest(), rest))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means a smaller id, or the same document and an earlier start;
    strings are compared as they stand in the input, overlaps included. Returns
    doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that
    stay). A null text is empty. Null ids come first, texts of equal ids are
    ordered by a hash, and rows with equal id and text count as one document.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")
    texts = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc"),
        F.col(id_col).cast("string").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    runs = "key long, row long, start long, count long, met boolean"
    found = texts.filter(F.octet_length("text") >= length).select("row", "text").mapInPandas(_find_anchors(length), runs)
    # Anchors known to be repeated are dealt out by text, so a very common one doesn't fill a task.
    dealt = found.repartition(F.when(F.col("met"), F.col("row")).otherwise(F.col("key"))).sortWithinPartitions("key")
    again = stored(dealt.mapInPandas(_repeated, runs).drop("met"), "anchors")
    large = stored(again.groupBy("key").count().filter(F.col("count") > ANCHOR_ROWS).select("key", F.lit(True).alias("large")), "large")
    marked = again.join(large, "key", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    by_text = marked.groupBy("row").agg(F.collect_list(F.struct("key", "start", "count", "large")).alias("runs"))
    passages = texts.select("row", "doc", "text").join(by_text, "row").mapInPandas(
        _passages(length), "key long, doc long, row long, start long, passage binary, size long"
    )
    later = passages.repartition("key").sortWithinPartitions("key").mapInPandas(
        _later_copies(length), "row long, start long, size long"
    )
    spans = stored(later.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans")), "repeats")
    out = texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInPandas(
        _cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
