"""Align the tokens of two tokenizers and count which ones stand for each other.

Both tokenizers cut the same bytes. Where both end a token, a group ends, and
every token of one is linked to every token of the other inside a group. How
many documents link a pair of ids says how well the two stand for each other.

The counts come from inverted bitmaps. Documents are numbered within blocks,
and each pair of a block keeps the bitmaps of the documents that link it: plane
k holds those whose number of links has bit k set. Their union is the pair's
document bitmap, and its population count is all that is summed over the
corpus. The scores then travel back along the same postings to the documents,
so no text is read twice.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

from vitrine.llm.tables import stored

# A block ends at so many documents (positions fit 16 bits) or so many different pairs per document in all.
BLOCK_DOCUMENTS = 8_192
BLOCK_LINKS = 4_000_000
# Characters that are tokenized and aligned in one go.
_PART = 1_000_000
# Ids of either tokenizer, and positions in a block, packed into one integer.
_ID_BITS, _POS_BITS = 24, 14
_ID, _POS = (1 << _ID_BITS) - 1, (1 << _POS_BITS) - 1

# How byte-level vocabularies are split before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in JSON; strings of special tokens are plain text."""

    def __init__(self, content: bytes):
        letters, spec = _byte_letters(), json.loads(content)
        special = {t["content"] for t in spec.get("added_tokens", []) if t["special"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.spelled[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode_ordinary_batch(texts, num_threads=1)


class PieceTokenizer:
    """A SentencePiece model; its pieces write a space as U+2581 and single bytes as <0xHH>."""

    def __init__(self, content: bytes):
        spec = model_file.ModelProto.FromString(content)
        # The callers' texts bring their first space along.
        spec.normalizer_spec.add_dummy_prefix = False
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        byte = model_file.ModelProto.SentencePiece.BYTE
        self.spelled = [
            bytes([int(p.piece[3:-1], 16)]) if p.type == byte else p.piece.replace("▁", " ").encode() for p in spec.pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(byte_level: bytes, pieces: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Built once per Python worker."""
    return ByteTokenizer(byte_level), PieceTokenizer(pieces)


def pack(positions: np.ndarray, size: int = BLOCK_DOCUMENTS) -> bytes:
    """A compressed bitmap: a list of 16-bit positions while that is shorter, else one bit per document."""
    if 16 * len(positions) < size:
        return b"\0" + positions.astype("<u2").tobytes()
    bits = np.zeros(size, np.uint8)
    bits[positions] = 1
    return b"\1" + np.packbits(bits).tobytes()


def unpack(bitmap: bytes) -> np.ndarray:
    """Positions in a compressed bitmap, ascending."""
    if bitmap[0] == 0:
        return np.frombuffer(bitmap, "<u2", offset=1).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1)))


def _postings(keys: np.ndarray, links: np.ndarray) -> Iterator[tuple[int, int, int, int, list[bytes]]]:
    """(a, b, documents, links, planes) of every pair, from links per (pair, position) sorted by both."""
    pairs, positions = keys >> _POS_BITS, keys & _POS
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, int)
    totals = np.add.reduceat(links, starts) if len(starts) else []
    for start, end, total in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)], totals):
        held, counts, pair = positions[start:end], links[start:end], int(pairs[start])
        if total == end - start:
            planes = [pack(held)]
        else:
            planes = [pack(held[(counts >> k) & 1 == 1]) for k in range(int(counts.max()).bit_length())]
        yield pair >> _ID_BITS, pair & _ID, end - start, int(total), planes


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, ascending, with the sum of their weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(weights, starts)


def _links(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links per (pair, position), sorted. ``place`` is each group's position in its block.

    Ids that repeat within a group are counted before they are paired, so a
    long group of repeated tokens stays small.
    """
    key_a, count_a = np.unique(group_a << _ID_BITS | a, return_counts=True)
    key_b, count_b = np.unique(group_b << _ID_BITS | b, return_counts=True)
    in_group = np.bincount(key_b >> _ID_BITS, minlength=len(place))
    first = np.cumsum(in_group) - in_group
    partners = in_group[key_a >> _ID_BITS]
    left = np.repeat(np.arange(len(key_a)), partners)
    right = first[key_a[left] >> _ID_BITS] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    pair = (key_a[left] & _ID) << _ID_BITS | key_b[right] & _ID
    return _summed(pair << _POS_BITS | place[key_a[left] >> _ID_BITS], count_a[left] * count_b[right])


def _shared(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ascending ``ends`` are among the ascending ``others``, which hold the greatest of both."""
    return others[np.searchsorted(others, ends)] == ends if len(ends) else np.zeros(0, bool)


class _Aligner:
    def __init__(self, a: ByteTokenizer, b: PieceTokenizer, digest: bool):
        self.coders, self.digest = (a, b), digest
        self.sizes = [np.array([len(s) for s in c.spelled], np.int64) for c in (a, b)]
        # Every id with the mark behind it: inside a group and at its end, first for one tokenizer, then for the other.
        self.step = max(len(a.spelled), len(b.spelled))
        self.words = [f"{i}{mark}".encode() for mark in ",|,;" for i in range(self.step)]

    def align(self, texts: list[str | None], at: int) -> tuple[dict[str, list], tuple[np.ndarray, np.ndarray]]:
        """Columns of every text, and the links of all of them; the first text has position ``at``."""
        spaced = [" " + t if t else "" for t in texts]
        ids = [c.encode(spaced) for c in self.coders]
        for n, text in enumerate(spaced):
            want = text.encode("utf-8", "surrogatepass")
            if any(b"".join(map(c.spelled.__getitem__, i[n])) != want for c, i in zip(self.coders, ids)):
                ids[0][n] = ids[1][n] = []
        n_a, n_b = (np.array([len(x) for x in i], np.int64) for i in ids)
        a, b = (np.fromiter((t for x in i for t in x), np.int64, n.sum()) for i, n in zip(ids, (n_a, n_b)))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Texts end for both, so no group reaches into the next text.
        last_a, last_b = _shared(end_a, end_b), _shared(end_b, end_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text_of = np.repeat(np.arange(len(texts)), n_a)
        place = text_of[last_a]
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        links = np.bincount(place, size_a * size_b, len(texts)).astype(np.int64) if len(place) else np.zeros(len(texts), np.int64)
        columns = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(place, minlength=len(texts)), "n_links": links,
            "groups": self._spell(a, b, last_a, last_b, group_a, group_b, size_a, size_b, n_a + n_b),
        }
        return columns, _links(group_a, a, group_b, b, place + at)

    def _spell(self, a, b, last_a, last_b, group_a, group_b, size_a, size_b, n_tokens) -> list[str]:
        """ "a1,a2|b1;a3|b2,b3" of every text, or its SHA-256."""
        order = np.empty(len(a) + len(b), np.int64)
        # A group's tokens of the first tokenizer come first, then those of the second.
        order[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = a + self.step * last_a
        order[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = b + self.step * (2 + last_b)
        words, out, start = self.words, [], 0
        for n in n_tokens.tolist():
            text = b"".join([words[w] for w in order[start : start + n].tolist()])[:-1]
            start += n
            out.append((hashlib.sha256(text).hexdigest() if self.digest else text.decode()) if n else "")
        return out


_ALIGNED = (
    "block string, pos int, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a int, b int, docs long, links long, planes array<binary>"
)
_NAMES = [c.split()[0] for c in _ALIGNED.split(", ")]


def aligned_blocks(docs: DataFrame, byte_level: bytes, pieces: bytes, digest: bool = False) -> DataFrame:
    """Both kinds of rows of all blocks: documents (``a`` is -1) and postings of pairs (``pos`` is -1).

    ``docs`` has doc_id and text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _Aligner(*_tokenizers(*shared.value), digest)
        block, at, waiting = uuid.uuid4().hex, 0, []

        def postings() -> pd.DataFrame:
            rows = _postings(*_summed(*map(np.concatenate, zip(*waiting))))
            found = pd.DataFrame(rows, columns=["a", "b", "docs", "links", "planes"])
            return found.assign(block=block, pos=-1, doc_id=None, n_a=0, n_b=0, n_groups=0, n_links=0, groups=None)[_NAMES]

        for batch in batches:
            start = 0
            while start < len(batch):
                # As many texts as fit the part, one at least.
                sizes = batch["text"].iloc[start : start + BLOCK_DOCUMENTS - at].map(lambda t: len(t or "")).cumsum()
                part = batch.iloc[start : start + max(1, int((sizes <= _PART).sum()))]
                columns, links = aligner.align(list(part["text"]), at)
                yield pd.DataFrame(columns).assign(
                    block=block, pos=range(at, at + len(part)), doc_id=part["doc_id"].to_numpy(), a=-1, b=-1, docs=0, links=0, planes=None
                )[_NAMES]
                waiting.append(links)
                start, at = start + len(part), at + len(part)
                if at == BLOCK_DOCUMENTS or sum(len(k) for k, _ in waiting) > BLOCK_LINKS:
                    yield postings()
                    block, at, waiting = uuid.uuid4().hex, 0, []
        if waiting:
            yield postings()

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, _ALIGNED)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, docs, links, best): documents and links of every pair; ``best`` if no pair of ``a`` has more documents."""
    counts = blocks.filter(F.col("a") >= 0).groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", "links", (F.col("docs") == F.col("most")).alias("best"))


def _return_scores(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Add each pair's scores to the documents of one block, as often as they link it."""
    best, total = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for docs, is_best, planes in zip(rows["docs"].tolist(), rows["best"].tolist(), rows["planes"]):
        for k, plane in enumerate(planes):
            held = unpack(plane)
            total[held] += docs << k
            if is_best:
                best[held] += 1 << k
    held = np.flatnonzero(total)
    return pd.DataFrame({"block": key[0], "pos": held, "n_best": best[held], "count_sum": total[held]})


def align_documents(
    docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """One row per document with its tokens, groups and links, and how common its links are.

    Returns doc_id; n_a and n_b, the tokens of the byte-level and of the
    SentencePiece vocabulary (contents of their files); n_groups; n_links;
    groups, the ids as "a1,a2|b1;a3|b2,b3", or with ``digest`` their SHA-256;
    n_best, the links whose pair has the most documents of all pairs of its
    first id; and count_sum, the documents of the pairs of all links. Texts are
    cut with one space before them. A null or empty text, or one that a
    tokenizer doesn't spell back, has no tokens: zeros and empty groups. Rows
    with equal or null ids stay separate.
    """
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    blocks = stored(aligned_blocks(picked, byte_level, pieces, digest), "aligned")
    scored = blocks.filter(F.col("a") >= 0).select("block", "a", "b", "planes").join(pair_counts(blocks), ["a", "b"])
    scores = scored.select("block", "docs", "best", "planes").groupBy("block").applyInPandas(
        _return_scores, "block string, pos int, n_best long, count_sum long"
    )
    return blocks.filter(F.col("pos") >= 0).join(scores, ["block", "pos"], "left").select(
        F.col("doc_id").cast(docs.schema[id_col].dataType).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "groups",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
    )


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """Contents of byte_bpe_50k.json and piece_bpe_32k.model in ``folder``, or in the one that TOKENIZER_DIR names."""
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return out[0], out[1]
