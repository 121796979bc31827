"""SentencePiece encoding as a shortest path through a weighted transducer.

The model file is compiled into three parts: the normaliser (how spaces are
written), the pieces as weighted arcs, and byte arcs for characters without a
piece. An input is composed with them step by step, and the path of least
total weight in the tropical semiring (min, +) spells its pieces.

For a unigram model the weight of an arc is the piece's negative log
probability. For a byte-pair model an arc weighs nothing after a piece it may
follow, and infinity after others: two neighbours may stand side by side only
if merging their joined text gives back the same two pieces. One path of
finite weight is left, the one that the merges would give.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

SPACE = "▁"
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6
_BPE = 2
# Added to the worst piece's weight for a character without a piece, as unigram models do.
_UNKNOWN_WEIGHT = 10.0
# Distinct words, and distinct pairs of pieces, that a Python worker remembers.
_CACHE = 1 << 19
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"


class Transducer:
    """A compiled model: ``encode`` and ``decode`` are inverse up to normalisation."""

    def __init__(self, model: bytes):
        spec = model_file.ModelProto.FromString(model)
        self.rules = spec.normalizer_spec
        if self.rules.precompiled_charsmap:
            raise ValueError("models with a character map are not supported: normalise the text first")
        self.merges = spec.trainer_spec.model_type == _BPE
        self.weights, self.ids, self.bytes = {}, {}, {}
        self.unknown, self.spelled = 0, []
        for i, p in enumerate(spec.pieces):
            self.spelled.append(b"")
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:-1], 16)] = i
                self.spelled[i] = bytes([int(p.piece[3:-1], 16)])
            elif p.type in (_NORMAL, _USER):
                self.ids[p.piece], self.weights[p.piece] = i, -p.score
                self.spelled[i] = p.piece.replace(SPACE, " ").encode("utf-8")
            elif p.type == _UNKNOWN:
                self.unknown = i
                self.spelled[i] = " ⁇ ".encode()
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  # the longest piece by its first two characters
        for p in self.ids:
            self.reach[p[:2]] = max(self.reach.get(p[:2], 1), len(p))
        self.fallback = max(self.weights.values(), default=0.0) + _UNKNOWN_WEIGHT
        # No piece reaches across these places, so what lies between them are separate inputs:
        # before spaces, and between a letter and the mark after it.
        cuts = [c for c in f"{SPACE}.,\n" if not any(re.search(f"[{_LETTERS}]{re.escape(c)}", p) for p in self.ids)]
        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        word = f"{SPACE}?[{_LETTERS}]+(?=[{re.escape(''.join(cuts))}])|" if cuts else ""
        self.inputs = re.compile("(?s).+" if joined else f"{word}{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, array] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def normalise(self, text: str) -> str:
        """The text as the pieces spell it."""
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        if text and self.rules.add_dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE) if self.rules.escape_whitespaces else text

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merges of a short text: the best-scored neighbours first, leftmost of equals."""
        parts = list(text)
        weight = self.weights.get
        costs = [weight(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) < math.inf:
            at = costs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            if at:
                costs[at - 1] = weight(parts[at - 1] + parts[at], math.inf)
            if at < len(costs):
                costs[at] = weight(parts[at] + parts[at + 1], math.inf)
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether the arc that reads ``piece`` after ``before`` has weight 0, not infinity."""
        fits = self.pairs.get((before, piece))
        if fits is None:
            fits = self.pairs[before, piece] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def shortest_path(self, text: str) -> list[str]:
        """Pieces (or single characters without one) on the path of least weight over ``text``."""
        return self._only_path(text) if self.merges else self._least_path(text)

    def _only_path(self, text: str) -> list[str]:
        """All finite weights are 0, so the first path to the end is the shortest: long arcs are tried first."""
        ids, known, reach, size = self.ids, self.pairs, self.reach, len(text)
        path: list[tuple[int, int, str]] = []
        dead: set[tuple[int, int]] = set()
        before, start, end = "", 0, min(size, reach.get(text[:2], 1))
        while start < size:
            while end > start:
                piece = text[start:end]
                if piece in ids or end == start + 1:
                    fits = known.get((before, piece))
                    if (self._fits(before, piece) if fits is None else fits) and (start, end) not in dead:
                        break
                end -= 1
            if end > start:
                path.append((start, end, before))
                before, start = piece, end
                end = min(size, start + reach.get(text[start : start + 2], 1))
            else:
                # No way on from the last piece: it is never tried here again.
                start, end, before = path.pop()
                dead.add((start, end))
        return [text[a:b] for a, b, _ in path]

    def _least_path(self, text: str) -> list[str]:
        best = [(0.0, 0)] + [(math.inf, 0)] * len(text)
        for start in range(len(text)):
            for end in range(start + 1, min(len(text), start + self.longest) + 1):
                piece = text[start:end]
                if piece in self.ids or end == start + 1:
                    total = best[start][0] + self.weights.get(piece, self.fallback)
                    if total < best[end][0]:
                        best[end] = (total, start)
        out, end = [], len(text)
        while end:
            out.append(text[best[end][1] : end])
            end = best[end][1]
        return out[::-1]

    def _ids(self, text: str) -> array:
        out = array("i")
        for piece in self.shortest_path(text):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode("utf-8"))
            else:
                out.append(self.unknown)
        return out

    def encode(self, text: str) -> array:
        """Ids of the text's pieces."""
        if len(self.known) > _CACHE:
            self.known = {}
        if len(self.pairs) > 2 * _CACHE:
            self.pairs = {}
        out = array("i")
        known = self.known
        for word in self.inputs.findall(self.normalise(text)):
            ids = known.get(word)
            if ids is None:
                ids = self._ids(word)
                if len(word) <= 64:
                    known[word] = ids
            out += ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """One transducer per Python worker, so that known words outlive a task."""
    return Transducer(model)


def encode_documents(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, token_ids, n_tokens, round_trip) for every row.

    ``round_trip`` tells whether decoding the ids gives the text back; it is
    false where normalisation changes the text. A null text has no tokens and
    round_trip true.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = compiled(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at : at + 128]
                texts = [t or "" for t in part["text"]]
                ids = [transducer.encode(t) for t in texts]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "token_ids": [np.frombuffer(i, np.int32) for i in ids],
                    "n_tokens": [len(i) for i in ids],
                    "round_trip": [transducer.decode(i) == t for i, t in zip(ids, texts)],
                })

    # Ids travel as text: pandas would turn a nullable number into a float.
    picked = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    out = picked.mapInPandas(run, "doc_id string, token_ids array<int>, n_tokens long, round_trip boolean")
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file on the machine that starts the job.

    Without a path it is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()
