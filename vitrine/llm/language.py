"""Language of every word in mixed-language text, by a linear-chain conditional random field.

Each letter word has features (affixes, character n-grams, itself if it is in
the lexicon of frequent training words). Their weights give a score for each
language; learned transitions tie neighbouring words. Forward-backward turns
both into the probability of each language for each word.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# The model is fitted on about this many documents of each language, one passage of each.
TRAIN_DOCS = 300
PASSAGE_CHARS = 600
# Words of one chain; longer texts are labelled chain by chain.
CHAIN = 48
LEXICON = 2_000
# Features seen less often in training are left out.
_RARE = 3
_STEPS = 120
# Distinct words whose scores are kept by a Python worker.
_CACHE_WORDS = 1 << 17
# Words that are labelled at once, whole chains; a longer text is labelled piece by piece.
_PIECE_WORDS = 512 * CHAIN

_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters, in lower case; signs that only stand for a number are no words."""
    return [w for w in _LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def word_features(word: str) -> list[str]:
    """Prefixes and suffixes of one to three letters, trigrams inside the word, and the word itself."""
    p = f"^{word}$"
    return [p[:2], p[:3], p[:4], p[-2:], p[-3:], p[-4:], "=" + word, *map("".join, zip(word, word[1:], word[2:]))]


@dataclass
class Model:
    """Learned weights; ``scores`` has a row for each known feature, the last one, all zeros, is for unknown ones."""

    languages: list[str]
    features: dict[str, int]
    scores: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    cached: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "cached": None}

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each language for each word."""
        if self.cached is None or len(self.known) > _CACHE_WORDS:
            self.known, self.cached = {}, np.empty((0, len(self.languages)), np.float32)
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            ids, starts = array("i"), array("q")
            other = repeat(len(self.features))
            for w in new:
                starts.append(len(ids))
                ids.extend(map(self.features.get, word_features(w), other))
            sums = np.add.reduceat(self.scores[np.frombuffer(ids, np.int32)], np.frombuffer(starts, np.int64), axis=0)
            have = len(known)
            known.update(zip(new, range(have, have + len(new))))
            if len(known) > len(self.cached):
                grown = np.empty((2 * len(known), len(self.languages)), np.float32)
                grown[:have] = self.cached[:have]
                self.cached = grown
            self.cached[have : len(known)] = sums
        return self.cached[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of labels and of label pairs, and the log partition sums, for padded chains.

    ``emissions`` is (chains, words, labels); what lies beyond a chain's length
    gets probability 0.
    """
    n, width, labels = emissions.shape
    top = emissions.max(axis=2, keepdims=True)
    e = np.exp(emissions - top)
    inside = np.arange(width)[None] < lengths[:, None]
    step = np.exp(transitions)
    forward, backward = np.empty_like(e), np.empty_like(e)
    scale = np.ones((n, width), e.dtype)
    current = e[:, 0]
    for t in range(width):
        if t:
            current = np.where(inside[:, t, None], (current @ step) * e[:, t], current)
        total = current.sum(axis=1)
        scale[:, t] = np.where(inside[:, t], total, 1)
        current = current / total[:, None]
        forward[:, t] = current
    current = np.ones((n, labels), e.dtype)
    pairs = np.zeros((labels, labels))
    for t in range(width - 1, -1, -1):
        backward[:, t] = current
        if t:
            ahead = e[:, t] * current / scale[:, t, None]
            live = inside[:, t, None]
            pairs += step * (np.where(live, forward[:, t - 1], 0).T @ ahead)
            current = np.where(live, ahead @ step.T, current)
    marginals = forward * backward * inside[:, :, None]
    logs = (np.log(scale) * inside).sum(axis=1) + (top[:, :, 0] * inside).sum(axis=1)
    return marginals, pairs, logs


def train(samples: list[tuple[str, str]], steps: int = _STEPS, seed: int = 7) -> Model:
    """Fit a model to (language, passage) samples by maximum likelihood.

    Chains are spliced from passages of different languages at random places,
    so the transitions learn that languages switch, but seldom.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in samples})
    label = {lang: i for i, lang in enumerate(languages)}
    segments = []
    for lang, text in samples:
        words = letter_words(text)
        while words:
            n = int(rng.integers(CHAIN // 3, CHAIN + 1))
            segments.append((label[lang], words[:n]))
            words = words[n:]
    rng.shuffle(segments)
    words = [w for _, own in segments for w in own]
    labels = np.repeat([k for k, _ in segments], [len(own) for _, own in segments]) if segments else np.empty(0, int)
    counts = Counter(words)
    lexicon = {f"={w}" for w, _ in counts.most_common(LEXICON)}
    vocabulary = list(counts)
    seen = Counter(f for w in vocabulary for f in word_features(w))
    kept = [f for f, n in seen.items() if f in lexicon or (n >= _RARE and not f.startswith("="))]
    features = {f: i for i, f in enumerate(kept)}
    model = Model(languages, features, np.zeros((len(kept) + 1, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    if len(words) == 0 or len(languages) < 2:
        return model

    at = {w: i for i, w in enumerate(vocabulary)}
    index = np.array([at[w] for w in words])
    ids = [[features.get(f, len(kept)) for f in word_features(w)] for w in vocabulary]
    starts = np.cumsum([0, *map(len, ids[:-1])])
    owner = np.repeat(np.arange(len(ids)), list(map(len, ids)))
    flat = np.concatenate(ids)
    chains = -(-len(words) // CHAIN)
    lengths = np.full(chains, CHAIN)
    lengths[-1] = len(words) - CHAIN * (chains - 1)
    truth = np.zeros((chains * CHAIN, len(languages)), np.float32)
    truth[np.arange(len(words)), labels] = 1
    inner = (np.arange(len(words) - 1) + 1) % CHAIN > 0
    wanted = np.zeros_like(model.transitions)
    np.add.at(wanted, (labels[:-1][inner], labels[1:][inner]), 1)

    moments = [np.zeros_like(model.scores), np.zeros_like(model.scores), np.zeros_like(wanted), np.zeros_like(wanted)]
    for step in range(1, steps + 1):
        padded = np.zeros_like(truth)
        padded[: len(words)] = np.add.reduceat(model.scores[flat], starts, axis=0)[index]
        marginals, pairs, _ = forward_backward(padded.reshape(chains, CHAIN, -1), model.transitions, lengths)
        off = (truth - marginals.reshape(truth.shape))[: len(words)]
        slopes = np.empty_like(model.scores)
        for k in range(len(languages)):
            by_word = np.bincount(index, off[:, k], len(vocabulary))
            slopes[:, k] = np.bincount(flat, by_word[owner], len(kept) + 1)
        slopes = slopes / len(words) - 1e-5 * model.scores
        slopes[-1] = 0
        turns = (wanted - pairs) / len(words) - 1e-5 * model.transitions
        for i, (target, slope) in enumerate(((model.scores, slopes), (model.transitions, turns))):
            first, second = moments[2 * i], moments[2 * i + 1]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            target += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def label_words(model: Model, texts: list[list[str]]) -> Iterator[np.ndarray]:
    """(words, languages) probabilities for each word list."""
    lengths = [len(t) for t in texts]
    chains = [min(CHAIN, n - at) for n in lengths for at in range(0, n, CHAIN)]
    if not chains or not model.languages:
        yield from (np.zeros((n, len(model.languages))) for n in lengths)
        return
    sizes = np.array(chains)
    inside = np.arange(CHAIN)[None] < sizes[:, None]
    padded = np.zeros((len(chains), CHAIN, len(model.languages)), np.float32)
    padded[inside] = model.emissions([w for t in texts for w in t])
    marginals = forward_backward(padded, model.transitions, sizes)[0][inside]
    yield from np.split(marginals, np.cumsum(lengths)[:-1])


def language_shares(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the sum over its words of each language's probability, and its number of words."""
    sums, counts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    pieces: list[list[str]] = []
    owners: list[int] = []
    waiting = 0

    def label() -> None:
        for i, found in zip(owners, label_words(model, pieces)):
            sums[i] += found.sum(axis=0, dtype=np.float64)
        pieces.clear()
        owners.clear()

    for i, text in enumerate(texts):
        words = letter_words(text)
        counts[i] = len(words)
        for at in range(0, len(words), _PIECE_WORDS):
            pieces.append(words[at : at + _PIECE_WORDS])
            owners.append(i)
            waiting += len(pieces[-1])
            if waiting >= _PIECE_WORDS:
                label()
                waiting = 0
    label()
    return sums, counts


def _sample(docs: DataFrame, text_col: str, lang_col: str, order: Column) -> list[tuple[str, str]]:
    """A bounded number of passages per language, spread evenly by a hash."""
    labelled = docs.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(order, F.lit("sample")).alias("h")
    ).dropna()
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    every = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, max(1, n // TRAIN_DOCS))])
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.char_length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    rows = (
        labelled.filter(F.pmod("h", F.element_at(every, F.col("lang"))) == 0)
        .select("lang", F.substring(F.col("text"), start.cast("int"), F.lit(PASSAGE_CHARS)).alias("text"), "h")
        .collect()
    )
    return [(r["lang"], r["text"]) for r in sorted(rows, key=lambda r: (r["lang"], r["h"], r["text"]))]


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """A model learned from passages of a bounded sample of the labelled rows (about ``TRAIN_DOCS`` a language)."""
    return train(_sample(docs, text_col, lang_col, F.col(id_col)))


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score): the language with the most words, and its mean probability.

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, as is every text if nothing could be learned. Equal shares go to
    the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at : at + 128]
                sums, counts = language_shares(own, part["text"].tolist())
                found = []
                for total, words in zip(sums, counts.tolist()):
                    if words == 0 or not own.languages:
                        found.append((UNKNOWN, 0.0))
                    else:
                        best = int(total.argmax())
                        found.append((own.languages[best], float(min(1.0, total[best] / words))))
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
                )

    # Ids travel as text: pandas would turn a nullable number into a float.
    picked = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    out = picked.mapInPandas(run, "doc_id string, lang_pred string, score double")
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
