"""Toxicity of texts: insults, also misspelled ones, unless they are only quoted.

The lexicon is learned from labelled texts: words, and stems with any ending,
that toxic texts use far more often than others. It is kept as a trie. A word
is looked up by running the Levenshtein automaton of its spelling through the
trie; the states of both together are worked out once and remembered, so most
words are dismissed after a few letters.

A term is judged by the words around it. Marks and words that surround terms
mostly in clean texts, such as quotation marks, give a window a negative score:
what stands there is quoted, not meant. The strongest term that is meant gives
the text its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts of each class to learn from, about; longer ones than the limit teach nothing.
TRAIN_TEXTS = 2_000
TRAIN_CHARS = 100_000
# Words on either side of a term that tell a quotation from an insult.
WINDOW = 6
# Shortest stem that stands for all its endings.
MIN_STEM = 4
# Words or stems that may be taken for terms by chance, over all that are tested.
CHANCE = 0.05
# Texts with a misspelled term that count as toxic before any was seen.
TYPO_PRIOR = 8.0
# Different words, and automaton steps, that a Python worker remembers.
_CACHE = 1 << 18

# Words with the marks that hide a letter inside them, and quotation marks.
_TOKENS = re.compile(r"""[^\W_]+(?:[*@$]+[^\W_]+)*|["“”„«»]""")

Hit = tuple[int, str]  # edits, term


def tokens(text: str | None) -> list[str]:
    return _TOKENS.findall((text or "").lower())


def allowed_edits(term: str) -> int:
    """None for short words, whose misspellings are other words. A stem forgives its ending, so it has to be longer."""
    size = len(term) - 3 * term.endswith("*")
    return 0 if size < 5 else 1 if size < 9 else 2


def surely(tests: int) -> float:
    """The likelihood ratio above which ``CHANCE`` of so many tests would come by chance."""
    return 2 * math.log(max(1, tests) / CHANCE)


class LexiconTrie:
    """Terms that can be looked up with spelling mistakes; a term that ends in "*" is a stem with any ending."""

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.edits = [0]  # allowed by any term below the node
        self.words: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        for term in terms:
            spelled, node = term.rstrip("*"), 0
            for letter in ["", *spelled]:
                if letter:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.edits.append(0)
                    node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], allowed_edits(term))
            (self.stems if term.endswith("*") else self.words)[node] = term
        self._restart()

    def _restart(self) -> None:
        self.steps: dict[tuple[int, str], int] = {}
        self.numbers: dict[tuple, int] = {(): 0}
        self.states: list[tuple] = [()]
        self.begun: list[Hit | None] = [None]  # best stem among the nodes of a state
        self.whole: list[Hit | None] = [None]  # best word among them
        self.start = self._number({0: 0})

    def _number(self, nodes: dict[int, int]) -> int:
        """The number of a state, given the least edits for each node; letters missing from the word are added."""
        waiting = list(nodes.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self.children[node].values():
                if edits < self.edits[child] and edits + 1 < nodes.get(child, 9):
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        state = tuple(sorted(nodes.items()))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            for best, terms in ((self.begun, self.stems), (self.whole, self.words)):
                found = [(e, terms[n]) for n, e in state if n in terms and e <= allowed_edits(terms[n])]
                best.append(min(found, default=None))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        """Read a letter: as it stands, in place of another, or as one too many."""
        nodes: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.edits[node] and edits < nodes.get(node, 9):
                nodes[node] = edits

        for node, edits in self.states[state]:
            reach(node, edits + 1)
            for read, child in self.children[node].items():
                reach(child, edits + (read != letter))
        self.steps[state, letter] = after = self._number(nodes) if nodes else 0
        return after

    def match(self, word: str) -> Hit | None:
        """The term with the fewest spelling mistakes that ``word`` may be; the first by name of equals."""
        if len(self.steps) > _CACHE:
            self._restart()
        state, best, steps = self.start, None, self.steps
        for letter in word:
            after = steps.get((state, letter))
            state = self._step(state, letter) if after is None else after
            if not state:
                return best
            if (stem := self.begun[state]) and (best is None or stem < best):
                best = stem
        return min(filter(None, (best, self.whole[state])), default=None)


def likelihood_ratio(a: int, n_a: int, b: int, n_b: int) -> float:
    """G² of ``a`` of ``n_a`` against ``b`` of ``n_b``: positive if the first share is greater, else negative."""
    if not n_a or not n_b:
        return 0.0
    both = (a + b) / (n_a + n_b)
    total = sum(
        k * math.log(k / n / p)
        for n, yes in ((n_a, a), (n_b, b)) for k, p in ((yes, both), (n - yes, 1 - both)) if k
    )
    return math.copysign(2 * total, a * n_b - b * n_a)


def _places(words: list[str]) -> dict[str, tuple[str, str]]:
    """Each different word with the neighbours of its first place; copies of a passage have the same ones."""
    out: dict[str, tuple[str, str]] = {}
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        out.setdefault(word, (before, after))
    return out


@lru_cache(maxsize=1 << 16)
def _stems(word: str) -> tuple[str, ...]:
    """The word and all stems it may have."""
    return word, *[word[:end] + "*" for end in range(MIN_STEM, len(word) + 1)]


def learn_terms(toxic: list[list[str]], clean: list[list[str]]) -> list[str]:
    """Words and stems that toxic texts use surely more often, each where no shorter or longer one says the same."""
    # Most words and stems stand in one place only, so a set is made for a second one.
    alone: dict[str, tuple[str, str]] = {}
    seen: dict[str, set] = {}
    for words in toxic:
        # One place a text and term: copies count once, and so does a text that repeats a word.
        first: dict[str, tuple[str, str]] = {}
        for word, place in _places(words).items():
            for term in _stems(word):
                if term not in first:
                    first[term] = place
        for term, place in first.items():
            if term in seen:
                seen[term].add(place)
            elif alone.setdefault(term, place) != place:
                seen[term] = {alone[term], place}
    counts = {term: len(places) for term, places in seen.items() if len(places) >= 3}
    others: Counter = Counter()
    for words in clean:
        others.update({term for word in set(words) for term in _stems(word) if term in counts})
    limit = surely(len(counts))
    sure = {t: n for t, n in counts.items() if likelihood_ratio(n, len(toxic), others[t], len(clean)) > limit}
    longest: Counter = Counter()  # most texts with a stem's longer form
    for term, n in sure.items():
        shorter = term[:-2] + "*" if term.endswith("*") else term + "*"
        longest[shorter] = max(longest[shorter], n)
    kept: set[str] = set()
    for term in sorted(sure, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"))):
        covered = any(stem in kept for stem in _stems(term.rstrip("*")) if stem != term)
        if not covered and (not term.endswith("*") or longest[term] < 0.9 * sure[term]):
            kept.add(term)
    return sorted(kept)


@dataclass
class Model:
    """Terms, what a meant term says (log-odds by term and edits), clean look-alikes, and the scores of words around."""

    terms: list[str] = field(default_factory=list)
    evidence: dict[tuple[str, int], float] = field(default_factory=dict)
    innocent: set[str] = field(default_factory=set)
    cues: dict[str, float] = field(default_factory=dict)
    without: float = 0.0  # score of a text without any meant term


class Scorer:
    """Applies a model and remembers the words it has seen."""

    def __init__(self, model: Model):
        self.model, self.trie = model, LexiconTrie(model.terms)
        self.clean: set[str] = set()
        self.found: dict[str, Hit] = {}

    def hits(self, words: list[str]) -> Iterator[tuple[int, Hit]]:
        """Places of terms with their edits."""
        different = set(words)
        for word in different - self.clean:
            if word not in self.found:
                hit = None if word in self.model.innocent else self.trie.match(word)
                if hit:
                    self.found[word] = hit
                else:
                    self.clean.add(word)
        if not different.isdisjoint(self.found):
            yield from ((i, self.found[w]) for i, w in enumerate(words) if w in self.found)
        if len(self.clean) + len(self.found) > _CACHE:
            self.clean, self.found = set(), {}

    def quoted(self, words: list[str], at: int) -> bool:
        """Whether the words around a term speak for a quotation."""
        return sum(self.model.cues.get(w, 0.0) for w in window(words, at)) < 0

    def score(self, text: str | None) -> float:
        words = tokens(text)
        meant = [self.model.evidence.get((term, edits), 0.0) for at, (edits, term) in self.hits(words) if not self.quoted(words, at)]
        return max([self.model.without, *(1 / (1 + math.exp(-e)) for e in meant)])


def window(words: list[str], at: int) -> set[str]:
    return {*words[max(0, at - WINDOW) : at], *words[at + 1 : at + 1 + WINDOW]}


def train(toxic: list[str], clean: list[str], odds: float = 1.0) -> Model:
    """Learn from texts of both classes; ``odds`` is how many toxic texts there are for each clean one."""
    classes = [[tokens(t) for t in texts] for texts in (toxic, clean)]
    if not toxic or not clean:
        return Model(without=float(bool(toxic)))
    model = Model(learn_terms(*classes))
    # Words at some edits from a term that clean texts know are words of their own.
    scorer = Scorer(model)
    known = [Counter(w for words in texts for w in {words[i] for i, (edits, _) in scorer.hits(words) if edits}) for texts in classes]
    model.innocent = {
        w for w, n in known[1].items() if n > 1 and likelihood_ratio(known[0][w], len(toxic), n, len(clean)) < surely(len(known[1]))
    }
    scorer = Scorer(model)
    found = [[(words, list(scorer.hits(words))) for words in texts] for texts in classes]
    # Only terms as they are spelled teach what stands around them: others may be words of another language.
    exact = [[(words, [at for at, (edits, _) in hits if not edits]) for words, hits in texts] for texts in found]
    around = [Counter(w for words, hits in texts for w in {w for at in hits for w in window(words, at)}) for texts in exact]
    sizes = [sum(bool(hits) for _, hits in texts) for texts in exact]
    near = around[0].keys() | around[1].keys()
    for word in near:
        a, b = around[0][word], around[1][word]
        if abs(likelihood_ratio(a, sizes[0], b, sizes[1])) > surely(len(near)):
            model.cues[word] = math.log((a + 0.5) / (sizes[0] + 1)) - math.log((b + 0.5) / (sizes[1] + 1))
    meant = [[{hit for at, hit in hits if not scorer.quoted(words, at)} for words, hits in texts] for texts in found]
    with_term = [Counter(hit for hits in texts for hit in hits) for texts in meant]
    for term in model.terms:
        for edits in range(allowed_edits(term) + 1):
            a, b = (c[edits, term] for c in with_term)
            share = (a + (TYPO_PRIOR if edits else 0.5)) / len(toxic), (b + 0.5) / len(clean)
            model.evidence[term, edits] = math.log(odds * share[0] / share[1])
    a, b = (sum(not hits for hits in texts) / len(texts) for texts in meant)
    model.without = odds * a / (odds * a + b) if a or b else 0.0
    return model


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[dict[int, list[str]], float]:
    """Texts of about ``TRAIN_TEXTS`` rows of each class, chosen by a hash, and the odds of the classes."""
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    every = F.when(F.col("toxic") == 1, counts.get(1, 0) // TRAIN_TEXTS + 1).otherwise(counts.get(0, 0) // TRAIN_TEXTS + 1)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), every) == 0)
    # At most about twice TRAIN_TEXTS rows, whatever the size of the tables.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.length("text") <= TRAIN_CHARS).select("toxic", "text").collect()
    texts = {label: sorted(r["text"] for r in rows if r["toxic"] == label) for label in (0, 1)}
    return texts, counts.get(1, 0) / max(1, counts.get(0, 0))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learned from a bounded sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers."""
    texts, odds = _sample(docs, labels)
    return train(texts[1], texts[0], odds)


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row: how likely its whole text is toxic, 0 to 1.

    A null or empty text holds no term. If the labels teach nothing, all texts
    get one score. Rows with equal or null ids stay separate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [scorer.score(t) for t in batch["text"]]})

    # Ids travel as text: pandas would turn a nullable number into a float.
    picked = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    out = picked.mapInPandas(run, "doc_id string, score double")
    return out.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
