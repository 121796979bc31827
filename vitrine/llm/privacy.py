"""Find personal data and the words that give it away, and mask both.

Addresses and numbers are found by their form. A word in the same text can
still reveal one when it stands in few other texts. Following information
theory, the corpus tells how much: with N documents, n holding the entity, t
the word and b both, the word discloses

    PMI / IC = log(N b / (n t)) / log(N / n)

of the entity's information, from 0 (independent) to 1 (the word implies it).
A word that discloses any entity is masked wherever it stands, since it would
give the entity away in texts that don't name it too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import row_key, stored

KINDS = ("email", "ip", "card", "phone", "term")
# Words on either side of an entity that tell one of its surroundings from another.
NEAR_WORDS = 8
# Different surroundings in which a word must meet an entity before the corpus says anything about them.
# With fewer, most words of a text would meet its entity nowhere else and count as disclosing.
MIN_SUPPORT = 3
# Share of an entity's information above which a word is masked.
MAX_DISCLOSURE = 0.8
# Largest filter of disclosing words that every task gets.
FILTER_BYTES = 1 << 26
# Words that a Python worker remembers.
_CACHE = 1 << 18

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match inside a run of digits would have begun at its start: looking back keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
_LONG_WORD = re.compile(r"[^\W\d_]{3,}")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, 0, done
        # The local part holds no "@", so a failed one can't be part of a later address.
        at = text.find("@", max(at + 1, done))
        done = max(done, text.rfind("@", done, at) + 1) if at >= 0 else done


def base_spans(text: str) -> list[Span]:
    """Addresses and numbers by their form, leftmost and non-overlapping within a kind, sorted."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start():
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def spell(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _blanked(text: str, spans: list[Span]) -> str:
    """``text`` with spaces in the place of its spans."""
    out, done = [], 0
    for start, _, end in spans:
        out += [text[done:start], " " * (end - max(done, start))]
        done = max(done, end)
    return "".join(out) + text[done:]


def _entities(text: str, rest: str, spans: list[Span]) -> dict[str, int]:
    """The different entities of a text, each with a hash of the words around one of its places."""
    out: dict[str, int] = {}
    for start, kind, end in spans:
        entity = f"{KINDS[kind]}:{''.join(filter(str.isalnum, text[start:end])).lower()}"
        # A window of characters bounds the work; words of any sensible length fit.
        before = _LONG_WORD.findall(rest, max(0, start - 24 * NEAR_WORDS), start)[-NEAR_WORDS:]
        after = _LONG_WORD.findall(rest, end, end + 24 * NEAR_WORDS)[:NEAR_WORDS]
        around = hashlib.blake2b(" ".join(before + after).encode("utf-8", "replace"), digest_size=7)
        place = int.from_bytes(around.digest(), "big")
        out[entity] = min(place, out.get(entity, place))
    return out


_SPANS = "array<struct<start:int,kind:int,end:int>>"
_SCAN = (
    "doc_id string, row long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    f"base {_SPANS}, entities array<struct<entity:string,place:long>>, words array<string>"
)


def _as_structs(spans: list[Span]) -> list[dict[str, int]]:
    return [{"start": s, "kind": k, "end": e} for s, k, e in spans]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.iloc[at : at + 256]
            rows = []
            for doc_id, row, text in zip(part["doc_id"], part["row"], part["text"]):
                text = text or ""
                spans = base_spans(text)
                rest = _blanked(text, spans)
                kinds = [k for _, k, _ in spans]
                rows.append((
                    doc_id, row, *(kinds.count(k) for k in range(4)),
                    hashlib.sha256(spell(spans).encode()).hexdigest(),
                    _as_structs(spans),
                    [{"entity": e, "place": p} for e, p in _entities(text, rest, spans).items()],
                    list({w.lower() for w in set(_WORD.findall(rest))}),
                ))
            yield pd.DataFrame(rows, columns=[
                "doc_id", "row", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "entities", "words"
            ])


class WordFilter:
    """One bit per hash value: all of its words pass, and few others."""

    def __init__(self, bits: bytes):
        self.bits, self.size = bits, 8 * len(bits)

    @staticmethod
    def of(words: DataFrame) -> WordFilter:
        """Built in parts by the tasks; 16 bits a word keep others out, up to ``FILTER_BYTES``."""
        size = min(FILTER_BYTES, 1 << max(10, int(2 * words.count()).bit_length()))

        def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            bits = bytearray(size)
            for batch in batches:
                for word in batch["word"]:
                    place = crc32(word.encode()) % (8 * size)
                    bits[place >> 3] |= 1 << (place & 7)
            yield pd.DataFrame({"bits": [bytes(bits)]})

        whole = np.zeros(size, np.uint8)
        for part in words.select("word").coalesce(8).mapInPandas(mark, "bits binary").toLocalIterator():
            whole |= np.frombuffer(part["bits"], np.uint8)
        return WordFilter(whole.tobytes())

    def __contains__(self, word: str) -> bool:
        place = crc32(word.encode()) % self.size
        return bool(self.bits[place >> 3] >> (place & 7) & 1)


def _places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """(row, more): every place of each text's disclosing ``words``.

    Texts are not shuffled: the tasks look for words that pass a filter, and
    only the places found are joined to the words themselves.
    """
    term = KINDS.index("term")
    shared = texts.sparkSession.sparkContext.broadcast(WordFilter.of(words))

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, known = shared.value, {}
        for batch in batches:
            found = []
            for row, text in zip(batch["row"], batch["text"]):
                text = text or ""
                for m in _WORD.finditer(_blanked(text, base_spans(text))):
                    passes = known.get(m[0])
                    if passes is None:
                        passes = known[m[0]] = m[0].lower() in wanted
                    if passes:
                        found.append((row, m[0].lower(), m.start(), term, m.end()))
                if len(known) > _CACHE:
                    known.clear()
            yield pd.DataFrame(found, columns=["row", "word", "start", "kind", "end"])

    places = texts.select("row", "text").mapInPandas(locate, "row long, word string, start int, kind int, end int")
    # Rows with equal ids and texts share a name, and so their places.
    return places.join(words, "word").groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))


def disclosing_words(found: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(entity, word, disclosure) for the words that reveal more than ``MAX_DISCLOSURE`` of an entity.

    ``found`` has one row per text with its different entities and words. Equal
    surroundings, as in copied passages, count as one piece of evidence.
    """
    held = found.filter(F.size("entities") > 0).select(F.explode("entities").alias("e"), "words").select("e.*", "words")
    # An entity with too few surroundings can't meet any word in enough of them.
    known = stored(
        held.groupBy("entity")
        .agg(F.count(F.lit(1)).alias("holders"), F.count_distinct("place").alias("places"))
        .filter(F.col("places") >= min_support),
        "entities",
    )
    met = (
        held.join(known.select("entity"), "entity")
        .select("entity", "place", F.explode("words").alias("word"))
        .groupBy("entity", "word")
        .agg(F.count(F.lit(1)).alias("both"), F.count_distinct("place").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    # Counted per word over all documents before the join, so a frequent word is one row by then.
    spread = found.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    total = F.lit(found.count())
    shares = met.join(known, "entity").join(spread, "word").withColumn(
        "disclosure",
        F.when(F.col("holders") < total, F.log(total * F.col("both") / (F.col("holders") * F.col("texts"))) / F.log(total / F.col("holders"))),
    )
    return shares.filter(F.col("disclosure") > MAX_DISCLOSURE).select("entity", "word", "disclosure")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Counts and spans of personal data in every row, and of all words that disclose any of it.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans
    found by form), spans (all, "kind:start:end" joined by commas, in code
    points) and row_key. A null text has none. Rows with equal id and text have
    equal results.
    """
    # Ids travel as text: pandas would turn a nullable number into a float.
    picked = docs.select(F.col(id_col).cast("string").alias("doc_id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = stored(picked.mapInPandas(_scan, _SCAN), "personal")
    words = stored(disclosing_words(found, min_support).select("word").distinct(), "disclosing")
    more = _places(picked, words)
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat("base", F.coalesce("more", F.expr(f"cast(array() as {_SPANS})"))))
    text = F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return found.join(more, "row", "left").select(
        F.col("doc_id").cast(docs.schema[id_col].dataType).alias("doc_id"),
        "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.concat_ws(",", text).alias("spans"), F.col("row").alias("row_key"),
    )


def mask(text: str | None, spans: str | None) -> str | None:
    """Put "[KIND]" in the place of every span; spans that overlap become one."""
    if not text or not spans:
        return text
    out, done = [], 0
    for span in spans.split(","):
        kind, start, end = span.split(":")
        if int(start) >= done:
            out += [text[done : int(start)], f"[{kind.upper()}]"]
        done = max(done, int(end))
    return "".join(out) + text[done:]


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words in ``text`` generalised to their kind."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([mask(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = find_personal_data(docs).filter(F.col("spans") != "").select(F.col("row_key").alias("__row"), F.col("spans").alias("__spans"))
    joined = docs.join(found.dropDuplicates(["__row"]), row_key("doc_id", "text") == F.col("__row"), "left")
    text = F.when(F.col("__spans").isNotNull(), masked(docs["text"], F.col("__spans"))).otherwise(docs["text"])
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
