"""Document fingerprints by consistent weighted sampling, in DataFrame operations only.

For every sample k and every term of weight S, three hashed draws that depend
only on (k, term) give the term a random value: with r and c from Gamma(2, 1)
and b uniform in [0, 1),

    t = floor(ln S / r + b),   ln a = ln c - r (t - b + 1).

The term with the smallest ``ln a`` is the sample. Two texts draw the same
sample with a probability equal to the generalised Jaccard similarity of their
weights, sum(min) / sum(max). Equal samples have equal values of ``ln a`` and
different ones don't, so the minimum itself stands for the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 24
# Rows of one ordered bucket; buckets are the unit in which neighbours are found.
BUCKET_ROWS = 256
# At most this many buckets, so the table of their first rows stays small enough to broadcast.
MAX_BUCKETS = 100_000
# Ranges of ids with equal numbers of rows, which are then cut into buckets evenly.
RANGES = 128


def _uniform(h: Column, shift: int) -> Column:
    """21 of a hash's bits as a number inside (0, 1)."""
    bits = F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << 21) - 1))
    return (bits.cast("double") + 0.5) / float(1 << 21)


def _sample_value(k: int, term: Column, log_weight: Column) -> Column:
    """``ln a`` of one term for sample ``k``; a Gamma(2, 1) draw is -ln(u1 u2)."""
    g, h = F.xxhash64(F.lit(2 * k), term), F.xxhash64(F.lit(2 * k + 1), term)
    r = -F.log(_uniform(g, 0) * _uniform(g, 21))
    log_c = F.log(-F.log(_uniform(h, 0) * _uniform(h, 21)))
    b = _uniform(h, 42)
    return log_c - r * (F.floor(log_weight / r + b) - b + 1)


def sample_terms(weighted: DataFrame, keys: list[str], term: str, weight: str, samples: int = SAMPLES) -> DataFrame:
    """(keys..., fingerprint): the samples of each key's weighted terms, as a string of digits.

    ``weighted`` has one row per key and term; a term of null weight doesn't count,
    and a key without any other has the fingerprint "".
    """
    logs = weighted.select(*keys, F.col(term).alias("__term"), F.log(F.col(weight).cast("double")).alias("__log"))
    lowest = [F.min(_sample_value(k, F.col("__term"), F.col("__log"))).alias(f"__s{k}") for k in range(samples)]
    digits = [_digits(F.col(f"__s{k}")) for k in range(samples)]
    return logs.groupBy(*keys).agg(*lowest).select(*keys, F.concat_ws("", *digits).alias("fingerprint"))


def _digits(sample: Column) -> Column:
    """Four hex digits of a sample's hash, null for none.

    Equal samples have equal digits; different ones agree once in 65,536 times.
    """
    short = F.shiftrightunsigned(F.xxhash64(sample), 48)
    return F.when(sample.isNotNull(), F.lower(F.lpad(F.hex(short), 4, "0")))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples that two fingerprints have in common: the estimated similarity, 0 to 1.

    Two texts without terms are alike (1); a text without terms is unlike any other (0).
    """
    same = sum(
        (F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(samples)
    )
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / float(samples))


def word_weights(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys..., term, weight): how often each lower-case word between white space occurs.

    Every key stays: the empty pieces at a text's ends are a term of null weight.
    """
    words = F.split(F.lower(F.col(text)), r"\s+")
    return (
        texts.select(*keys, F.explode(words).alias("__word"))
        .select(*keys, F.xxhash64("__word").alias("term"), (F.col("__word") != "").alias("__real"))
        .groupBy(*keys, "term")
        .agg(F.sum(F.when(F.col("__real"), 1)).alias("weight"))
    )


def _in_buckets(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Rows dealt into ranges of ids, and the smallest id.

    Each range also gets the first rows of the next, marked ``borrowed``. "o" is
    the id, or one less than the smallest for a null.
    """
    shares = [i / RANGES for i in range(RANGES)]
    low, high, n, cuts = docs.agg(
        F.min(id_col), F.max(id_col), F.count(F.lit(1)), F.percentile_approx(id_col, shares, 100 * RANGES)
    ).first()
    if low is None:
        low, high, cuts = 0, 0, [0]
    cuts = sorted({int(c) for c in cuts})
    per_range = min(MAX_BUCKETS, n // BUCKET_ROWS + 1) // len(cuts) + 1
    # Ranges hold equal numbers of rows, wherever the ids lie; each is cut evenly. Doubles can't overflow and keep the order.
    starts, ends = (F.array(*[F.lit(float(c)) for c in bounds]) for bounds in (cuts, [*cuts[1:], high]))
    at = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("id"))) - 1
    start, end = F.get(starts, at), F.get(ends, at)
    inside = F.when(end > start, F.floor((F.col("id").cast("double") - start) / (end - start) * per_range))
    bucket = (F.greatest(at, F.lit(0)) * per_range + F.least(F.coalesce(inside, F.lit(0)), F.lit(per_range - 1))).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = F.coalesce("id", F.lit(low - 1))
    heads = rows.select(bucket.alias("b"), order.alias("o")).groupBy("b").agg(F.min("o").alias("head"))
    # One row per bucket, at most MAX_BUCKETS: the last range continues with the first.
    whole = Window.orderBy("b")
    every = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = heads.select("head", F.coalesce(F.lag("b").over(whole), F.last("b").over(every)).alias("lender"))
    placed = (
        rows.withColumn("b", bucket)
        .withColumn("o", order)
        .join(F.broadcast(before), F.col("o") == F.col("head"), "left")
        .withColumn(
            "place",
            F.explode(
                F.when(F.col("lender").isNull(), F.array(F.struct(F.col("b"), F.lit(False).alias("borrowed"))))
                .otherwise(F.array(
                    F.struct(F.col("b"), F.lit(False).alias("borrowed")),
                    F.struct(F.col("lender").alias("b"), F.lit(True).alias("borrowed")),
                ))
            ),
        )
        .select("place.b", "place.borrowed", "o", "text")
    )
    return placed, low


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint each text, and the same text with its second half overwritten by the next document's start.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. "Next" is by ascending id, the last row being
    followed by the first. A null text counts as empty; null ids come first,
    and rows with equal ids are ordered by a hash of their text.

    Texts are shuffled once, by ranges of ids; all later steps keep that
    partitioning. Ids can be any whole numbers, running or hashed.
    """
    ordered = Window.partitionBy("b").orderBy("borrowed", "o", "tie")
    placed, low = _in_buckets(docs, id_col, text_col)
    placed = placed.withColumn("tie", F.xxhash64("text"))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    paired = placed.select(
        "b", "borrowed", "o", F.row_number().over(ordered).alias("n"), "text",
        F.coalesce(F.lead("text").over(ordered), F.lit("")).alias("following"),
    ).select(
        "b", "borrowed", "o", "n", "text", chars.cast("long").alias("n_chars"),
        F.concat(
            F.substring(F.col("text"), F.lit(1), chars - half),
            F.substring(F.col("following"), F.lit(1), half),
        ).alias("edited"),
    )
    # Both branches read the same columns of the same shuffled rows, so the planner reuses that exchange.
    facts = paired.filter(~F.col("borrowed")).select(
        F.col("b").alias("fb"), F.col("n").alias("fn"), F.when(F.col("o") >= low, F.col("o")).alias("id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256")
    )
    # "v" numbers the versions of a bucket's texts: 2n is the text of row n, 2n + 1 its edited form.
    versions = paired.select(
        "b", F.posexplode(F.array("text", "edited")).alias("side", "version"), "n"
    ).select("b", (2 * F.col("n") + F.col("side")).alias("v"), "version")
    keys = ["b", "v"]
    prints = sample_terms(word_weights(versions, keys, "version"), keys, "term", "weight", samples)
    both = prints.groupBy("b", F.floor(F.col("v") / 2).cast("int").alias("n")).agg(
        F.max(F.when(F.col("v") % 2 == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("v") % 2 == 1, F.col("fingerprint"))).alias("edited"),
    )
    next_own = F.lead("own").over(Window.partitionBy("b").orderBy("n"))
    compared = both.select("b", "n", "own", "edited", next_own.alias("next"))
    return facts.join(compared, (F.col("fb") == F.col("b")) & (F.col("fn") == F.col("n"))).select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        F.col("own").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited"), samples).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), samples).alias("near_next"),
    )
