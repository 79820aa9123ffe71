"""Text quality from labellers that nobody checked by hand.

A few rules of thumb each call a text good or junk, or abstain.  They overlap and err;
how often each one errs is estimated from how they agree over all documents, by
expectation maximisation.  What they then say together labels the examples from which
a linear scorer over hashed word shapes is trained, and the scorer judges every text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.context import cut_lineage

GOOD, JUNK, ABSTAIN = 1, 0, -1
#: Length of the hashed feature vector.
FEATURES = 512
#: Documents that the scorer is trained on, about; the labellers are weighed on all.
TRAINING_ROWS = 20_000
#: Letters up to which results for a word are kept.
SHORT_WORD = 64

#: A text goes only where the scorer is this sure that it is junk.
KEEP_FROM = 0.1


@dataclass
class Profile:
    """What the labellers and the scorer look at."""

    words: int
    distinct: int
    top: int
    echoes: int  # words that say the one before again
    shapes: Counter


def remembered(size: int):
    """Keeps the last ``size`` results for short words; long ones rarely come back and would fill the memory."""

    def keep(f: Callable) -> Callable:
        known = lru_cache(maxsize=size)(f)
        return wraps(f)(lambda word: known(word) if len(word) <= SHORT_WORD else f(word))

    return keep


#: Scripts that put no spaces between words: Thai and Lao, Tibetan, Burmese, Khmer, Japanese kana, Chinese characters.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
#: One character of these scripts with its marks, or whatever stands between them.
UNIT = re.compile(rf"[{UNSPACED}][^\w\s]*|[^\s{UNSPACED}]+")
#: How punctuation beyond ASCII counts, by its Unicode category.
LIKE = {"Po": ".", "Pd": "-", "Ps": "(", "Pe": ")", "Pi": '"', "Pf": '"'}


def words_of(text: str) -> list[str]:
    """The words of a text; in scripts without spaces each character counts as one."""
    return UNIT.findall(text) if not text.isascii() and HAS_UNSPACED.search(text) else text.split()


def sign(c: str) -> str:
    """What a character counts as; marks and joiners belong to the letter before and count as nothing."""
    if c.isupper():
        return "A"
    if c.isalpha():
        return "a"
    if c.isdigit():
        return "0"
    if c.isascii():
        return c
    kind = unicodedata.category(c)
    if kind[0] == "M" or c in "\u200c\u200d":
        return ""
    like = unicodedata.normalize("NFKC", c)
    return like if len(like) == 1 and like.isascii() else LIKE.get(kind, c)


@remembered(1 << 18)
def shape(word: str) -> str:
    """A word with each run of capitals, small letters and digits as one sign: ``Don't!!`` is ``Aa'a!``."""
    return re.sub(r"(.)\1+", r"\1", "".join(map(sign, word)))


def profile(text: str | None) -> Profile:
    words = words_of(text or "")
    counts = Counter(words)
    shapes = Counter()
    for word, n in counts.items():
        shapes[shape(word)] += n
    return Profile(len(words), len(counts), max(counts.values(), default=0), sum(map(eq, words, words[1:])), shapes)


def share(p: Profile, wanted: Callable[[str], bool]) -> float:
    return sum(n for s, n in p.shapes.items() if wanted(s)) / max(1, p.words)


@remembered(1 << 16)
def plain(s: str) -> bool:
    """A word as prose has it: small letters, perhaps after a capital, perhaps with marks behind or in quotes."""
    return re.fullmatch(r"""["'(]?A?a[.,;:!?]*["')]?[.,;:!?]?""", s) is not None


@remembered(1 << 16)
def marked(s: str) -> bool:
    """A word with signs that prose lacks."""
    return re.search(r"[^\w\s.,;:!?'\"()-]", s) is not None


@remembered(1 << 16)
def slot(feature: str) -> int:
    """The place of a feature in the hashed vector."""
    return crc32(feature.encode("utf-8", "replace")) % FEATURES


#: Each rule gives GOOD, JUNK or ABSTAIN.  In a text of a few words, numbers and addresses weigh little.
LABELLERS: dict[str, Callable[[Profile], int]] = {
    "empty": lambda p: JUNK if p.words == 0 else ABSTAIN,
    "words again and again": lambda p: JUNK if p.words >= 8 and p.echoes > 0.2 * p.words else ABSTAIN,
    "shouting": lambda p: JUNK if share(p, lambda s: s[:1] == "A" and "a" not in s) > 0.5 else ABSTAIN,
    "marks that prose lacks": lambda p: JUNK if share(p, marked) > 0.2 else ABSTAIN,
    "few plain words": lambda p: JUNK if p.words >= 20 and share(p, plain) < 0.6 else ABSTAIN,
    "mostly plain words, each said once": lambda p: GOOD if share(p, plain) - p.echoes / max(1, p.words) > (0.85 if p.words >= 20 else 0.3) else ABSTAIN,
    "varied words": lambda p: GOOD if p.words and p.top < 0.2 * p.words + 2 and p.echoes < 0.05 * p.words + 1 else ABSTAIN,
    "sentences": lambda p: GOOD if share(p, lambda s: s[-1:] in ".!?" and "a" in s) > 0.03 else ABSTAIN,
}


def votes(text: str | None) -> str:
    """The votes of all labellers, one sign each: ``+``, ``-`` or ``.`` for none."""
    p = profile(text)
    return "".join(".-+"[rule(p) + 1] for rule in LABELLERS.values())


def features(text: str | None) -> np.ndarray:
    """Hashed shares of word shapes and of coarse repetition figures, scaled to length one."""
    p, out = profile(text), np.zeros(FEATURES)
    for s, n in p.shapes.items():
        out[slot(s)] += n / p.words
    for name, part in (("top", p.top), ("distinct", p.distinct), ("echoes", p.echoes)):
        step = min(9, 10 * part // max(1, p.words)) if p.words >= 8 else "few words"
        out[slot(f"{name} {step}")] += 0.3
    return out / np.linalg.norm(out)


@dataclass
class LabelModel:
    """How common good texts are, and how each labeller votes on junk and on good texts."""

    good: float
    chances: np.ndarray  # labeller x (junk, good) x (abstains, junk, good)

    def accuracy(self) -> np.ndarray:
        """The share of each labeller's votes that are right."""
        prior = np.array([1 - self.good, self.good])
        cast = self.chances[:, :, 1:] * prior[:, None]
        return (cast[:, 0, 0] + cast[:, 1, 1]) / cast.sum((1, 2))

    def posterior(self, patterns: list[str]) -> np.ndarray:
        """The probability that texts with these votes are good."""
        odds = np.full(len(patterns), np.log(self.good / (1 - self.good)))
        for labeller, chances in enumerate(self.chances):
            vote = np.array([".-+".index(p[labeller]) for p in patterns], dtype=int)
            odds += np.log(chances[1, vote] / chances[0, vote])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_label_model(patterns: dict[str, int], rounds: int = 200) -> LabelModel:
    """Expectation maximisation over how often each pattern of votes occurs.

    Starts from labellers that vote rightly four times as often as wrongly.  That start
    also counts as a few votes in every round, so chances never reach zero and a small
    or empty corpus keeps them.
    """
    first = np.array([[0.5, 0.4, 0.1], [0.5, 0.1, 0.4]])
    model = LabelModel(0.8, np.tile(first, (len(LABELLERS), 1, 1)))
    known, n = list(patterns), np.array(list(patterns.values()), dtype=float)
    seen = np.array([[[sign == x for x in ".-+"] for sign in p] for p in known], dtype=float).reshape(-1, len(LABELLERS), 3)
    for _ in range(rounds):
        good = model.posterior(known)
        counts = np.stack([np.tensordot(n * (1 - good), seen, 1), np.tensordot(n * good, seen, 1)], axis=1) + first
        total = n.sum() + 5
        model = LabelModel((n @ good + 4) / total, counts / counts.sum(2, keepdims=True))
    return model


@dataclass
class QualityScorer:
    """A linear scorer over :func:`features`."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(features(text) @ self.weights + self.intercept))))


def texts_to(kind: str, f: Callable[[str | None], object]):
    """A column function that applies ``f`` to texts, batch by batch."""

    @F.pandas_udf(kind)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([f(t) for t in texts], dtype=object if kind != "double" else float)

    return apply


def fit_quality_scorer(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityScorer:
    """Weigh the labellers on all ``docs`` and train a scorer on about ``training_rows`` of them.

    The training documents are chosen by a hash of their text, alike in every run.
    Each enters once as good and once as junk, weighted by what the labellers make of it.
    """
    voted = docs.select(texts_to("string", votes)("text").alias("votes")).groupBy("votes").count()
    patterns = {r["votes"]: r["count"] for r in voted.collect()}  # at most 3 to the number of labellers
    known = list(patterns)
    posterior = dict(zip(known, fit_label_model(patterns).posterior(known))) if known else {}
    share_taken = min(1.0, training_rows / max(1, sum(patterns.values())))
    taken = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share_taken) + 1)
    examples = taken.select(
        array_to_vector(texts_to("array<double>", features)("text")).alias("features"),
        texts_to("double", lambda t: posterior.get(votes(t), 0.5))("text").alias("good"),
    )
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("as")
    examples = cut_lineage(examples).select("features", both).select("features", "as.*").where("weight > 0.001")
    if examples.isEmpty():
        return QualityScorer(np.zeros(FEATURES), 5.0)
    learner = LogisticRegression(weightCol="weight", maxIter=50, regParam=1e-3)
    model = learner.fit(examples)
    return QualityScorer(model.coefficients.toArray(), model.intercept)


def with_quality(docs: DataFrame, scorer: QualityScorer | None = None) -> DataFrame:
    """``docs`` with ``quality``, the probability that the text is good.

    The scorer is trained on ``docs`` unless one is given.  ``docs`` needs ``text``; a
    column ``quality`` is replaced.

    * Null and blank texts are junk in the eyes of the labellers and score low where
      the corpus holds enough text to learn from.
    * Equal texts score alike, whatever else their rows hold.
    * An empty table gives an empty table.
    """
    scorer = scorer or fit_quality_scorer(docs)
    return docs.withColumn("quality", texts_to("double", scorer.score)("text"))


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document below ``root`` and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_quality(docs).select("doc_id", "quality", (F.col("quality") >= KEEP_FROM).alias("keep"))
