"""Document rates that bring a corpus to wanted shares of its domains.

A text need not belong to one domain: a classifier that learns from labelled documents
gives the probability of each.  A document's tokens count towards every domain in that
proportion.  The rates at which documents enter the mix start at one and are brought to
the wanted domain totals by projected-gradient least squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.context import cut_lineage

FEATURES = 1 << 14
#: Labelled documents that the classifier learns from, about.
TRAINING_ROWS = 20_000
#: Largest distance of a domain's share of tokens from the wanted one at which fitting stops.
TOLERANCE = 1e-3
#: Rounds after which fitting gives up with an error; a few are usual.
MAX_ROUNDS = 100
#: Wanted shares of the languages of a corpus.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def tokens(text: Column) -> Column:
    """The lower-case words of a text; a null text has one empty word."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+", -1)


@dataclass
class DomainModel:
    """A classifier and the domains that its probabilities stand for, in order."""

    stages: PipelineModel
    domains: list[str]


def fit_domains(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DomainModel:
    """A classifier of ``text`` by ``domain``, learnt from about ``training_rows`` rows of ``labelled``.

    The rows are chosen by a hash of their text.  Rows without a domain teach nothing.
    """
    labelled = labelled.select("text", F.col("domain").cast("string")).where("domain is not null")
    counts = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().orderBy("domain").collect()}
    if not counts:
        raise ValueError("no labelled row names a domain")
    share = min(1.0, training_rows / sum(counts.values()))
    index = StringIndexerModel.from_labels(list(counts), inputCol="domain", outputCol="label")
    features = [
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    taken = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share) + 1)
    examples = PipelineModel([index, *features]).transform(taken.withColumn("tokens", tokens(F.col("text"))))
    learner = LogisticRegression(maxIter=30, regParam=1e-3, probabilityCol="posterior")
    return DomainModel(PipelineModel([*features, learner.fit(examples.select("features", "label"))]), list(counts))


def domain_masses(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_tokens`` and ``posterior`` (array, by domain) of each row."""
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), tokens(F.col("text")).alias("tokens"))
    judged = model.stages.transform(counted.withColumn("n_tokens", F.size("tokens").cast("double")))
    return judged.select("doc_id", "text_hash", "n_tokens", vector_to_array("posterior").alias("posterior"))


def fit_rates(masses: DataFrame, targets: list[float], tolerance: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``masses`` with ``rate``: nonnegative rates with which the domain totals are the wanted ones.

    The wanted totals add up to the tokens at hand.  From one on, every rate follows the
    gradient of the squared misses of the domains and is then put back into its bounds.
    The misses are weighed by how the domains overlap, so a rare domain is as near as a
    common one and a step that meets no bound is the last.  Each round is one pass that
    sums a figure for each domain; a document's rate follows from its posterior and the steps.

    * No rate falls below half of what the most plentiful domain needs, so no document gets lost.
    * Documents most likely of a domain wanted at zero have rate zero; in all others such
      domains are left out of account.
    * Totals that no rates can bring within ``tolerance`` raise ``ValueError``.
    """
    wanted = [k for k, t in enumerate(targets) if t > 0]
    goal = np.array([targets[k] for k in wanted])
    present = sum((F.get("posterior", k) for k in wanted), F.lit(0.0))
    taken = F.array_max("posterior") == F.array_max(F.array(*(F.get("posterior", k) for k in wanted)))
    parts = masses.where(taken).select("n_tokens", *((F.get("posterior", k) / present).alias(f"part{i}") for i, k in enumerate(wanted)))
    total = masses.agg(F.sum("n_tokens")).first()[0]
    if total is None:
        return masses.withColumn("rate", F.lit(1.0))
    names = [f"part{i}" for i in range(len(wanted))]
    pairs = [(i, j) for i in range(len(wanted)) for j in range(i + 1)]
    overlap = np.zeros((len(wanted), len(wanted)))
    for (i, j), x in zip(pairs, parts.agg(*(F.sum(F.col("n_tokens") * F.col(names[i]) * F.col(names[j])) for i, j in pairs)).first()):
        overlap[i, j] = overlap[j, i] = (x or 0.0) / total
    held = overlap.sum(axis=1)  # the parts of a document add up to one
    if not all(held):
        raise ValueError("no document belongs to some of the wanted domains")
    weights = np.linalg.pinv(overlap, hermitian=True)
    least = float((goal / held).min() / 2)
    steps: list[list[float]] = []

    def rate(parts: list[Column]) -> Column:
        """Where the steps so far have brought a document with these parts."""
        if not steps:
            return F.lit(1.0)
        taken_steps = F.array(*(F.array(*map(F.lit, step)) for step in steps))
        down = lambda step: sum((part * F.get(step, i) for i, part in enumerate(parts)), F.lit(0.0))
        return F.aggregate(taken_steps, F.lit(1.0), lambda now, step: F.greatest(now - down(step), F.lit(least)))

    miss = held - goal
    while np.abs(miss).max() > tolerance:
        if len(steps) == max_rounds:
            raise ValueError(f"the documents can't be mixed to the wanted shares; the largest miss is {np.abs(miss).max():.4f}")
        steps.append([float(x) for x in weights @ miss])
        rated = parts.withColumn("mass", F.col("n_tokens") * rate([F.col(c) for c in names]))
        miss = np.array(rated.agg(*(F.sum(F.col("mass") * F.col(c)) for c in names)).first()) / total - goal
    own = [F.get("posterior", k) / present for k in wanted]
    return masses.withColumn("rate", F.when(taken, rate(own)).otherwise(0.0))


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """The rate of every document: ``doc_id``, ``text_hash``, ``n_tokens``, ``posterior`` (map), ``rate``.

    ``docs`` needs ``doc_id`` and ``text``, ``labelled`` needs ``text`` and ``domain``; other
    columns are ignored.  ``shares`` are the wanted shares of tokens by domain; they are
    scaled to add up to one, and domains that they leave out are wanted at zero.

    * Null and empty texts count one token and have the classifier's posterior for no words.
    * Equal texts have equal rates; repeated rows come back repeated.
    * A wanted domain that no labelled row names can't be filled and raises ``ValueError``,
      as do shares that the documents can't be mixed to.  Empty ``docs`` give an empty table.
    """
    if docs.isEmpty():
        return docs.select(F.col("doc_id"), F.lit(0).cast("long").alias("text_hash"), F.lit(0.0).alias("n_tokens"),
                           F.lit(None).cast("map<string,double>").alias("posterior"), F.lit(0.0).alias("rate"))
    model = fit_domains(labelled)
    if unknown := {d for d, s in shares.items() if s > 0} - set(model.domains):
        raise ValueError(f"no labelled documents for {sorted(unknown)}")
    targets = [shares.get(d, 0.0) / sum(shares.values()) for d in model.domains]
    rated = fit_rates(cut_lineage(domain_masses(docs, model)), targets)
    names = F.array(*map(F.lit, model.domains))
    return rated.withColumn("posterior", F.map_from_arrays(names, "posterior"))


def copies(rate: Column, *key: Column | str) -> Column:
    """How often a document enters the mix: its rate, rounded up or down by a hash of ``key`` so that the mean is right."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), *key), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``docs`` with each row as often as its rate says, in the same columns.

    The rates are scaled up until the lowest that is not zero is one, so the mix has the
    wanted shares without losing a document; only those most likely of a domain wanted at
    zero stay out.  Rows are told apart by ``doc_id`` and text.
    """
    rates = mixing_rates(docs, labelled, shares).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "rate")
    unit = rates.where("rate > 0").agg(F.min("rate")).first()[0]
    if unit is None:
        return docs.limit(0)
    often = copies(F.col("rate") / unit, "_id", "_hash").alias("_copies")
    # Most documents stay single: only the others take part in the join.
    other = rates.select("_id", "_hash", often).where("_copies != 1").distinct()
    same = docs["doc_id"].eqNullSafe(other["_id"]) & (F.xxhash64(docs["text"]) == other["_hash"])
    again = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))).alias("_copy")
    return docs.join(other, same, "left").select(*(docs[c] for c in docs.columns), again).drop("_copy")


def run_source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the documents below ``root`` to the wanted shares of languages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rates = mixing_rates(docs, docs.withColumn("domain", F.col("lang")), LANGUAGE_SHARES)
    return rates.select("doc_id", "n_tokens", "posterior", "rate", copies(F.col("rate"), "doc_id", "text_hash").alias("copies"))
