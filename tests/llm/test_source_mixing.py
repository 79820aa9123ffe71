"""Domain posteriors on held-out texts and rates that meet the wanted totals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.llm.source_mixing import copies, domain_masses, fit_domains, fit_rates, mix, mixing_rates

# Made-up words that stand for two languages.
WORDS = {"north": "fell beck tarn crag mere thwaite".split(), "south": "combe down weald hurst lea vale".split()}


def sentence(rng, domain, n):
    return " ".join(rng.choice(WORDS[domain], n))


def test_rates_match_the_plain_solution(spark):
    rng = np.random.default_rng(1)
    posterior = rng.dirichlet([0.4, 0.3, 0.2], 400)
    tokens = rng.integers(1, 400, 400).astype(float)
    masses = spark.createDataFrame([(i, float(t), list(map(float, p))) for i, (t, p) in enumerate(zip(tokens, posterior))],
                                   "doc_id long, n_tokens double, posterior array<double>")
    targets = [0.2, 0.3, 0.5]
    rate = np.array([r["rate"] for r in fit_rates(masses, targets).orderBy("doc_id").collect()])
    assert rate.min() >= 0
    assert (tokens * rate) @ posterior / tokens.sum() == pytest.approx(targets, abs=1e-3)


def test_rates_reach_rare_domains(spark):
    shares, targets = [0.9, 0.08, 0.0199, 0.0001], [0.4, 0.2, 0.2, 0.2]
    for sure in (1.0, 0.9):
        rows = [(i, 1e6 * s, [sure if j == i else (1 - sure) / 3 for j in range(4)]) for i, s in enumerate(shares)]
        masses = spark.createDataFrame(rows, "doc_id long, n_tokens double, posterior array<double>")
        got = fit_rates(masses, targets).collect()
        held = sum(r["n_tokens"] * r["rate"] * np.array(r["posterior"]) for r in got) / 1e6
        assert held == pytest.approx(targets, abs=1e-3)
    with pytest.raises(ValueError, match="can't be mixed"):
        fit_rates(masses, [0.97, 0.01, 0.01, 0.01])
    without_last = [r["rate"] for r in fit_rates(masses, [0.4, 0.3, 0.3, 0.0]).orderBy("doc_id").collect()]
    assert without_last[3] == 0 and min(without_last[:3]) > 0


def test_classifier_on_texts_it_has_not_seen(spark):
    rng = np.random.default_rng(2)
    rows = [(i, sentence(rng, d, 12), d) for i in range(60) for d in WORDS]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = fit_domains(df.where("doc_id < 30"))
    judged = domain_masses(df.where("doc_id >= 30"), model).join(df.select("doc_id", "domain", F.xxhash64("text").alias("text_hash")), ["doc_id", "text_hash"])
    assert all(max(zip(r["posterior"], model.domains))[1] == r["domain"] for r in judged.collect())


def test_mix_meets_targets_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, sentence(rng, "north" if i % 4 else "south", int(rng.integers(5, 60))), "north" if i % 4 else "south") for i in range(400)]
    rows += [(400, None, None), (401, "", "north"), (7, rows[7][1], "north"), (None, rows[0][1], None), (402, sentence(rng, "north", 30_000 // 20), None)]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, domain string, rate double")
    got = mixing_rates(df, df, {"north": 1.0, "south": 1.0}).withColumn("copies", copies(F.col("rate"), "doc_id")).collect()
    assert len(got) == len(rows) and min(r["rate"] for r in got) >= 0
    total = sum(r["n_tokens"] for r in got)
    for domain in WORDS:
        assert sum(r["n_tokens"] * r["rate"] * r["posterior"][domain] for r in got) / total == pytest.approx(0.5, abs=2e-3)
    assert all(abs(r["copies"] - r["rate"]) < 1 for r in got)
    with pytest.raises(ValueError, match="east"):
        mixing_rates(df, df, {"east": 1.0})
    assert mixing_rates(df.limit(0), df.limit(0), {"north": 1.0}).count() == 0


def test_mix_repeats_rare_domains_and_loses_nothing(spark):
    rng = np.random.default_rng(4)
    rows = [(i, sentence(rng, "north" if i % 3 else "south", 20), "north" if i % 3 else "south", "x") for i in range(900)]
    df = spark.createDataFrame([*rows, (None, None, None, "x")], "doc_id long, text string, domain string, rate string")
    mixed = mix(df, df, {"north": 1, "south": 1})
    assert mixed.columns == df.columns
    got = {r["domain"]: (r["n"], r["d"]) for r in mixed.groupBy("domain").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert got["north"][1] == 600 and got["south"][1] == 300 and got[None][0] >= 1
    assert got["south"][0] / got["north"][0] == pytest.approx(1, abs=0.06)
    assert mix(df.limit(0), df.limit(0), {"north": 1}).count() == 0


def test_mix_meets_targets_for_a_rare_domain(spark):
    rng = np.random.default_rng(5)
    rows = [(i, sentence(rng, d, 20), d) for i in range(1500) for d in ["south" if i % 25 == 0 else "north"]]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = {r["domain"]: (r["n"], r["d"]) for r in mix(df, df, {"north": 1, "south": 1}).groupBy("domain").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert got["north"][1] == 1440 and got["south"][1] == 60
    assert got["south"][0] / (got["south"][0] + got["north"][0]) == pytest.approx(0.5, abs=0.03)
    assert {r["domain"] for r in mix(df, df, {"south": 1}).select("domain").distinct().collect()} == {"south"}
