"""The label model on votes with known accuracies, and the scorer on texts that nobody showed it."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomcast.llm.quality_classifier import KEEP_FROM, LABELLERS, features, fit_label_model, fit_quality_scorer, votes, with_quality


def test_label_model_finds_accuracies():
    rng = np.random.default_rng(0)
    right = np.linspace(0.65, 0.95, len(LABELLERS))
    good = rng.random(30_000) < 0.7
    casts = rng.random((30_000, len(LABELLERS))) < 0.8
    correct = rng.random((30_000, len(LABELLERS))) < right
    says_good = np.where(correct, good[:, None], ~good[:, None])
    patterns = Counter("".join("." if not c else "-+"[int(g)] for c, g in zip(cs, gs)) for cs, gs in zip(casts, says_good))
    model = fit_label_model(patterns)
    assert model.good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy() == pytest.approx(right, abs=0.03)


def test_votes_and_features_of_odd_texts():
    assert len(votes(None)) == len(LABELLERS) and votes(None) == votes(" \n") == votes("")
    for text in (None, "", "a", "퟿\x00 \U0001f600", "word " * 100_000):
        assert np.linalg.norm(features(text)) == pytest.approx(1)


def test_long_words_count_whole():
    # Made-up text without spaces: alike at first, then with signs that prose lacks.
    start = "river,mill." * 10
    assert votes(start) != votes(start + "{}<>" * 10)
    assert not np.array_equal(features(start), features(start + "wheel,"))


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    held_out = F.pmod("doc_id", F.lit(2)) == 0
    scorer = fit_quality_scorer(docs.where(~held_out))
    judged = with_quality(docs.where(held_out), scorer).join(labels.select("doc_id", F.col("quality").alias("truth")), "doc_id")
    right = Counter((r["truth"], r["quality"] >= KEEP_FROM) for r in judged.select("truth", "quality").collect())
    assert right[1, False] <= 0.01 * (right[1, False] + right[1, True])
    assert right[0, True] <= 0.15 * (right[0, False] + right[0, True])


#: Common words; texts put together from them are made up.  Scripts without spaces have none between words.
COMMON_WORDS = {
    "Hindi": ("।", " ", "नदी पुराने घर के पास बहती है और लोग हर सुबह बाज़ार में मिलते हैं जहाँ बच्चे खेलते किताब पढ़ते दोस्त पानी रास्ता शाम को"),
    "Bengali": ("।", " ", "নদী পুরানো বাড়ির পাশে বয়ে যায় এবং মানুষ প্রতিদিন সকালে বাজারে দেখা করে যেখানে শিশুরা খেলে বই পড়ে বন্ধু জল পথ সন্ধ্যায়"),
    "Chinese": ("。", "", "河流 经过 老 房子 人们 每天 早上 在 市场 见面 孩子 喜欢 读书 朋友 一起 走路 晚上 回家 天气 很 好 我们 知道 这里 安静"),
    "Japanese": ("。", "", "川は 古い 家の そばを 流れて 人々は 毎朝 市場で 会います 子供たちは 本を 読み 友達と 歩いて 夕方に 帰る 天気が よく 静かな 町です"),
    "Thai": (" ", "", "แม่น้ำ ไหล ผ่าน บ้าน เก่า ผู้คน พบกัน ที่ ตลาด ทุกเช้า เด็ก อ่าน หนังสือ เพื่อน เดิน กลับ ตอนเย็น อากาศ ดี เงียบ มาก วันนี้"),
    "Russian": (".", " ", "река течёт мимо старого дома и люди каждое утро встречаются на рынке где дети читают книги друзья идут домой вечером погода хорошая"),
    "Arabic": (".", " ", "النهر يمر قرب البيت القديم والناس يلتقون كل صباح في السوق حيث الأطفال يقرأون الكتب والأصدقاء يمشون إلى المنزل مساء الجو جميل"),
    "Korean": (".", " ", "강은 오래된 집 옆을 흐르고 사람들은 매일 아침 시장에서 만난다 아이들은 책을 읽고 친구와 걸어서 저녁에 돌아온다 날씨가 좋다"),
    "Greek": (".", " ", "το ποτάμι περνά δίπλα από παλιό σπίτι και οι άνθρωποι κάθε πρωί συναντιούνται στην αγορά όπου παιδιά διαβάζουν βιβλία φίλοι"),
    "Hebrew": (".", " ", "הנהר עובר ליד הבית הישן ואנשים נפגשים כל בוקר בשוק שם ילדים קוראים ספרים וחברים הולכים הביתה בערב מזג האוויר טוב מאוד"),
    "English dialogue": (".", " ", "the river runs past an old house and people meet every morning at market where children read books with friends who walk home"),
}


def test_keeps_prose_in_all_scripts(spark, sf001):
    rng = np.random.default_rng(6)
    rows = []
    for name, (end, gap, words) in COMMON_WORDS.items():
        for _ in range(60):
            sentences = [gap.join(rng.choice(words.split(), rng.integers(5, 14))) + end for _ in range(rng.integers(3, 12))]
            if "dialogue" in name:
                sentences = [f'"{s.capitalize()[:-1]}," said {who}.' for s, who in zip(sentences, rng.choice(["Ann", "the miller", "Tom"], 12))]
            rows.append((name, (gap or "").join(sentences) if "dialogue" not in name else "\n".join(sentences)))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select(F.lit(None).cast("string").alias("name"), "text")
    judged = with_quality(docs.unionByName(spark.createDataFrame(rows, "name string, text string"))).where("name is not null")
    kept = {r.name: r.kept for r in judged.groupBy("name").agg(F.count_if(F.col("quality") >= KEEP_FROM).alias("kept")).collect()}
    assert min(kept.values()) >= 57, kept


def test_odd_rows_and_columns(spark):
    prose = "The river runs past the old mill. Nobody has worked there for many years, but the wheel still turns."
    rows = [(i, f"{prose} Day {i} was quiet.") for i in range(40)] + [(i, "BUY!! NOW!! " * 20) for i in range(40, 60)]
    rows += [(None, None), (61, ""), (61, ""), (62, prose * 3000)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, quality string")
    got = with_quality(df)
    assert got.columns == df.columns and got.count() == len(rows)
    kept = {r["doc_id"] for r in got.where(f"quality >= {KEEP_FROM}").collect()}
    assert kept >= {*range(40), 62} and not kept & set(range(40, 60))
    assert with_quality(df.limit(0)).count() == 0
