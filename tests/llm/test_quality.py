"""Quality of texts in many scripts and of any length, and sums over all documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dealerflow.llm import quality_classifier, quality_rules
from tests.llm.rows import documents, prose

#: Made-up words of syllables: Hindi, Bengali, Tamil and Thai signs, and Han letters without spaces.
SCRIPTS = {"hindi": ["कि", "ता", "ब", "में", "हि", "न्दी", "भा", "षा", "रू", "प"], "bengali": ["বা", "ং", "লা", "ভা", "ষা", "কে", "ন", "মি"],
           "tamil": ["த", "மி", "ழ்", "மொ", "ழி", "க", "டு"], "thai": ["ภา", "ษา", "ไท", "ย", "ที่", "นี้", "มี", "คำ"],
           "han": list("的一是在不了有和人这中大为上个国我以要他时来用们生到作地于出就分对成会可主发年动同工也能下过子说产种面而方后多定行学法所民得经")}


def text(script: str, seed: int) -> str:
    rng = random.Random(f"{script} {seed}")
    if script == "han":
        return "".join("".join(rng.choices(SCRIPTS[script], k=rng.randint(4, 12))) + rng.choice("，。") for _ in range(20))
    return " ".join("".join(rng.choices(SCRIPTS[script], k=rng.randint(2, 5))) for _ in range(60)) + "।"


def test_good_texts_of_all_scripts_stay(spark):
    rows = [(i, prose(80, i)) for i in range(200)] + [(1000 + i, "$$ ## | " * 30) for i in range(40)]
    first = {script: 2000 + 100 * n for n, script in enumerate(SCRIPTS)}
    rows += [(first[script] + i, text(script, i)) for script in SCRIPTS for i in range(30)]
    docs = documents(spark, rows)
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    assert {script: len(kept & set(range(start, start + 100))) for script, start in first.items()} == dict.fromkeys(SCRIPTS, 30)
    assert not kept & set(range(1000, 1100))
    # Known good texts in proportion: half of every script's.
    labels = spark.createDataFrame([(i, 1) for i, _ in rows if i % 2 and not 1000 <= i < 2000], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_documents(docs, labels).collect()}
    means = {script: np.mean([scores[start + i] for i in range(0, 30, 2)]) for script, start in first.items()}
    assert min(means.values()) > 0.5, means
    assert max(scores[1000 + i] for i in range(40)) < 0.2


def test_a_poor_vocabulary_counts_alike_at_every_length():
    import pandas as pd
    rng = random.Random(2)
    words = prose(10, 3).split()
    said = rng.choices(words, k=20_000)
    rows = [quality_rules.measure(" ".join(said[:n])) for n in (200, 999, 1001, 20_000)]
    x = quality_classifier.features(pd.DataFrame(rows, columns=quality_rules.NAMES))
    assert x[1] == pytest.approx(x[2], abs=0.005)
    assert (np.diff(x[:, 9]) > 0).all() and x[0, 9] > 0.2


def test_sums_cover_all_rows(spark):
    import pandas as pd
    rows = [quality_rules.measure(prose(n % 60, n)) for n in range(500)]
    measured = spark.createDataFrame([(row,) for row in rows], f"m struct<{quality_rules.MEASURES.replace(' long', ':bigint')}>").repartition(7)
    x = quality_classifier.with_constant(pd.DataFrame(rows, columns=quality_rules.NAMES))
    weights = np.linspace(-1, 1, x.shape[1])
    got = quality_classifier.summed(measured, lambda part: quality_classifier.loss_of_bad(part, weights))
    assert got == pytest.approx(quality_classifier.loss_of_bad(x, weights))
