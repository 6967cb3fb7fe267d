"""Quality rules, near-duplicates, mixing, packing and personal data on small documents."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dealerflow.llm import mixing, near_duplicates, packing, private_data, quality_rules
from dealerflow.llm.darts import dart_signatures, mixed
from dealerflow.llm.text import repeated_window_words
from dealerflow.llm.tokens import tokenizer_file
from tests.llm.rows import ODD, documents, prose

WORD_BPE = "word_bpe_49k.json"


def test_words_in_repeated_windows_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert repeated_window_words(words) == len(inside)


def test_quality_measures_and_verdicts(spark):
    junk = " ".join(f"{w}###" for w in prose(100, 1).split())
    texts = {i: prose(100, i) for i in range(10, 60)} | {1: junk, 2: "too short", 3: "same five words again here " * 20, 4: "A b\nA b\n\nc d"}
    got = {r["doc_id"]: r for r in quality_rules.quality_report(documents(spark, texts)).collect()}
    assert all(got[i]["kept"] for i in range(10, 60))
    assert not got[1]["kept"] and not got[1]["base_failed"]
    assert got[2]["base_failed"] and got[3]["base_failed"] and not got[3]["kept"]
    assert (got[4]["n_words"], got[4]["word_chars"], got[4]["n_dup_lines"], got[1]["n_symbols"]) == (5, 7, 1, 300)


def test_quality_filter_keeps_columns_and_survives_odd_rows(spark):
    docs = documents(spark, ODD)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 4, 6, 7}
    assert quality_rules.quality_report(docs).count() == len(ODD)
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements, first = mixed(np.arange(1, 301, dtype=np.uint64)), rng.uniform(0.1, 5, 300)
    second = first * rng.choice([1, 1, 1, 0.3, 2], 300)
    true = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    a, b = dart_signatures(np.tile(elements, 2), np.concatenate((first, second)), np.repeat([0, 1], 300), 2, 4000)
    assert abs((a == b).mean() - true) < 0.03


def _changed(text: str, times: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_text_classes_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 2_000)  # several blocks for one family
    texts = {i: prose(150, i) for i in range(20)}
    texts |= {100 + i: _changed(texts[0], 1 + i % 6, i) for i in range(40)} | {200: texts[3], 201: texts[3] + "\n"}
    sets = {i: Counter(tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)) for i, t in texts.items()}
    top = {i: i for i in texts}

    def find(i):
        return i if top[i] == i else find(top[i])

    for i in texts:
        for j in texts:
            if i < j and (sets[i] & sets[j]).total() >= 0.8 * (sets[i] | sets[j]).total():
                a, b = sorted((find(i), find(j)))
                top[b] = a
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.text_classes(documents(spark, texts)).collect()}
    assert got == {i: find(i) for i in texts}


def test_one_of_each_stays(spark):
    docs = documents(spark, [*ODD, (8, prose(80, 4)), (9, _changed(prose(80, 4), 1, 1))])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 37, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))) == list(range(size))


def test_targets_follow_weights_up_to_the_limit():
    got = mixing.source_targets([100, 1000, 1000], [3, 1, 2], 1.5, 2)
    assert got == pytest.approx([200, (3150 - 200) / 3, 2 * (3150 - 200) / 3])
    assert mixing.source_targets([0, 10], [3, 1], 1.5, 2) == pytest.approx([0, 15])


def test_mix_meets_targets_and_its_texts_agree_with_the_report(spark):
    parts = [documents(spark, [(1000 * k + i, prose(30 + 7 * i + k, i)) for i in range(40)], s) for k, s in enumerate(["a", "b", None])]
    docs = parts[0].union(parts[1]).union(parts[2]).union(documents(spark, ODD, "b"))
    report = mixing.mix_report(docs, block_words=32).collect()
    assert len(report) == docs.count()
    taken = defaultdict(int)
    for r in report:
        taken[r["source_size"], r["target"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(abs(words - target) <= 64 for (_, target), words in taken.items())
    mix = mixing.mix_documents(docs, block_words=32)
    assert mix.columns == docs.columns
    words = Counter()
    for r in mix.collect():
        words[r["doc_id"]] += len(r["text"].encode().split())
        assert r["n_chars"] == len(r["text"])
    expected = Counter()
    for r in report:
        expected[r["doc_id"]] += r["taken"]
    assert +words == +expected
    assert mixing.mix_report(docs.limit(0)).count() == mixing.mix_documents(docs.limit(0)).count() == 0


def test_two_pieces_replace_a_smaller_one():
    plan = packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert plan["sequence"].nunique() == 2
    first = plan[plan["sequence"] == 0]
    assert dict(zip(first["length"], first["each"])) == {6: 1, 2: 2}


def test_packing_is_gapless_and_keeps_every_token(spark):
    from tokenizers import Tokenizer

    texts = {i: prose(5 + 13 * i, i) for i in range(60)} | {100: "Don't STOP, it's 12 3a ÉCOLE ß naïve 日本語 a\u0001b ''s 😀"}
    docs = documents(spark, [*texts.items(), (200, None), (201, ""), (3, texts[3])])
    path = tokenizer_file(WORD_BPE)
    got = packing.pack_documents(docs, path, capacity=256, with_tokens=True).toPandas()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 256
    assert got["sequence_id"].nunique() <= got["length"].sum() / 256 * 1.05 + 1
    tokenizer = Tokenizer.from_file(path)
    for i, text in [*texts.items(), (200, ""), (201, "")]:
        own = got[got["doc_id"] == i].drop_duplicates("piece").sort_values("piece")
        ids = np.concatenate([np.frombuffer(t, "<u2") for t in own["tokens"]])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert own["ids_crc32"].iat[0] == zlib.crc32(ids[:256].astype("<u4"))
    assert (got["doc_id"] == 3).sum() == 2
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def _by_pattern(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([ -]?[0-9])+", 14, 19), (3, r"\+[0-9][ ().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            check = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
            if least <= len(digits) <= most and (kind == 3 or check % 10 == 0):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_personal_data_matches_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1203.-@+ ()%_é") for _ in range(rng.randint(0, 40)))
        assert private_data.find_private(text) == _by_pattern(text)
    assert private_data.find_private("a" * 200_000 + "@" + "1" * 200_000) == []


def test_revealing_words_are_masked_but_copies_prove_nothing(spark):
    # Made-up addresses: one always beside the same name, one in copies of a passage.
    texts = {i: f"{prose(9, i)} Quillon at quill.on@mail.example {prose(9, 50 + i)}" for i in range(8)}
    texts |= {20 + i: f"{prose(9, 1)} Vernier at ver.nier@mail.example {prose(9, 2)} {prose(9, i)}" for i in range(8)}
    texts |= {100 + i: prose(20, 200 + i) for i in range(400)} | {90: "only quillon here"}
    docs = documents(spark, [*texts.items(), (900, None), (901, ""), (None, prose(9, 1))])
    got = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(docs).collect()}
    assert "quillon" not in got[90] and "Quillon" not in got[5] and "[EMAIL]" in got[5]
    assert "Vernier at [EMAIL]" in got[22]
    report = {r["doc_id"]: r for r in private_data.private_data_report(docs).collect()}
    assert report[90]["spans"] == "term:5:12" and report[90]["n_email"] == 0
    assert report[22]["n_email"] == 1 and "term" not in report[22]["spans"]
    assert private_data.mask_private_data(docs).count() == docs.count()


def test_names_in_signatures_are_masked(spark):
    # Made-up mails that end with one signature; its common words also end other mails.
    texts = {i: f"{prose(40, i)} Best regards Jane Doe Sales Manager Acme jane.doe@mail.example" for i in range(12)}
    texts |= {100 + i: f"{prose(40, 100 + i)} Best regards Sales Manager Acme" for i in range(300)} | {90: "ask Jane or Doe"}
    # Copies of one whole mail, some with a changed word.
    copied = f"{prose(20, 7)} Vernier at ver.nier@mail.example {prose(20, 8)}".split()
    texts |= {500 + i: " ".join([*copied[:12 + i], f"new{i}", *copied[13 + i:]]) for i in range(6)}
    got = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(documents(spark, texts)).collect()}
    assert "Jane" not in got[90] and "Doe" not in got[90]
    assert got[3].endswith("Sales Manager Acme [EMAIL]") and "Best regards" in got[3]
    assert "Vernier at [EMAIL]" in got[500]


def test_short_names_are_masked(spark):
    # Made-up names of two letters, in Latin and in Chinese script, each beside one address.
    texts = {i: f"{prose(12, i)} Ng at n.g@mail.example {prose(12, 50 + i)}" for i in range(8)}
    texts |= {20 + i: f"{prose(12, 20 + i)} 李伟 w.l@mail.example {prose(12, 80 + i)}" for i in range(8)}
    texts |= {100 + i: prose(20, 200 + i) for i in range(400)} | {90: "only ng here", 91: "ask 李伟 today"}
    got = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(documents(spark, texts)).collect()}
    assert "ng" not in got[90] and "李伟" not in got[91]
    assert "at [EMAIL]" in got[3] and "Ng" not in got[3]
