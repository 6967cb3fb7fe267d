"""Personal data in texts, and the words that give it away.

Email and IP addresses, card and phone numbers are found by their form.  Each one
found is a protected entity.  A word may reveal an entity without looking like
personal data, such as a name that always stands beside the same address.  How much it
reveals is estimated from the corpus: the pointwise mutual information of word and
entity, as a share of the information that naming the entity itself would give.  Words
above one threshold are generalised, those above a higher one removed.

Copies of one passage are no evidence that its words belong to the entity.  So a word
counts once for all copies of a passage, and its other texts tell whether it is common.
A signature is no such passage: it stands on one side of the entity, below varied texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.text import free_names
from dealerflow.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that may reveal it; shorter ones than ``LONG`` between them come on top.
NEAR_WORDS = 8
LONG = 3
#: Size of the bitmap that tells workers which words to look for.
SLOTS = 1 << 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile(r"[^0-9]+")
#: Two letters, or one outside Latin script.
_TERM = re.compile(r"[^\W\d_]{2,}|[^\W\d_A-Za-z\u00AA-\u024F\u1E00-\u1EFF]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from their @, because trying every letter of a long word as a start takes too long."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def find_private(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data by form, sorted; ``kind`` is a place in ``KINDS``."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = _NO_DIGITS.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode(), digest_size=8).digest(), "big", signed=True)


def _passage(before: list[str], after: list[str]) -> tuple[int, int]:
    """Two numbers for the text around an entity, given its long words from the entity outwards.

    Copies of a passage have one of them in common, even if a word was changed.  With
    hardly any text on one side, only equal text on the other makes a copy.
    """
    half = NEAR_WORDS // 2
    if min(len(before), len(after)) < half:
        whole = _hash(*before, "", *after)
        return whole, whole
    inner = _hash(*before[:half], "", *after[:half])
    if min(len(before), len(after)) < NEAR_WORDS:
        return inner, inner
    return inner, _hash(*before[half:NEAR_WORDS], "", *after[half:NEAR_WORDS])


def surroundings(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[str], list[str]]]:
    """For each span the entity, both numbers of its passage, and the different words near it.

    Words that the text had near that entity before come last, in a list of their own.
    Short words in lower case are left out where others have capitals, as names would.
    """
    found, met = [], defaultdict(set)
    reach = 72 * NEAR_WORDS
    for start, kind, end in spans:
        entity, near, passage = _hash(KINDS[kind], text[start:end].lower()), [], []
        for words in (_TERM.findall(text, max(0, start - reach), start)[::-1], _TERM.findall(text, end, end + reach)):
            long = [place for place, word in enumerate(words) if len(word) >= LONG]
            near += words[:long[NEAR_WORDS]] if len(long) > NEAR_WORDS else words
            passage.append([words[place].lower() for place in long])
        capitals = any(word[0].isupper() for word in near)
        terms = {word.lower() for word in near if len(word) >= LONG or not (capitals and word[0].islower())}
        found.append((entity, *_passage(*passage), sorted(terms - met[entity]), sorted(terms & met[entity])))
        met[entity] |= terms
    return found


def _scan(texts: pd.Series) -> pd.DataFrame:
    spans = [find_private(text or "") for text in texts]
    return pd.DataFrame({"spans": spans, "near": [surroundings(text or "", own) for text, own in zip(texts, spans)]})


def scan_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, spans and near (the surroundings of each span) of every row."""
    kind = ("spans array<struct<start:long,kind:int,end:long>>, "
            "near array<struct<entity:long,inner:long,outer:long,terms:array<string>,again:array<string>>>")
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.pandas_udf(_scan, kind)("text").alias("s")).select(
        "doc_id", "text_hash", "s.*")


def companions(scanned: DataFrame, support: int) -> DataFrame:
    """Words that stand near one entity in at least ``support`` different passages.

    Columns: entity, term, together (passages with both), near_texts (texts where the
    word is near the entity) and named (passages with the entity).
    """
    near = scanned.select(F.explode("near").alias("n")).select("n.*")
    # Passages are one if they have either number in common; the least number stands for all.
    places = near.select("entity", "inner", "outer").distinct()
    often = places.groupBy("entity").agg(F.count("*").alias("places")).where(F.col("places") >= support).select("entity")
    places = materialize(places.join(often, "entity"))
    least = places.groupBy("entity", "inner").agg(F.min("outer").alias("least"))
    passages = materialize(places.join(least, ["entity", "inner"]).groupBy("entity", "outer").agg(F.min("least").alias("passage")))
    named = passages.groupBy("entity", "passage").count().groupBy("entity").agg(F.count("*").alias("named")).where(F.col("named") >= support)
    # Most entities are rare, so their words are left out before they are counted.
    near = near.join(passages.join(named, "entity"), ["entity", "outer"])
    words = near.select("entity", "named", "passage", F.explode(F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("new"))),
        F.transform("again", lambda t: F.struct(t.alias("term"), F.lit(0).alias("new"))))).alias("t"))
    return words.groupBy("entity", "named", "t.term", "passage").agg(F.sum("t.new").alias("new")).groupBy("entity", "named", "term").agg(
        F.count("*").alias("together"), F.sum("new").alias("near_texts")).where(F.col("together") >= support)


def bitmap(terms: DataFrame) -> np.ndarray:
    """Which slots the words in column ``term`` fall into."""
    wanted = np.zeros(SLOTS, bool)
    wanted[[row[0] for row in terms.select((F.crc32(F.col("term").cast("binary")) % SLOTS).cast("int")).distinct().collect()]] = True
    return wanted


def term_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """In how many texts each word occurs whose slot is in the bitmap ``wanted``: term, texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = {word.lower() for word in set(_TERM.findall(text or ""))}
                often.update(word for word in words if wanted[crc32(word.encode()) % SLOTS])
        yield pd.DataFrame({"term": list(often), "n": list(often.values())})

    return docs.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("texts"))


def term_places(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Where each text has a word whose slot is in the bitmap ``wanted``: doc_id, text_hash, term, spans."""
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            places: dict[str, list] = {}
            for m in _TERM.finditer(text or ""):
                word = m[0].lower()
                if wanted[crc32(word.encode()) % SLOTS]:
                    places.setdefault(word, []).append((m.start(), KINDS.index("term"), m.end()))
            found.append(list(places.items()))
        return pd.Series(found)

    kind = "array<struct<term:string,spans:array<struct<start:long,kind:int,end:long>>>>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.pandas_udf(find, kind)("text")).alias("t")).select(
        "doc_id", "text_hash", "t.*")


def revealing_terms(docs: DataFrame, scanned: DataFrame, support: int, generalise: float, remove: float) -> DataFrame | None:
    """Spans of the words that reveal an entity, for each text that has any; None if no word does.

    Columns: of_id, of_text (hash) and terms: spans whose kind is ``term``, with
    ``gone`` for those to remove.  Only bitmaps of ``SLOTS`` bits reach the driver.
    """
    near = materialize(companions(scanned, support))
    wanted = bitmap(near)
    if not wanted.any():
        return None
    # Common words are told by their number of texts, before any place is kept.
    seen = term_texts(docs, wanted)
    texts = max(scanned.count(), 2)
    elsewhere = F.greatest(F.col("texts") - F.col("near_texts"), F.lit(0))
    reveals = F.log(F.lit(texts) * F.col("together") / ((F.col("together") + elsewhere) * F.col("named"))) / F.log(
        F.lit(texts + 1) / F.col("named"))
    strength = materialize(near.join(seen, "term").groupBy("term").agg(F.max(reveals).alias("reveals")).where(F.col("reveals") >= generalise))
    wanted = bitmap(strength)
    if not wanted.any():
        return None
    spans = F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"], (F.col("reveals") >= remove).alias("gone")))
    return term_places(docs, wanted).join(strength, "term").groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")).agg(
        F.flatten(F.collect_set(spans)).alias("terms"))


def private_data_report(docs: DataFrame, support: int = 3, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """Personal data found in every text.

    Needs ``doc_id`` and ``text``; other columns are not read.  Returns for each row:
    doc_id; n_email, n_ip, n_card, n_phone; base_sha256, the SHA-256 of these spans as
    comma-joined ``kind:start:end`` by start (code points, end exclusive); and spans,
    all spans written likewise, revealing words included.  Null and empty texts have
    none.  Repeated rows get equal results.
    """
    scanned = materialize(scan_texts(docs))
    terms = revealing_terms(docs, scanned, support, generalise, remove)
    both = F.col("spans")
    if terms is not None:
        scanned = scanned.join(terms, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text")), "left")
        plain = F.transform("terms", lambda s: F.struct(s["start"], s["kind"], s["end"]))
        both = F.when(F.col("terms").isNull(), both).otherwise(F.array_sort(F.concat(both, plain)))
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    return scanned.select("doc_id", *counts, F.sha2(written(F.col("spans")), 256).alias("base_sha256"), written(both).alias("spans"))


def mask_text(text: str | None, terms: list | None) -> str | None:
    """``text`` with personal data replaced by its kind, and revealing words by [TERM] or nothing."""
    if not text:
        return text
    spans = [(start, end, f"[{KINDS[kind].upper()}]") for start, kind, end in find_private(text)]
    spans += [(t["start"], t["end"], "" if t["gone"] else "[TERM]") for t in (terms if terms is not None else ())]
    parts, done = [], 0
    for start, end, mark in sorted(spans, key=lambda span: (span[0], -span[1])):  # an address before a name in it
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_private_data(docs: DataFrame, support: int = 3, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``docs`` with personal data and revealing words masked in ``text``.

    Rows and all other columns stay, except that a column ``n_chars`` gets the new
    length.  Null texts stay null.
    """
    terms = revealing_terms(docs, materialize(scan_texts(docs)), support, generalise, remove)
    if terms is None:
        masked = docs.withColumn("text", F.pandas_udf(_mask_plain, "string")("text"))
    else:
        text_hash, of_id, of_text, spans = free_names(docs, "text_hash", "of_id", "of_text", "terms")
        masked = docs.withColumn(text_hash, F.xxhash64("text")).join(
            terms.toDF(of_id, of_text, spans), F.col("doc_id").eqNullSafe(F.col(of_id)) & (F.col(text_hash) == F.col(of_text)), "left")
        masked = masked.withColumn("text", F.pandas_udf(_mask_terms, "string")("text", spans)).drop(text_hash, of_id, of_text, spans)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def _mask_plain(texts: pd.Series) -> pd.Series:
    return pd.Series([mask_text(text, None) for text in texts], dtype=object)


def _mask_terms(texts: pd.Series, terms: pd.Series) -> pd.Series:
    return pd.Series([mask_text(text, own) for text, own in zip(texts, terms)], dtype=object)
