"""Packing of tokenized documents into training sequences of one fixed capacity.

Best-two-fit: a sequence is filled greedily with the largest pieces that fit; then
its smallest piece gives way to two unpacked pieces if they fill the gap better.

Only lengths matter to the packing, and there are at most ``capacity`` of them.
So the plan is made over the number of pieces of each length, for all documents at
once: a filled sequence is repeated as often as the counts allow.  Pieces then find
their place from their length and their number among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerflow.llm.ranks import running_total
from dealerflow.llm.tokens import WordEncoder, encoder
from dealerflow.session import materialize

#: More than the pieces of one length.
MOST = 1 << 44


def _best_pair(lengths: np.ndarray, free: np.ndarray, room: int) -> tuple[int, int]:
    """The two available lengths whose sum is largest without exceeding ``room``; (0, 0) if none."""
    lengths = lengths[free[lengths] > 0]
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    other = lengths[at]
    fits = (at >= 0) & ((other != lengths) | (free[lengths] > 1))
    if not fits.any():
        return 0, 0
    best = np.argmax(np.where(fits, lengths + other, 0))
    return int(lengths[best]), int(other[best])


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Plan the packing of ``counts[length]`` pieces of each length.

    Each row places a run of pieces of one ``length``: those numbered from ``first``
    on go into the sequences from ``sequence`` on, ``each`` to a sequence, the first
    at ``offset``.  Every repeated sequence uses up at least one length, so the plan
    has at most a few rows for each length, however many pieces there are.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    placed = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    lengths = np.flatnonzero(left)
    while len(lengths):
        free, chosen, gap = left.copy(), {}, capacity
        while True:
            fitting = lengths[:np.searchsorted(lengths, gap, side="right")]
            fitting = fitting[free[fitting] > 0]
            if not len(fitting):
                break
            size = int(fitting[-1])
            number = min(gap // size, int(free[size]))
            chosen[size] = chosen.get(size, 0) + number
            free[size] -= number
            gap -= number * size
        if gap:
            smallest = min(chosen)
            pair = _best_pair(lengths, free, gap + smallest)
            if sum(pair) > smallest:
                chosen[smallest] -= 1
                for size in pair:
                    chosen[size] = chosen.get(size, 0) + 1
        chosen = {size: number for size, number in chosen.items() if number}
        times = min(int(left[size]) // number for size, number in chosen.items())
        offset = 0
        for size, number in sorted(chosen.items(), reverse=True):
            rows.append((size, int(placed[size]), sequence, number, offset))
            placed[size] += number * times
            left[size] -= number * times
            offset += number * size
        sequence += times
        lengths = lengths[left[lengths] > 0]
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "each", "offset"]).astype("int64")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_tokens: bool) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: WordEncoder = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], words.encode(batch["text"])):
                ids = np.append(ids, np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), words.crc32(part), *([words.packed(part)] * with_tokens)))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["tokens"] * with_tokens]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = [id_type, "int", "long", "long", "long", *["binary"] * with_tokens]
    return docs.select("doc_id", "text").mapInPandas(cut, ", ".join(map(" ".join, zip(names, kinds))))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   with_tokens: bool = False) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` tokens as the method can.

    ``tokenizer`` is the path of a tokenizer file that every worker can read and whose
    tokens never span white space.  Needs ``doc_id`` and ``text``; other columns are not
    read.  Returns a row for each piece of a document: doc_id, piece (from 0), start (its
    document's tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit numbers), sequence_id and offset (its place).  With ``with_tokens`` also
    ``tokens``: the ids in two little-endian bytes each, or four if the vocabulary has
    over 65,536.

    A null or empty text is one piece holding the end token.  Only documents longer than
    a sequence are cut.  Repeated rows are packed once for each row.  An empty table
    gives an empty table.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, capacity, end_id, with_tokens))
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("one", F.lit(1))
    counts = {row["length"]: row["pieces"] for row in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    plan = plan_sequences(counts, capacity)
    plan["key"] = plan["length"] * MOST + plan["first"]
    plan = plan.sort_values("key", ignore_index=True)

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = plan.iloc[np.searchsorted(plan["key"], length * MOST + rank, side="right") - 1].reset_index(drop=True)
        nth = rank - run["first"]
        return pd.DataFrame({"sequence_id": run["sequence"] + nth // run["each"],
                             "offset": run["offset"] + nth % run["each"] * length})

    columns = [name for name in pieces.columns if name not in ("tokens", "row", "one")]
    ranked = running_total(pieces.drop("tokens"), ["length"], "one", "row", "rank")
    placed = ranked.withColumn("at", F.pandas_udf(place, "sequence_id long, offset long")("length", "rank"))
    if with_tokens:
        placed = placed.select("row", "at").join(pieces, "row")
        columns.append("tokens")
    return placed.select(*columns, "at.sequence_id", "at.offset")
