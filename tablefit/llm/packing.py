"""Tokenize documents and pack them into sequences of a fixed length.

Only a document longer than a sequence is cut.  How pieces combine depends on
their lengths alone, so the packing is planned over the count of each length and
the pieces then take their places in parallel.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.bin_slack import pack_counts
from tablefit.llm.text import read_table
from tablefit.operators.ranking import join_on_keys

#: How the tokenizer splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without two white-space characters in a row, and twice as fast.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"\s+(?!\S)|", "")
TWO_SPACES = re.compile(r"\s\s")
END_OF_DOCUMENT = 2


@lru_cache(maxsize=2)
def _encoders(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(ranks_file.removesuffix("tiktoken") + "json", encoding="utf-8") as vocabulary:
        marks = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return [tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=marks)
            for name, pattern in (("spaced", SPLIT), ("single", SPLIT_SINGLE_SPACED))]


def token_ids(text: str | None, ranks_file: str) -> np.ndarray:
    """Ids of ``text`` and the id that ends a document; marks like ``<|endoftext|>`` have their own ids."""
    spaced, single = _encoders(ranks_file)
    encoder, text = (spaced if TWO_SPACES.search(text or "") else single), text or ""
    marked = any(mark in text for mark in encoder.special_tokens_set)
    ids = encoder.encode(text, allowed_special="all") if marked else encoder.encode_ordinary(text)
    return np.array([*ids, END_OF_DOCUMENT], dtype="<u4")


def tokenize_pieces(docs: DataFrame, ranks_file: str, size: int, keep_ids: bool) -> DataFrame:
    """Cut every document into pieces of at most ``size`` tokens; the first may be shorter.

    ``_task`` and ``_nth`` number the pieces of one length within one task.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType().add("doc_id", id_type).add("piece", "integer").add("start", "long") \
        .add("length", "long").add("ids_crc32", "long").add("_task", "integer").add("_nth", "long")
    if keep_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            # few documents at a time, so that their ids don't pile up as Python objects
            for at in range(0, len(batch), 250):
                some, rows = batch.iloc[at:at + 250], []
                for doc_id, text in zip(some["doc_id"], some["text"], strict=True):
                    ids = token_ids(text, ranks_file)
                    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                    for piece, end in enumerate(ends):
                        part = ids[max(0, end - size if piece else 0):end]
                        rows.append((doc_id, piece, end - len(part), len(part),
                                     zlib.crc32(part.tobytes()), task, seen[len(part)],
                                     *([part.astype(np.int32)] if keep_ids else [])))
                        seen[len(part)] += 1
                yield pd.DataFrame(rows, columns=schema.names)

    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def places(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ranks that fill like places of like bins.

    One row per length and kind of bin: pieces ``first`` up to the next row's first
    go to bin ``bin`` and the following ones, ``used`` in each, from ``offset`` on.
    """
    rows, taken, bins = [], dict.fromkeys(counts, 0), 0
    for times, filling in pack_counts(counts, size):
        offset = 0
        for length, used in sorted(filling.items(), reverse=True):
            rows.append((length, taken[length], bins, used, offset))
            taken[length] += times * used
            offset += length * used
        bins += times
    return pd.DataFrame(rows, columns=["length", "first", "bin", "used", "offset"]) \
        .sort_values(["length", "first"], ignore_index=True)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 1024,
         keep_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` of its little-endian ids,
    ``sequence_id`` and ``offset`` in that sequence, and with ``keep_ids`` the ``ids``.
    A null text is one end token.  Repeated rows are packed each on its own.

    ``tokenizer_dir`` holds the vocabulary and defaults to ``TOKENIZER_DIR``; every
    executor needs the same folder.  What goes to the driver is one count per length,
    and what comes back is bounded by the number of lengths, at most ``size``.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # kept once: a lost task that ran again could number its pieces otherwise
    pieces = tokenize_pieces(docs, ranks_file, size, keep_ids).checkpoint(eager=True)
    by_task = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_pieces")) \
        .checkpoint(eager=True)
    counts = {r["length"]: r["n"] for r in
              by_task.groupBy("length").agg(F.sum("_pieces").alias("n")).collect()}
    plan = places(counts, size)
    # ranks of all lengths on one line, so that one search finds a piece's run
    spread = max(counts.values(), default=0) + 1
    keys = (plan["length"] * spread + plan["first"]).to_numpy(np.int64)
    first, bins, used, offsets = (plan[c].to_numpy(np.int64)
                                  for c in ("first", "bin", "used", "offset"))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() * spread + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - first[run]
        return pd.DataFrame({"sequence_id": bins[run] + nth // used[run],
                             "offset": offsets[run] + nth % used[run] * length.to_numpy()})

    placed = F.pandas_udf(place, T.StructType().add("sequence_id", "long").add("offset", "long"))
    earlier = Window.partitionBy("length").orderBy("_task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length",
                            F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)).alias("_before"))
    ranked = join_on_keys(pieces, before, ["_task", "length"])
    columns = [c for c in pieces.columns if not c.startswith("_")]
    return ranked.select(*columns, placed("length", F.col("_before") + F.col("_nth")).alias("_at")) \
        .select(*columns, "_at.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place in a training sequence of every piece of every document."""
    return pack(read_table(spark, data_dir, "documents"))
