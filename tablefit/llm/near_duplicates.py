"""Join texts whose sets of word shingles are alike, found by prefixes of MinHash signatures.

Each text has a MinHash signature, cut into the paths of several prefix tries.
Equal texts are joined first and take part once.  Texts that share a node in one
of the tries are compared by their whole signatures, one byte for each hash, and
those that agree in enough places come into one group.  So texts that only share
a passage with each other don't chain groups together.  Within a group, similarity
is computed on the whole sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.components import components
from tablefit.llm.shingles import mixed, shingle_hashes
from tablefit.llm.text import read_table

#: Texts of a group are compared in blocks of about this many, or this many bytes if that makes them smaller.
BLOCK = 256
BLOCK_BYTES = 1 << 23
#: Signatures of a node are compared in blocks of about this many.
SIGNATURES = 2048


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix by which ``trees`` tries bring enough like pairs together.

    A pair of the given similarity shares a node at depth d of one trie with chance
    ``similarity ** d``.  From the leaves up, the prefix is shortened until the chance
    for any of the tries reaches ``recall``.
    """
    for length in range(depth, 0, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} tries can't reach a recall of {recall}; use more")


def least_agreement(similarity: float, places: int, miss: float = 1e-4) -> int:
    """In how many of ``places`` the signatures of a pair this alike agree, but for a chance of ``miss``."""
    below = 0.0
    for agreeing in range(places + 1):
        below += comb(places, agreeing) * similarity ** agreeing * (1 - similarity) ** (places - agreeing)
        if below > miss:
            return agreeing
    return places


def signatures(texts: pd.Series, trees: int, length: int, width: int, seed: int) -> pd.DataFrame:
    """Per text two hashes of its whole shingle sequence, its node in every trie, and a byte of every MinHash."""
    draws = np.random.default_rng(seed)
    odd = draws.integers(0, 1 << 31, trees * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = draws.integers(0, 1 << 32, trees * length, dtype=np.uint32)
    salts = draws.integers(0, 1 << 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    first, second, nodes, brief = [], [], [], []
    for hashes, bounds in shingle_hashes(texts, width):
        n = np.diff(bounds)
        some = n > 0
        begins = bounds[:-1][some]
        one, two = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
        paths = np.zeros((len(n), trees), dtype=np.uint64)
        places = np.zeros((len(n), trees * length), dtype=np.uint8)
        if len(begins):
            place = (np.arange(len(hashes)) - np.repeat(bounds[:-1], n)).astype(np.uint64)
            one[some] = np.add.reduceat(mixed(hashes + place), begins)
            two[some] = np.add.reduceat(mixed(hashes ^ (place << np.uint64(40))), begins)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for tree in range(trees):
                node = np.full(len(begins), tree + 1, dtype=np.uint64)
                for level in range(length):
                    k = tree * length + level
                    least = np.minimum.reduceat(short * odd[k] + plus[k], begins)
                    node = mixed(node * salts[level] + least)
                    places[some, k] = least & np.uint32(255)
                paths[some, tree] = node
        first.append(one)
        second.append(two)
        brief += [row.tobytes() for row in places]
        nodes += [row if ok else row[:0] for row, ok in zip(paths.view(np.int64), some, strict=True)]
    join = lambda parts: np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64)
    return pd.DataFrame({"text_a": join(first), "text_b": join(second), "nodes": nodes,
                         "signature": brief})


def alike_in_nodes(rows: pd.DataFrame, keys: list[str], least: int) -> pd.DataFrame:
    """Pairs ``a``, ``b`` that connect the texts of each node whose signatures agree in ``least`` places.

    ``rows`` are whole groups, sorted by ``keys``.  Texts that a chain of pairs already connects aren't
    compared again, so a group of n texts gives fewer than n pairs.
    """
    places = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    group = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy().cumsum()
    root, pairs = np.arange(len(rows)), []

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    one, step = np.arange(len(rows)), 0
    while len(one):
        step += 1
        one = one[one + step < len(rows)]
        one = one[group[one] == group[one + step]]
        apart = one[root[one] != root[one + step]]
        agree = np.count_nonzero(places[apart] == places[apart + step], axis=1)
        joined = len(pairs)
        for i in apart[agree >= least].tolist():
            a, b = top(i), top(i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                pairs.append((i, i + step))
        while len(pairs) > joined and (root[root] != root).any():
            root = root[root]
    ids = rows["id"].to_numpy(np.int64)[np.array(pairs, dtype=np.int64).reshape(-1, 2)]
    return pd.DataFrame({"a": ids[:, 0], "b": ids[:, 1]})


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut anew, so that none ends within a group; holds one batch and one group."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        cut = int((batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy().argmax())
        if cut:
            yield batch.iloc[:cut]
        rest = batch.iloc[cut:]
    if rest is not None:
        yield rest


def in_block_pairs(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` once for every block that theirs meets: adds ``low`` and ``high``, the pair of blocks.

    ``block`` is a row's own block of the column ``number``.  Every block meets every other once, and itself.
    """
    other = F.explode(F.sequence(F.lit(0), F.col(number).cast("int") - 1))
    return rows.withColumn("_other", other).withColumn("low", F.least("block", "_other")) \
        .withColumn("high", F.greatest("block", "_other")).drop("_other", number)


def like_pairs(texts: pd.Series, width: int, similarity: float) -> np.ndarray:
    """Square matrix: whether the shingle sets of two texts are at least this alike."""
    sets = [np.unique(hashes[a:b]) for hashes, bounds in shingle_hashes(texts, width)
            for a, b in zip(bounds, bounds[1:], strict=False)]
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        common = np.array([[sizes[0], shared], [shared, sizes[1]]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        step = max(1, (1 << 22) // len(sets))
        for low in range(0, int(shingle[-1]) + 1, step):
            a, b = np.searchsorted(shingle, [low, low + step])
            has = np.zeros((len(sets), step), dtype=np.float32)
            has[owner[a:b], shingle[a:b] - low] = 1
            common += has @ has.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-6


def compare(group: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    """Links of the texts of one pair of blocks: ``id``, ``root`` and ``links``.

    ``root`` is the least id that a chain of links within the group reaches.
    """
    group = group.drop_duplicates(["id", "text"]).sort_values("id", ignore_index=True)
    like = like_pairs(group["text"], width, similarity)
    np.fill_diagonal(like, False)
    if group["low"].iat[0] != group["high"].iat[0]:  # pairs within a block are counted elsewhere
        block = group["block"].to_numpy()
        like &= block[:, None] != block
    root = np.arange(len(group))
    while True:
        least = np.minimum(root, np.where(like, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    return pd.DataFrame({"id": group["id"], "root": group["id"].to_numpy()[root],
                         "links": (like @ group["copies"].to_numpy(np.int64)).astype(np.int64)})


def groups_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Split sorted batches where the keys change; holds one group and one batch."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        if rest and (rest[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            changed[0] = False
        cuts = [*np.flatnonzero(changed), len(batch)]
        if cuts[0]:
            rest.append(batch.iloc[:cuts[0]])
        for a, b in zip(cuts, cuts[1:], strict=False):
            if rest:
                yield pd.concat(rest)
            rest = [batch.iloc[a:b]]
    if rest:
        yield pd.concat(rest)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, trees: int = 20,
                    depth: int = 8, recall: float = 0.999, seed: int = 1) -> DataFrame:
    """The class of near-duplicates of every document and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is ``similarity`` or more; linked documents share a class.  ``docs`` has an
    integer ``doc_id`` and ``text``.  Returns ``doc_id``, ``class_id`` (the least id of the
    class) and ``n_links`` (other documents linked to it, copies included).

    Documents with the same words are found exactly, others with the chance ``recall``
    or more per pair.  Null texts and those without words link to nothing.
    Rows with the same ``doc_id`` are copies or near copies like any others.
    """
    length = prefix_length(similarity, trees, depth, recall)
    kind = T.StructType().add("text_a", "long").add("text_b", "long") \
        .add("nodes", T.ArrayType(T.LongType())).add("signature", "binary")
    sign = F.pandas_udf(lambda texts: signatures(texts, trees, length, width, seed), kind)
    signed = docs.select("doc_id", F.octet_length("text").alias("bytes"), sign("text").alias("_s")) \
        .select("doc_id", "bytes", "_s.*") \
        .checkpoint(eager=True)
    same_text = ["text_a", "text_b"]
    distinct = signed.where(F.size("nodes") > 0).groupBy(*same_text).agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("bytes").alias("bytes"),
        F.first("nodes").alias("nodes"), F.first("signature").alias("signature"))
    distinct = distinct.checkpoint(eager=True)

    # texts that meet in a node and have like signatures might be alike; whatever they reach stays together
    at_node = distinct.select("id", F.explode("nodes").alias("node"))
    shared = at_node.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select(F.col("node").alias("_node"), F.ceil(F.col("n") / SIGNATURES).alias("blocks"))
    at_shared = at_node.join(shared, F.col("node") == F.col("_node")) \
        .join(distinct.select(F.col("id").alias("_id"), "signature"), F.col("id") == F.col("_id")) \
        .select("id", "node", "signature", "blocks",
                F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    at = ["node", "low", "high"]
    least = least_agreement(similarity, trees * length)

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, at):
            yield alike_in_nodes(rows, at, least)

    reach = components(in_block_pairs(at_shared, "blocks").select(*at, "id", "signature").repartition(*at)
                       .sortWithinPartitions(*at).mapInPandas(connect, "a long, b long"))
    members = reach.union(reach.select("root", "root").distinct()).toDF("_id", "reach") \
        .join(distinct.select(F.col("id").alias("_rep"), "copies", "bytes"), F.col("_id") == F.col("_rep"))
    sizes = members.groupBy(F.col("reach").alias("_reach")).agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("blocks"))
    members = members.join(sizes, F.col("reach") == F.col("_reach")) \
        .select("_id", "reach", F.pmod(F.xxhash64("_id"), F.col("blocks")).cast("int").alias("block"),
                "blocks", "copies")

    keys = ["reach", "low", "high"]
    facing = in_block_pairs(docs.select(F.col("doc_id").alias("id"), "text")
                            .join(members, F.col("id") == F.col("_id")).drop("_id"), "blocks")
    result = T.StructType().add("id", "long").add("root", "long").add("links", "long")

    def compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups_of(batches, keys):
            if len(group) > 1:
                yield compare(group, width, similarity)

    links = facing.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare_all, result) \
        .where("links > 0").checkpoint(eager=True)
    roots = components(links.select("id", "root"))
    linked = links.groupBy("id").agg(F.sum("links").alias("links")) \
        .join(roots.toDF("_id", "root"), F.col("id") == F.col("_id"), "left")
    classes = distinct.select(*same_text, F.col("id").alias("_rep"), "copies") \
        .join(linked.select(F.col("id").alias("_linked"), "root", "links"),
              F.col("_rep") == F.col("_linked"), "left") \
        .select(*[F.col(c).alias(f"_{c}") for c in same_text],
                F.coalesce("root", "_rep").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", *same_text, (F.size("nodes") > 0).alias("_words"))
    return found.join(classes, (F.col("text_a") == F.col("_text_a"))
                      & (F.col("text_b") == F.col("_text_b")) & F.col("_words"), "left") \
        .select("doc_id", F.coalesce("class_id", F.col("doc_id").cast("long")).alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row, of least ``doc_id``, of each class of near-duplicates.

    Takes the settings of :func:`near_duplicates`.  Rows are told apart by id and text, so rows of one
    id with different texts are judged each by itself, and of rows equal in both one stays.
    A row without an id comes after all others.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select("doc_id", "text", key.alias("_key"))
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), **settings) \
        .where("n_links > 0").select(F.col("doc_id").alias("_key"), "class_id").distinct().checkpoint(eager=True)
    ids = keyed.select(F.col("_key").alias("_of"), "doc_id").join(found, F.col("_of") == F.col("_key"))
    least = ids.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("_first")) \
        .select(F.col("class_id").alias("_class"), F.col("_first._key").alias("_stays"))
    spare = found.join(least, F.col("class_id") == F.col("_class")).where("_key != _stays") \
        .select(F.col("_key").alias("_spare"))
    left = docs.withColumn("_row_key", key).join(spare, F.col("_row_key") == F.col("_spare"), "left_anti")
    # rows equal in id and text, of which there are none where ids are unique
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    again = left.join(repeated, F.col("_row_key") == F.col("_key"), "left_semi").dropDuplicates(["_row_key"])
    return left.join(repeated, F.col("_row_key") == F.col("_key"), "left_anti").unionByName(again).drop("_row_key")
