"""Audit replicas of WARC archives with hash trees over offset ranges.

Each record of a segment is hashed.  Records that start in the same range of
offsets share a node, and nodes of neighbouring ranges share a parent, up to one
root per segment.  Two replicas are compared by their roots; only below roots
that differ are their children compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def warc_record(record_id: Column, url: Column, body: Column,
                date: str = "1970-01-01T00:00:00Z") -> Column:
    """A WARC response record as bytes; null parts count as empty."""
    payload = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    name = F.md5(F.coalesce(record_id.cast("string"), F.lit("")))
    uuid = F.concat_ws("-", *[F.substring(name, at, n)
                              for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"), uuid,
                    F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), payload, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def manifest(records: DataFrame, key: str, record: Column, segments: int) -> DataFrame:
    """The archive's index: where each record lies in its segment, and its hash.

    Records go to ``segments`` segments by their ``key`` and follow each other by it.
    Returns the key, ``segment``, ``offset``, ``length`` and ``sha256``; only these are shuffled.
    The index is kept in the checkpoint folder.
    """
    hashed = records.select(F.col(key), F.pmod(F.xxhash64(key), F.lit(segments)).alias("segment"),
                            F.length(record).cast("long").alias("length"),
                            F.sha2(record, 256).alias("sha256"))
    before = Window.partitionBy("segment").orderBy(key, "sha256") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return hashed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))) \
        .select(key, "segment", "offset", "length", "sha256").checkpoint(eager=True)


def replica_manifest(records: DataFrame, index: DataFrame, key: str, record: Column) -> DataFrame:
    """The hashes of a replica's records, at the places that the archive's ``index`` gives their keys.

    So lost, added or resized records don't move the others.  Records that share a key, or have none,
    are matched in the order of their hashes.  Those that the index doesn't know are put in segment -1,
    each at a place of its own.
    """
    turn = F.row_number().over(Window.partitionBy(key).orderBy("sha256"))
    found = records.select(F.col(key), F.length(record).cast("long").alias("length"),
                           F.sha2(record, 256).alias("sha256")).withColumn("_turn", turn)
    places = index.withColumn("_turn", turn) \
        .select(F.col(key).alias("_key"), F.col("_turn").alias("_nth"), "segment", "offset")
    placed = found.join(places, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_turn") == F.col("_nth")), "left")
    unknown = F.shiftrightunsigned(F.xxhash64(key, "_turn"), 1)
    return placed.select(key, F.coalesce("segment", F.lit(-1)).alias("segment"),
                         F.coalesce("offset", unknown).alias("offset"), "length", "sha256")


def parents(nodes: DataFrame, wide: int) -> DataFrame:
    """Nodes one level up: each hashes its children, in order, with their places."""
    child = F.struct("place", "hash")
    listed = F.array_sort(F.collect_list(child))  # at most `wide` children, or one range's records
    return nodes.groupBy("segment", F.floor(F.col("place") / wide).alias("up")).agg(
        F.sha2(F.concat_ws(",", F.transform(listed, lambda c: F.concat_ws(
            ":", c["place"].cast("string"), c["hash"]))), 256).alias("hash")) \
        .withColumnRenamed("up", "place")


def differing(mine: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes that only one side has or that differ: ``segment``, ``place`` and both hashes."""
    sides = [side.select("segment", "place", F.col("hash").alias(name))
             for side, name in ((mine, "expected"), (theirs, "found"))]
    return sides[0].join(sides[1], ["segment", "place"], "full_outer") \
        .where(~F.col("expected").eqNullSafe(F.col("found")))


def audit(mine: DataFrame, theirs: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 16
          ) -> DataFrame:
    """Records of ``theirs`` that don't match ``mine``.

    ``mine`` is the archive's :func:`manifest` and ``theirs`` a :func:`replica_manifest`; both have
    ``segment``, ``offset`` and ``sha256``.  Every level of the trees is stored once, and only the
    children of nodes that differ are compared.  Returns ``segment``, ``offset``,
    ``expected`` and ``found`` hash, and ``damage``: changed, missing or extra.  Equal replicas give no
    rows, and so do two empty ones.  Records repeated at one offset are compared as a whole.
    """
    def leaves(side: DataFrame) -> DataFrame:
        hashes = F.array_join(F.array_sort(F.collect_list("sha256")), ",")
        return side.groupBy("segment", F.col("offset").alias("place")).agg(hashes.alias("hash")) \
            .checkpoint(eager=True)

    levels = [(leaves(mine), leaves(theirs))]
    known = F.max(F.when(F.col("segment") >= 0, F.col("place")))
    end = max([side.agg(known).first()[0] or 0 for side in levels[0]])
    widths = [range_bytes]
    places = end // range_bytes
    while places:
        widths.append(fan_out)
        places //= fan_out
    for wide in widths:
        levels.append(tuple(parents(side, wide).checkpoint(eager=True) for side in levels[-1]))
    wrong = differing(*levels[-1])
    for wide, sides in zip(reversed(widths), reversed(levels[:-1]), strict=True):
        above = wrong.select(F.col("segment").alias("_segment"), F.col("place").alias("_place"))
        below = [side.join(above, (F.col("segment") == F.col("_segment"))
                           & (F.floor(F.col("place") / wide) == F.col("_place")), "left_semi")
                 for side in sides]
        wrong = differing(*below)
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra") \
        .otherwise("changed")
    return wrong.select("segment", F.col("place").alias("offset"), "expected", "found",
                        damage.alias("damage"))
