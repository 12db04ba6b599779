"""Mix document sources to target weights by apportioning equal blocks of words.

1. Each source gets a target of words.  Together the targets make ``share`` of
   all words; they follow the sources' weights, but none exceeds ``most`` times
   its source, and what is over goes to the others by weight.
2. Targets become whole blocks by the Sainte-Lague method: the next block goes
   to the source with the highest quotient target / (2 * blocks + 1).
3. The same method divides a source's blocks among its shards, which hold
   hashed document ids, so that a source of any size is spread over tasks.
4. In each shard documents lie end to end in seeded order and are cut into
   blocks.  All of them are taken as often as the quota covers the shard, the
   first ones of the order once more.

A null or empty text has no words and is never taken.  A null source is a
source of its own and comes last.  The outcome depends only on ids, texts,
sources and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 20_000


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources take the weights in turn, ordered by code point with null last.  A
    source is full if the common level of words per weight exceeds what it can
    give per weight, so going through the sources in that order settles all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    number = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), number)).withColumn(
        "limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
            (F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)["level"])
    return levels.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def apportion(parties: DataFrame, group: Sequence[str], order: Sequence[Column], votes: str, seats: Column) -> DataFrame:
    """Add ``quota``: whole seats for each party of a group by the Sainte-Lague method.

    The divisor that the method ends with lies so close to votes / seats that
    all but about as many seats as there are parties are certain; only the
    rest are ranked by quotient.  ``order`` settles equal quotients.
    """
    whole = Window.partitionBy(*group)
    counted = parties.withColumns({
        "_votes": F.sum(votes).over(whole), "_parties": F.count(F.lit(1)).over(whole), "_seats": seats})
    at = lambda seats: F.when(F.col("_votes") > 0, F.col(votes) * seats / F.col("_votes")).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(at(F.col("_seats") - F.col("_parties") / 2) - 0.5)).cast("long")
    possible = F.ceil(at(F.col("_seats") + F.col("_parties") / 2) + 0.5).cast("long")
    counted = counted.withColumn("_sure", sure).withColumn("_left", F.col("_seats") - F.sum("_sure").over(whole))
    quotients = counted.withColumn("_next", F.explode(F.sequence("_sure", F.greatest(possible, F.col("_sure")))))
    ranked = quotients.withColumn("_rank", F.row_number().over(
        whole.orderBy((F.col(votes) / (2 * F.col("_next") + 1)).desc(), *order)))
    won = F.sum((F.col("_rank") <= F.col("_left")).cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17, block_words: int = BLOCK_WORDS, keys: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and taken, all but the first two in words.

    ``keys`` are columns that tell rows of equal id apart; they are returned as well.
    """
    sized = docs.select("doc_id", "source", *keys, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(per_source, weights, share, most).join(
        per_source.select(F.col("source").alias("_source"), "documents"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(targets, [], [F.col("source").asc_nulls_last()], "target", blocks).withColumnsRenamed(
        {"quota": "source_quota"}).withColumn("shards", F.ceil(F.col("documents") / SHARD_DOCUMENTS))

    named = quotas.withColumnsRenamed({"source": "_source"})
    sharded = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards"))
    per_shard = sharded.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shard_quotas = apportion(per_shard, ["source"], [F.col("shard")], "shard_size", F.col("source_quota")).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "quota")

    placed = sharded.join(shard_quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", *keys)
    start = F.sum("size").over(seeded) - F.col("size")
    wanted = F.least(F.col("quota") * block_words, F.floor(most * F.col("shard_size")))
    rounds = F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0)
    rest = wanted - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select("doc_id", "source", *keys, "size", "source_size", "target", taken.cast("long").alias("taken"))
