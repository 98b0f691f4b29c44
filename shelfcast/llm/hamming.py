"""Assign 64-bit fingerprints to size-bounded buckets so that every close pair shares a bucket."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    explode,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from shelfcast.llm.frames import store, store_and_count

FINGERPRINT_BITS = 64
BUCKET_KEY = ["block", "bucket"]


def segment_masks(count: int) -> list[int]:
    """Return bit masks for ``count`` consecutive fingerprint segments of nearly equal width."""
    if not 1 <= count <= FINGERPRINT_BITS:
        raise ValueError(
            f"a fingerprint has 1 to {FINGERPRINT_BITS} segments, not {count}"
        )
    bounds = [FINGERPRINT_BITS * index // count for index in range(count + 1)]
    return [2 ** bounds[index + 1] - 2 ** bounds[index] for index in range(count)]


def assign_bounded_buckets(
    fingerprints: DataFrame, masks: Sequence[int], max_distance: int, bucket_size: int
) -> DataFrame:
    """Return (``block``, ``bucket``, ``fingerprint``) assignments for distinct fingerprints.

    Two fingerprints that match under ``masks[block]`` and differ in at most ``max_distance`` bits
    share a bucket in that block. Buckets with more than ``bucket_size`` members are split
    recursively using the pigeonhole principle: the bits that vary within a bucket are partitioned
    into ``max_distance + 1`` parts, and any close pair must match on at least one of them.
    """
    signed_masks = [
        lit(mask - 2**FINGERPRINT_BITS * (mask >> (FINGERPRINT_BITS - 1))).cast("long")
        for mask in masks
    ]
    keys = array(*[col("fingerprint").bitwiseAND(mask) for mask in signed_masks])
    entries = fingerprints.select(posexplode(keys).alias(*BUCKET_KEY), "fingerprint")
    # Buckets above this limit have enough varying bits to fill every part, so splitting terminates.
    size_limit = max(bucket_size, 2**max_distance)
    completed_dfs = []
    while True:
        oversized_buckets, n_oversized = store_and_count(
            entries.groupBy(*BUCKET_KEY)
            .agg(
                F.count("*").alias("members"),
                bit_or("fingerprint")
                .bitwiseXOR(bit_and("fingerprint"))
                .alias("varying"),
            )
            .filter(col("members") > size_limit)
            .select(
                *BUCKET_KEY,
                _round_robin_bit_masks("varying", max_distance + 1).alias("parts"),
            )
        )
        if not n_oversized:
            return reduce(lambda acc, df: acc.unionByName(df), completed_dfs, entries)
        completed_dfs.append(entries.join(oversized_buckets, BUCKET_KEY, "left_anti"))
        exploded_df = entries.join(oversized_buckets, BUCKET_KEY).withColumn(
            "part", explode("parts")
        )
        sub_bucket = xxhash64(
            "bucket", "part", col("fingerprint").bitwiseAND(col("part"))
        )
        entries = store(
            exploded_df.select("block", sub_bucket.alias("bucket"), "fingerprint")
        )


def _round_robin_bit_masks(column_name: str, n_parts: int) -> Column:
    """Distribute a column's set bits round-robin across ``n_parts`` masks."""
    return expr(f"""
        transform(sequence(0, {n_parts - 1}), part -> aggregate(
            filter(
                filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit({column_name}, bit) = 1),
                (bit, turn) -> turn % {n_parts} = part),
            0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
