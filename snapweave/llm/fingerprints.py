"""Mergeable fingerprints of texts: the smallest hashes of their five-word runs.

A fingerprint is an ascending array of at most ``SIZE`` distinct 63-bit hashes. Of
two texts' fingerprints, or of parts of one text, the ``SIZE`` smallest distinct
hashes are the fingerprint of both together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from snapweave.llm.words import distinct_sets, slabs

#: Hashes kept; likeness is estimated with a standard error of at most 0.5 / sqrt(SIZE).
SIZE = 128
RANGE = float(2**63)


@arrow_udf(ArrayType(LongType()))
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of a text; null and empty texts have the empty one."""
    for batch in texts:
        found = [np.unique(own[: 2 * SIZE] >> np.uint64(1))[:SIZE] for part in slabs(batch) for own in distinct_sets(batch[part])]
        ends = np.cumsum([0, *map(len, found)])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.uint64), *found]).astype(np.int64))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def merge_fingerprints(parts: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint per ``key`` from those of its parts, null ones left out.

    Hashes are ranked within salted shares of a key first, so that a key with very
    many parts is spread over tasks.
    """
    top = F.slice(F.sort_array(F.collect_set("hash")), 1, SIZE).alias(column)
    hashes = parts.select(key, F.explode(column).alias("hash"))
    shares = hashes.groupBy(key, F.pmod("hash", F.lit(64)).alias("share")).agg(top)
    return shares.select(key, F.explode(column).alias("hash")).groupBy(key).agg(top)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common runs among all runs of two texts, 0 to 1; 1 for two empty ones."""
    both = merged(a, b)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.coalesce(F.try_divide(common, F.size(both)), F.lit(1.0))


def distinct_runs(a: Column) -> Column:
    """Estimated number of distinct runs; exact below ``SIZE``."""
    full = (F.lit(float(SIZE - 1)) * RANGE) / F.element_at(a, -1)
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise(full)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the runs of ``a`` that ``b`` has too, 0 to 1."""
    share = resemblance(a, b) * distinct_runs(merged(a, b)) / distinct_runs(a)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def fingerprint_text(a: Column) -> Column:
    """A fingerprint as text: the hashes in hexadecimal digits, comma-joined."""
    return F.array_join(F.transform(a, F.hex), ",")
