"""Near-duplicate grouping by SimHash fingerprints and exact tiled comparison.

Every document gets a 64-bit fingerprint of its word shingles. Equal
fingerprints are merged first, so copies cost one row. Distinct fingerprints are
cut into tiles of one population count each; two fingerprints within ``radius``
bits of each other have population counts within ``radius``, so only such tile
pairs meet. Each pair is compared exactly, and leaves a spanning forest of its
links rather than all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components, union
from strata.llm.storage import stored

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of ``text``: a bit is set if it is set in over half the shingle hashes. Signed 64-bit.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; NULL and texts without words give 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int) -> Column:
    """Column of :func:`fingerprint`."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _subtiles(tile: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Split sorted by the population count of the upper half: (upper, lower, positions)."""
    upper = np.bitwise_count(tile >> np.uint64(32)).astype(np.int64)
    lower = np.bitwise_count(tile).astype(np.int64) - upper
    order = np.lexsort((lower, upper))
    cuts = np.flatnonzero(np.diff(upper[order]) | np.diff(lower[order])) + 1
    return [(int(upper[p[0]]), int(lower[p[0]]), p) for p in np.split(order, cuts) if len(p)]


def tile_links(a: np.ndarray, b: np.ndarray, radius: int, block: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links within ``radius`` bits between the fingerprints of two tiles (uint64)."""
    root = np.arange(len(a) + len(b))
    right = _subtiles(b)
    for up, low, i in _subtiles(a):
        for up2, low2, j in right:
            if abs(up - up2) + abs(low - low2) > radius:
                continue
            step = max(1, block // len(j))
            for k in range(0, len(i), step):
                near = np.bitwise_count(a[i[k : k + step], None] ^ b[j]) <= radius
                if near.any():
                    x, y = np.nonzero(near)
                    union(root, i[k + x], len(a) + j[y])
    both = np.concatenate([a, b])
    moved = np.flatnonzero(root != np.arange(len(root)))
    return both[moved], both[root[moved]]


def link_fingerprints(distinct: DataFrame, radius: int, tile_rows: int = 8192) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, distinct) within ``radius`` bits, as a forest per tile pair."""
    nodes = distinct.select("fp", F.bit_count("fp").alias("ones"))
    sizes = nodes.groupBy("ones").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"))
    sizes = distinct.sparkSession.createDataFrame(sizes.collect(), "ones int, parts int")  # 65 rows at most
    tiles = (
        nodes.join(F.broadcast(sizes), "ones")
        .groupBy("ones", F.pmod(F.xxhash64("fp"), "parts").cast("int").alias("part"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    tiles = stored(tiles, "tiles")
    left = (
        tiles.withColumn("other", F.explode(F.sequence("ones", F.col("ones") + radius)))
        .join(F.broadcast(sizes.select(F.col("ones").alias("other"), "parts")), "other")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("other > ones or other_part >= part")
        .select("other", "other_part", F.col("fps").alias("left"))
    )
    right = tiles.select(F.col("ones").alias("other"), F.col("part").alias("other_part"), F.col("fps").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                ends = tile_links(*(t.values.to_numpy().view(np.uint64) for t in (x, y)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

    return left.join(right, ["other", "other_part"]).select("left", "right").mapInArrow(compare, "a long, b long")


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``fp`` (long) and ``component_id``,
    the smallest id in the group. NULL and wordless texts have fingerprint 0
    and are linked like any other. Rows with a NULL id get their group's id; a
    group of NULL ids only has a NULL one. Repeated rows stay repeated. Other
    input columns are ignored. An empty input gives an empty result.
    """
    keyed = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp"))
    keyed = stored(keyed, "fingerprints")
    least = keyed.groupBy("fp").agg(F.min("id").alias("least"))
    labels = components(link_fingerprints(least, max_bits))
    named = least.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "component").select("fp", "component_id")
    return keyed.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
