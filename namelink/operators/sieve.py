"""Bloom filtering to drop most rows with no matching key in a large table before a shuffle join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.sizing import materialize_unless_scan, fits_broadcast
from namelink.operators.skew import lookup_join
from namelink.sources.storage import materialize

# This many keys per block gives a false positive rate of about 1 in 500.
KEYS_PER_BLOCK = 24

# Caps the broadcast at about 70 MB. Beyond the cap, blocks hold more keys and the false positive rate rises.
MAX_BLOCKS = 1 << 20

# A key sets one bit in each lane of its block, selected by six bits of its hash. The remaining bits select the block.
_LANE_MASKS = {
    f"_lane_{lane_index}": f"shiftleft(1L, int(shiftright(_hash, {6 * lane_index}) & 63))"
    for lane_index in range(6)
}
_ALL_BITS_SET = " AND ".join(
    f"({lane} & {mask}) != 0" for lane, mask in _LANE_MASKS.items()
)
_TEMP_COLUMNS = ("_hash", "_block", *_LANE_MASKS)


class BloomFilter:
    """A blocked Bloom filter over a table's `key` column, built and applied as a DataFrame of blocks."""

    def __init__(self, table: DataFrame, key: str):
        self._key = key
        self._n_blocks = min(table.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        lanes = (
            F.expr(f"bit_or({mask}) AS {lane}") for lane, mask in _LANE_MASKS.items()
        )
        self._blocks = materialize(
            self._hashed(table).groupBy("_block").agg(*lanes), "sieve"
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return every row whose key is in the table, plus a few false positives."""
        return (
            self._hashed(df)
            .join(F.broadcast(self._blocks), "_block")
            .filter(_ALL_BITS_SET)
            .drop(*_TEMP_COLUMNS)
        )

    def rejects(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `sift` drops. Their keys are definitely not in the table."""
        joined = self._hashed(df).join(F.broadcast(self._blocks), "_block", "left")
        return joined.filter(f"NOT nvl({_ALL_BITS_SET}, false)").drop(*_TEMP_COLUMNS)

    def _hashed(self, df: DataFrame) -> DataFrame:
        block = F.expr(
            f"pmod(shiftright(_hash, {6 * len(_LANE_MASKS)}), {self._n_blocks})"
        )
        return df.withColumn("_hash", F.xxhash64(self._key)).withColumn("_block", block)


def prefilter_lookup(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a lookup join, dropping most unmatched rows from `table` if it is too large to broadcast."""
    if fits_broadcast(table):
        return df, table
    df = materialize_unless_scan(df)
    return df, BloomFilter(df, key).sift(table)


def sparse_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` against a materialized table that few rows match. Most unmatched rows skip the shuffle."""
    if fits_broadcast(table):
        return lookup_join(df, table, key, how)
    bloom_filter = BloomFilter(table, key)
    keeps_unmatched = how in ("left", "left_anti")
    df = materialize_unless_scan(df) if keeps_unmatched else df
    # Materialize the filtered rows, or Spark pushes a semi or anti join below the Bloom filter.
    joined = lookup_join(materialize(bloom_filter.sift(df), "sifted"), table, key, how)
    return (
        joined.unionByName(bloom_filter.rejects(df), allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )
