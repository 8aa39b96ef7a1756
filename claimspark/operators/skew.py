"""Skew detection: find hot keys that have too many rows for a single task."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
# Corresponds to about 2,000 rows in the full data; smaller keys are not worth splitting.
_MIN_SAMPLED_ROWS = 20
# A key is hot, and gets split, when it exceeds 1/N of an average shuffle partition.
_SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, grouped by the number of splits each needs.

    Hot keys are estimated from a sample, which affects only partitioning and never which rows are
    returned. There are at most four hot keys per shuffle partition.
    """

    keys: Sequence[str]
    hashes_by_pieces: dict[int, list[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        total_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        sample_df = df.select(F.xxhash64(*keys).alias("key_hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts_df = sample_df.groupBy("key_hash").count()
        hot_keys_df = counts_df.withColumn(
            "total", counts_df.selectExpr("sum(count)").scalar()
        ).filter(f"count >= {_MIN_SAMPLED_ROWS} AND count * {total_splits} > total")
        hashes_by_num_splits = defaultdict(list)
        for key_hash, count, total in hot_keys_df.collect():
            full_splits = count * total_splits // total
            hashes_by_num_splits[2 << full_splits.bit_length()].append(key_hash)
        return cls(tuple(keys), dict(hashes_by_num_splits))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    @property
    def pieces(self) -> str:
        """SQL for the split count of a row's key: a power of two for hot keys, otherwise 1."""
        key_hash = f"xxhash64({', '.join(self.keys)})"
        cases = [
            f"WHEN {key_hash} IN ({', '.join(map(str, hashes))}) THEN {num_splits}"
            for num_splits, hashes in self.hashes_by_pieces.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"
