"""Size limits for tasks and broadcasts. Set them like any other Spark property."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of graph rows that a task may hold in memory at once.
BLOCK_ROWS = Setting("spark.trailweave.blockRows", 500_000)

# Maximum measured size of a key set to broadcast. Larger sets use a shuffle join.
BROADCAST_BYTES = Setting("spark.trailweave.broadcastBytes", 64 * 1024 * 1024)

# Maximum size of the Bloom filter that is broadcast instead of an oversized key set, to filter
# out most rows before the shuffle.
BLOOM_BYTES = Setting("spark.trailweave.bloomBytes", 256 * 1024 * 1024)

# Maximum candidate pairs per join key in a many-to-many join before the key is salted.
PAIRS_PER_KEY = Setting("spark.trailweave.pairsPerKey", 4_000_000)

# Maximum bytes that a stream reads from each source per micro-batch.
BATCH_BYTES = Setting("spark.trailweave.batchBytes", 64 * 1024**3)

# On-disk size at which a published table's partition is split; updates rewrite every partition
# they touch. A table that would exceed MAX_PARTITIONS uses larger partitions instead.
PARTITION_BYTES = Setting("spark.trailweave.partitionBytes", 4 * 1024 * 1024)
MAX_PARTITIONS = Setting("spark.trailweave.maxPartitions", 100_000)

# Maximum number of import rules compiled into a single scan. Larger rule tables use a join.
COMPILED_RULES = Setting("spark.trailweave.compiledRules", 500)
