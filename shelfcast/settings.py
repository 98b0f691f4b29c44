"""Sales prediction constants, and size thresholds that can be overridden in the Spark config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 42
N_FOLDS = 5

# Fixed reference year for outlet age, so that features don't depend on the run date.
BASE_YEAR = 2013

# The input target is already log-scaled; submitted predictions are clipped to this range.
TARGET_LOW = 3.0
TARGET_HIGH = 10.0

# Item families, as the first two characters of an item id: food, drink, non-consumable.
ITEM_FAMILIES = ("FD", "DR", "NC")
NON_EDIBLE_FAMILY = "NC"
NON_EDIBLE_LABEL = "Non-Edible"

# Canonical fat-content labels mapped to their accepted spellings.
FAT_LABEL_SPELLINGS = {
    "Low Fat": ("Low Fat", "LF", "low fat"),
    "Regular": ("Regular", "reg"),
}

DEFAULT_OUTLET_SIZE = "Medium"

# Prior weight, in rows, that the linear models use to shrink category means toward the global mean.
LINEAR_SMOOTHING = 200

# Calibration parameters for the final submission.
DEFAULT_SCALE = 1.05
DEFAULT_SHIFT = 0.08


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size at which an operator switches strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table; larger tables use a salted join.
BROADCAST_BYTES = SizeThreshold("spark.shelfcast.broadcastBytes", 64 * 2**20)
# Maximum number of literals inlined in a query plan; larger sets are joined as a lookup table.
INLINE_VALUES = SizeThreshold("spark.shelfcast.inlineValues", 20_000)
# Maximum rows per join key that one task may receive in a shuffle join with a lookup table.
ROWS_PER_KEY = SizeThreshold("spark.shelfcast.rowsPerKey", 500_000)
# Maximum number of values that one task may sort to compute a quantile.
SORTABLE_ROWS = SizeThreshold("spark.shelfcast.sortableRows", 1_000_000)
# Maximum size of a state table rewritten every micro-batch; larger ones are written incrementally.
REWRITE_BYTES = SizeThreshold("spark.shelfcast.rewriteBytes", 256 * 2**20)
# On-disk bytes per task in high-cardinality aggregations, where nearly every key may be unique.
SUMMED_BYTES = SizeThreshold("spark.shelfcast.summedBytes", 8 * 2**20)
# Maximum number of files per micro-batch.
FILES_PER_BATCH = SizeThreshold("spark.shelfcast.filesPerBatch", 1000)
