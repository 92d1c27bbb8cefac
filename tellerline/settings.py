"""Business settings, and the Spark properties that control task and batch sizes."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Default as-of timestamp for point-in-time reports.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=UTC)


@dataclass(frozen=True)
class FraudSettings:
    """Weights and thresholds for card fraud scoring.

    A payment is flagged when its score exceeds ``fraud_threshold``. The score includes spending velocity when the
    sum of the other three components exceeds ``velocity_gate``, and for a ``spot_check_rate`` sample of other payments.
    """

    fraud_threshold: float = 1.0
    velocity_gate: float = 0.3
    no_code_weight: float = 0.2
    amount_weight: float = 1.0
    abroad_weight: float = 0.6
    velocity_weight: float = 1.0
    spot_check_rate: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.spot_check_rate <= 1:
            raise ValueError(
                f"spot_check_rate must lie between 0 and 1, not {self.spot_check_rate}"
            )


@dataclass(frozen=True)
class SizeSetting:
    """A Spark property that controls how work is partitioned without affecting results."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with fewer rows than this is processed by a single task.
MIN_SLICE_ROWS = SizeSetting("spark.tellerline.minSliceRows", 100_000)
# Minimum number of payment legs per settlement task, or per slice of a hot account.
MIN_SETTLEMENT_LEGS = SizeSetting("spark.tellerline.minSettlementLegs", 50_000)
# A stored backlog is replayed in micro-batches of about this many deliveries per shuffle partition.
REPLAY_ROWS_PER_PARTITION = SizeSetting(
    "spark.tellerline.replayRowsPerPartition", 2_000_000
)
