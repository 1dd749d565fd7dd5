"""Site-specific configuration and cluster tuning settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SITE_TIME_ZONE = "America/Sao_Paulo"


@dataclass(frozen=True)
class AccountKeys:
    """Event parameter keys that the site uses to log the signed-in account."""

    user_id: str = "user_id"
    company: str = "company"
    plan: str = "plan"
    is_pro: str = "is_pro"


DEFAULT_ACCOUNT_KEYS = AccountKeys()


@dataclass(frozen=True)
class Setting:
    """A tuning threshold read from the Spark session config. It affects execution strategy, never results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks.
SKEWED_KEY_ROWS = Setting("spark.clickloom.heavyKeyRows", 50_000)
# Approximate maximum number of rows per task when sorting or grouping by visitor.
TASK_ROWS = Setting("spark.clickloom.taskRows", 250_000)
# A list of skewed keys larger than this uses a shuffle join.
SKEWED_KEY_BYTES = Setting("spark.clickloom.heavyKeyBytes", 64 * 2**20)
# Lookup tables larger than this are not broadcast.
BROADCAST_BYTES = Setting("spark.clickloom.broadcastBytes", 16 * 2**20)
# A skewed key's rows are split into time slices of this length, which are processed in parallel.
SLICE_SECONDS = Setting("spark.clickloom.sliceSeconds", 600)
# Maximum number of connected states that a task eliminates from a Markov chain at once.
CHAIN_GROUP_STATES = Setting("spark.clickloom.chainGroupStates", 64)
