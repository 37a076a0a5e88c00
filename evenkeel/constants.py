"""Network constants and default analysis parameters."""

from datetime import date

SECONDS_PER_DAY = 86400
DAYS_PER_WEEK = 7

# Reward network: unit conversions, the fallback for missing prices, and daily token amounts.
BLOCKS_PER_DAY = 7200
BASE_UNITS_PER_TOKEN = 1e9
FALLBACK_PRICE = 1.0
DAILY_BUDGET = 1296.0
NETWORK_DAILY_MAX = 7200.0

# Reward network: the subnets collected by default, the minimum trust score that classifies a slot
# as a validator, and the date per-subnet pricing began.
DEFAULT_SUBNETS = (64,)
VALIDATOR_TRUST_THRESHOLD = 0.05
PRICES_START_DATE = date(2025, 2, 13)

# Stake network: epoch timing, the sentinel epoch meaning "never", and the default entity for
# validator records that have none.
GENESIS_TIME = 1606824023
SECONDS_PER_EPOCH = 384
FAR_FUTURE_EPOCH = 18446744073709551615
UNKNOWN_ENTITY = "unknown"

# Stake network: the validator table's snapshot date and the last date in its change feed.
VALIDATOR_SNAPSHOT_DATE = date(2025, 6, 1)
UPDATES_END_DATE = date(2025, 8, 1)

# Concentration metrics: the epsilon added to each value before computing the Gini coefficient,
# and the share thresholds needed to block or control a network.
GINI_EPSILON = 1e-7
BLOCKING_SHARE = 0.33
MAJORITY_SHARE = 0.51
