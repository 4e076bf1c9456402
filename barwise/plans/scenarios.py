"""Standard parameters of the daily-bar workload.

The market series every dataset is aligned against, their column names, the
date ranges and the window/lag settings of the feature scenarios.
"""

from __future__ import annotations

# Market series: ticker -> column name.  The market index is the default target.
MARKET_INDEX = "^MKTX"
MARKET_INDEX_NAME = "mktx"
OTHER_ASSETS = {"^GLBX": "glbx", "CRD=F": "crude", "LCY=X": "fx", "^VOLX": "vix"}
MARKET_SERIES = {MARKET_INDEX: MARKET_INDEX_NAME, **OTHER_ASSETS}
VOLATILITY_INDEX = "^VOLX"

# Default history of a ticker scan, end exclusive.
HISTORY_START = "2015-01-01"
HISTORY_END = "2025-11-13"
# Range of the full aligned dataset, end exclusive.
DATASET_START = "2016-01-01"
DATASET_END = "2025-11-13"
# Range of the quick one-year build, end exclusive.
SMOKE_START = "2023-01-01"
SMOKE_END = "2024-01-01"

# Indicators of the full dataset: the daily policy rate and a monthly price index.
POLICY_RATE_NAME = "Selic"
PRICE_INDEX_NAME = "cpi_index"
DATASET_INDICATORS = (POLICY_RATE_NAME, PRICE_INDEX_NAME)

# Feature settings: rolling windows, lags of the full and the medium scenario.
WINDOWS = (5, 22, 63)
FULL_LAGS = (5, 10, 22)
MEDIUM_LAGS = (1, 5, 22)
DEFAULT_LAGS = (1, 5, 22)
