"""Constants of the purchase-intent workload.

The dates, windows and weights here are the defaults the jobs use; every
operator also takes them as arguments.
"""

from __future__ import annotations

import datetime as dt

# Action types of the log, by code.
BROWSE, ADD_CART, DEL_CART, PURCHASE, FOLLOW, CLICK = 1, 2, 3, 4, 5, 6
ACTION_TYPES = (1, 2, 3, 4, 5, 6)

# The product category the picks are made in.
TARGET_CATE = 8

# First day of the action history.
HISTORY_START = dt.datetime(2016, 2, 1)

# Cutoffs: scoring, pair training, user training and user backtest training.
SCORING_CUTOFF = dt.datetime(2016, 4, 16)
PAIR_TRAIN_CUTOFF = dt.datetime(2016, 4, 11)
USER_TRAIN_CUTOFF = dt.datetime(2016, 4, 9)
USER_BACKTEST_CUTOFF = dt.datetime(2016, 4, 2)

# Look-back of the recent-activity features, and length of the label window.
LOOKBACK_DAYS = 7
LABEL_DAYS = 5

# Nested look-back horizons, in days.
HORIZONS = tuple(range(1, LOOKBACK_DAYS + 1))

# Cutoffs of the seven rolling pair models: the pair training cutoff and the six days before it.
MEMBER_COUNT = 7
MEMBER_CUTOFFS = tuple(PAIR_TRAIN_CUTOFF - dt.timedelta(days=m) for m in range(MEMBER_COUNT))

# Weights of the activity trend per action type; removals from cart carry none.
TREND_WEIGHTS = {1: 0.1, 2: 0.6, 4: 1.0, 5: 0.3, 6: 0.1}

# How many scored pairs or users the selections keep.
PAIR_TOP_K = 1500
ENSEMBLE_TOP_K = 1000
USER_TOP_K = 1500
VOTE_TOP_K = 1500
VOTE_MIN = 4

# Holdout share, in percent of the key hash, and number of repeated half-samples.
HOLDOUT_PERCENT = 20
HALF_SAMPLE_TRIALS = 10


def as_datetime(value) -> dt.datetime:
    """Midnight of a date, a datetime as is, or an ISO text parsed."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
