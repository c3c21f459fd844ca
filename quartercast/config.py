"""Workload constants.

Every operator takes these as keyword arguments; the values here are the
defaults of the weekly job.
"""

from __future__ import annotations

import datetime as dt

# First window end; a Wednesday. Window ends step forward from here.
ANCHOR = dt.date(2010, 9, 1)
# Default "today" of a run: the last window ends on or before this date.
AS_OF = dt.date(2022, 9, 14)
# Windows are 91 days wide (start = end - 91) and one ends every 7 days.
# Both bounds are exclusive, so a window covers the 90 days in between.
WIDTH_DAYS = 91
STEP_DAYS = 7

# A company needs strictly more active days than this to get a model.
MIN_OBS = 700

# Public mail domains that are never modelled as companies.
EXCLUDED_DOMAINS = (
    "gmail.com", "yahoo.com", "hotmail.com", "aol.com", "me.com",
    "comcast.net", "mac.com", "msn.com", "live.com", "linkedin.com",
    "sbcglobal.net", "outlook.com", "icloud.com", "earthlink.net",
    "bill.com", "verizon.net", "att.net",
)

# A refresh computes nothing unless strictly more windows than this are pending.
MIN_PENDING = 10

# A company needs strictly more quarter-history rows than this for a forecast.
MIN_HISTORY_ROWS = 10

# Model-search grid: look-backs (weeks), epoch counts and batch sizes.
LOOK_BACKS = (5, 15, 25)
EPOCHS = (50, 100)
BATCH_SIZES = (10, 30, 50, 100)

# Share of a series, in percent, that is used for training.
TRAIN_PCT = 67

# Industries kept by the industry-filtered history.
INDUSTRIES = ("Broadcasting", "Media & Internet")

# Base seed of model fits; each trial derives its own seed from it.
SEED = 7

# LSTM width of the forecaster.
UNITS = 4

# Default versions compared by the version comparison report.
OLD_VERSION = "05_18_2022"
NEW_VERSION = "09_14_2022"

# Default length of the decline alert list.
ALARM_TOP_K = 20
