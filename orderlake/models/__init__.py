"""Models trained on silver order lines.

Each predictive job trains only on data available before a cutoff and returns predictions for the period after it.
Actual values are included where possible, so the output also serves as a backtest.
"""

from datetime import timedelta

from orderlake.schema import REFERENCE_DATE

# The default cutoff: the start of the six-month gold window.
HOLDOUT_DAYS = 180
HISTORY_END = REFERENCE_DATE - timedelta(days=HOLDOUT_DAYS)
