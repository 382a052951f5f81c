"""Default parameter values for the built-in queries."""

import datetime as dt

FESTIVAL_DAY = dt.date(2014, 8, 31)
MAIN_LANDMARK = "San Francisco"

# Models are trained on data before this date and applied to data on or after it.
TRAINING_CUTOFF = dt.date(2014, 9, 1)
