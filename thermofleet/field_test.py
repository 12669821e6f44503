"""Field test dates, used as parameters by the predefined queries."""

# Start (inclusive) and end (exclusive) of the field test.
TEST_PERIOD = ("2024-01-01", "2024-03-01")

# Date range of the standard history reports.
REPORT_RANGE = ("2024-01-05", "2024-01-25")

# End date of the trailing windows.
AS_OF = "2024-02-25"

# Train/test cutoffs: models are trained on reports before these dates and evaluated on the rest.
HOLD_OUT_FROM = "2024-02-10"
FORECAST_FROM = "2024-02-20"

# Record IDs are prefixed with their insertion timestamp; this prefix is midnight on 2024-02-20.
SECOND_LOAD_FROM = "65d3eb80"
