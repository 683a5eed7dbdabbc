"""Default business rules shared by all jobs."""

import datetime as dt

from tradespan.functions.dates import DateRange

# The dimension's two statuses, and the sentinel end date that marks a current period.
OPEN = "open"
CLOSED = "closed"
END_OF_TIME = dt.date(9999, 12, 31)

# Consecutive trading days at least this far apart imply a closure: trading on 1 and 31 January gives a 29-day closure.
MIN_GAP_DAYS = 30

# The reporting date range, and the row limit for the dimension preview.
REPORT_RANGE = DateRange(dt.date(2021, 1, 1), dt.date(2022, 12, 31))
PREVIEW_ROWS = 200

# The key and date columns of the activity log, and the columns that describe a period.
SHOP = ("shop_id",)
TRADING_DAY_COLUMN = "trans_date"
PERIOD_COLUMNS = ("status", "valid_from", "valid_to")
