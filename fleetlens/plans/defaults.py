"""The clock of a reproducible run.

Jobs take their clock as arguments so that a rerun over the same exported
tables gives the same answer. These defaults pin the clock of the exported
fleet snapshot: the marts are computed as of the last full day of trends,
loads end at midnight after the last exported hour, and the load run is
stamped 06:00 the next morning.
"""

import datetime as dt

AS_OF = dt.date(2026, 3, 14)
REFRESH_AS_OF = dt.date(2026, 3, 16)
UNTIL = 1773619200                       # 2026-03-16 00:00 UTC
LOADED_AT = dt.datetime(2026, 3, 16, 6, 0, 0)
SELECT_FROM = 1773100800                 # 2026-03-10 00:00 UTC
HISTORY_FROM = 1773446400                # 2026-03-14 00:00 UTC
NOW = 1773618300                         # 2026-03-15 23:45 UTC, the last poll
TREND_WINDOW_DAYS = 14
FLEET_THRESHOLD = 3
MIN_SEVERITY = 2
