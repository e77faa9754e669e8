"""Default date ranges, campaign and time zone for the warehouse."""

from houselights.days import Days

# Start dates of the warehouse history and the live app feed.
HISTORY_START = 20160717
HISTORY = Days.since(HISTORY_START)
LIVE_HISTORY = Days.since(20160801)

# Reporting period for the built-in reports, and inclusive training cutoff for the built-in models.
SEASON = Days.between(HISTORY_START, 20160820)
MODEL_CUTOFF = 20160813

# Activity ID tracked by the campaign tables.
CAMPAIGN_ACTIVITY = "1000064"

# Time zone used to derive dates from epoch timestamps.
TIME_ZONE = "UTC"
