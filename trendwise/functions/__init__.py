"""Column expressions used by the jobs; all run inside the JVM."""

from trendwise.functions.parsing import EVENT_FIELDS, parse_event_text
from trendwise.functions.text import leaderboard_text
from trendwise.functions.time import epoch_to_time, utc_text

__all__ = ["EVENT_FIELDS", "parse_event_text", "leaderboard_text",
           "epoch_to_time", "utc_text"]
