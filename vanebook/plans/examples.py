"""Fixed default dates for the ``queries`` modules, so that their results are reproducible.

The underlying jobs and the CLI default to the current date instead.
"""

from datetime import date, datetime

AS_OF = date(2024, 6, 15)
KNOWN_AT = datetime(2024, 6, 22, 12)
COMPARISON_DATE = date(2024, 5, 15)
QUARTER_ENDS = (
    date(2023, 3, 31),
    date(2023, 6, 30),
    date(2023, 9, 30),
    date(2023, 12, 31),
)

RUN_DATE = date(2024, 1, 16)
STATION_URL = "https://feed.example/station?station_id={station_id}"
DATED_STATION_URL = STATION_URL + "&date={date}"

HISTORY_FIRST_DAY = date(2024, 1, 1)
HISTORY_LAST_DAY = date(2024, 1, 15)
RELOAD_FIRST_DAY = date(2024, 1, 13)
RELOAD_LAST_DAY = date(2024, 1, 17)
EXTRACT_FIRST_DAY = date(2024, 1, 15)
EXTRACT_LAST_DAY = date(2024, 1, 28)
LAST_LOADED_AT = datetime(2024, 1, 15, 12)

REGISTRY_SCORED_FROM = date(2023, 7, 1)
RUNS_SCORED_FROM = date(2024, 1, 26)
DAYS_SCORED_FROM = date(2024, 1, 12)
