"""The station feed: logged responses, the daily sync, and feed monitoring reports.

Each run calls three endpoints. The roster lists the expected stations, the bulk feed delivers their
records, and the single-station endpoint is the fallback for each station missing from the bulk feed.
"""
