"""Structured Streaming jobs over the station feed and the two daily feeds.

Every job checkpoints its progress, so a restart neither loses nor repeats
rows, and runs with an ``availableNow`` trigger when asked to catch up and
stop, or keeps running on a processing-time trigger.  The station-day table is
the table of all valid reports, of which reading picks one per station and day.
A batch that is run again appends its reports a second time, which cannot
change the pick, so restarts and batch boundaries never change a result.
"""
