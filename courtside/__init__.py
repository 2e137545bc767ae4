"""courtside: a Spark engine for basketball box scores.

It loads landed box scores into a validated player game-log table (in full, incrementally or
as a run-to-completion stream) and answers the dashboard's questions for every player at once:
name search, game logs with opponents, and season, home/away, recent-form and per-opponent
averages.
"""

__version__ = "0.1.0"
