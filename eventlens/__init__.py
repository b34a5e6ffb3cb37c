"""eventlens: Spark-native analytics over the event activity of a code-hosting platform.

Raw archive lines and live feed messages are read with one explicit schema,
normalised into typed event tables and answered as plain DataFrame plans:
daily activity totals, trending repositories, languages and topics, bots
versus humans, star histories of watched repositories, contributors, and the
closing times of pull requests and issues.  The same DataFrame functions run
on batch and Structured Streaming inputs; streaming jobs keep their result
tables exactly once across replays and restarts.
"""

__version__ = "0.1.0"
