"""DataFrame-to-DataFrame operators shared by the jobs: cleaning, joins, profiles, rankings, time series, table maintenance, publishing, word-game rules and log parsing."""
