"""Jobs over a warehouse folder: each reads the stored tables, runs operators and
returns a DataFrame; jobs with side effects write into a fresh run folder."""
