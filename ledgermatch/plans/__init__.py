"""End-to-end jobs. Each job function takes a Spark session and the folder of
landed tables (one ``<table>.parquet`` dataset per table) and returns a
DataFrame; jobs that persist results also write them under the session's
shared folder."""
