"""Jobs: operators bound to a folder of Parquet tables.

Every job takes the session and the folder holding the tables
(``usage_history.parquet``, ``landing_files.parquet``,
``report_requests.parquet``) and returns a DataFrame. Jobs that write
results put them under the session's shared checkpoint folder unless told
otherwise, and return the table read back from what they wrote.
"""
