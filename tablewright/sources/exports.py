"""Tables of database exports that land as whole CSV files, one file per row.

Files with the same ``source_id`` and ``exported_at`` form one export of one database. A
file begins with a header line; NULL is an empty field without quotes and empty text is
``""``, values may hold line feeds, and inner quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORT_KEY = ["source_id", "exported_at"]

EXPORT_SCHEMAS = {
    "learners": "uuid bigint, name string, dob string, sex string, contact_info string, job_id string, "
    "num_course_taken string, current_career_path_id string, time_spent_hrs string",
    "career_paths": "career_path_id bigint, career_path_name string, hours_to_complete bigint",
    "job_roles": "job_id bigint, job_category string, avg_salary bigint",
}

# One record: plain characters and quoted values up to the next line feed outside quotes.
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'
# The mark that unquoted empty fields turn into; it cannot stand in a text file.
_FIELD_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\x00", "emptyValue": "", "mode": "FAILFAST"}


def exported_rows(files: DataFrame, table: str) -> DataFrame:
    """All rows of ``table`` in every export, under the export's key columns."""
    records = F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0))
    lines = files.where(F.col("table_name") == table).select(*EXPORT_KEY, F.posexplode(records).alias("_line", "_record"))
    fields = F.from_csv("_record", EXPORT_SCHEMAS[table], _FIELD_OPTIONS)
    return lines.where(F.col("_line") > 0).select(*EXPORT_KEY, fields.alias("_row")).select(*EXPORT_KEY, "_row.*")
