"""Column names and declared schemas of the inputs and of the model tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Clean names of the ticket columns, in the order the merged table lists them.
CANONICAL_COLUMNS = (
    "number", "name", "gender", "dateOfBirth", "accountType", "branch", "location", "region",
    "logDate", "complaintSource", "natureOfComplaint", "subject", "detailsOfComplaint", "comment",
    "updates", "status", "turnaroundTime", "resolutionDate", "reasonForReversalRequest", "assign",
    "nameOfCcRep",
)
# The merged table also keeps this optional column.
EXTRA_COLUMNS = ("remarks",)
CLEAN_COLUMNS = CANONICAL_COLUMNS + EXTRA_COLUMNS

PROVENANCE = ("_file", "_sheet", "_sheet_pos", "_row")
# Order in which the earliest copy of a row is chosen; _sheet only breaks exact ties.
PROVENANCE_ORDER = ("_file", "_sheet_pos", "_row", "_sheet")
ROW_KEY = ("_file", "_sheet", "_row")

DATE_COLUMNS = ("logDate", "resolutionDate", "dateOfBirth")
# Text columns that are title-cased; number, branch, dates and turnaround are not.
TITLE_CASE_COLUMNS = (
    "name", "gender", "accountType", "location", "region", "complaintSource", "natureOfComplaint",
    "subject", "detailsOfComplaint", "comment", "updates", "status", "reasonForReversalRequest",
    "assign", "nameOfCcRep", "remarks",
)
TURNAROUND_COLUMNS = ("logDate", "resolutionDate", "turnaroundTime")

CUSTOMER_SPLIT_COLUMNS = ("name", "number", "gender", "dateOfBirth", "accountType", "branch")
CUSTOMER_COLUMNS = (
    "customerId", "profileId", "name", "number", "number2", "gender", "dateOfBirth",
    "accountType", "branch",
)
COMPLAINT_COLUMNS = (
    "customerId", "profileId", "number", "number2", "location", "region", "complaintSource",
    "natureOfComplaint", "subject", "detailsOfComplaint", "comment", "updates", "status",
    "logDate", "turnaroundTime", "resolutionDate", "reasonForReversalRequest", "assign",
    "nameOfCcRep",
)
REQUIRED_COLUMNS = (
    ("customers", "customerId"), ("customers", "name"), ("customers", "number"),
    ("complaints", "customerId"), ("complaints", "number"), ("complaints", "logDate"),
)

TICKET_ROWS_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_sheet", T.StringType()),
    T.StructField("_sheet_pos", T.IntegerType()),
    T.StructField("_row", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("header", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

WORKBOOK_SHEETS_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("_sheet", T.StringType()),
    T.StructField("_sheet_pos", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

CLIENT_MASTER_SCHEMA = T.StructType([
    T.StructField("profileId", T.StringType()),
    T.StructField("phoneNumber", T.StringType()),
    T.StructField("phoneNumber2", T.StringType()),
])

REGION_NAMES_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
])


def _clean_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name == "turnaroundTime":
        return T.LongType()
    return T.StringType()


STAGING_SCHEMA = T.StructType(
    [TICKET_ROWS_SCHEMA[c] for c in PROVENANCE]
    + [T.StructField(c, _clean_type(c)) for c in CLEAN_COLUMNS]
)
