"""Table layouts used across the library.

Raw violations are read against an explicit schema so that a scan never
infers types by sampling the data (which would read a 100 TB input twice)
and so that every job sees the same column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw violation columns, snake case, in file order.
VIOLATIONS_SCHEMA = StructType(
    [
        StructField("camis", LongType()),
        StructField("dba", StringType()),
        StructField("boro", StringType()),
        StructField("building", StringType()),
        StructField("street", StringType()),
        StructField("zipcode", IntegerType()),
        StructField("phone", StringType()),
        StructField("cuisine_description", StringType()),
        StructField("inspection_date", StringType()),
        StructField("action", StringType()),
        StructField("violation_code", StringType()),
        StructField("violation_description", StringType()),
        StructField("critical_flag", StringType()),
        StructField("score", IntegerType()),
        StructField("grade", StringType()),
        StructField("grade_date", StringType()),
        StructField("record_date", TimestampType()),
        StructField("inspection_type", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("community_board", IntegerType()),
        StructField("council_district", IntegerType()),
        StructField("census_tract", IntegerType()),
        StructField("bin", LongType()),
        StructField("bbl", LongType()),
        StructField("nta", StringType()),
    ]
)

# The raw columns the grading work never uses; they are dropped right after the scan.
UNUSED_RAW_COLUMNS = [
    "camis",
    "cuisine_description",
    "violation_description",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "action",
    "grade_date",
    "record_date",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
    "nta",
]

# Raw name -> cleaned name for the seven columns the grading work keeps.
CLEAN_NAMES = {
    "dba": "DBA",
    "inspection_date": "INSPECTIONDATE",
    "inspection_type": "INSPECTIONTYPE",
    "violation_code": "VIOLATIONCODE",
    "critical_flag": "CRITICALFLAG",
    "score": "SCORE",
    "grade": "GRADE",
}
CLEAN_COLUMNS = list(CLEAN_NAMES.values())

# Keys of one inspection row: the flag is a key, so an inspection that cites
# both critical and non-critical violations yields two rows.
GROUP_KEYS = ["DBA", "INSPECTIONDATE", "INSPECTIONTYPE", "CRITICALFLAG", "SCORE", "GRADE"]

# Column order of the headerless Graded and Ungraded files.
SNAPSHOT_COLUMNS = ["INSPECTIONTYPE", "CODES", "CRITICALFLAG", "SCORE", "GRADE"]

# Grades that make an inspection row "graded"; compared exactly.
GRADED_LABELS = ["A", "B", "C"]

# Positional schemas of the snapshot files, as written and as read back.
SNAPSHOT_DDL = "INSPECTIONTYPE string, CODES string, CRITICALFLAG int, SCORE int, GRADE string"
UNGRADED_DDL = "INSPECTIONTYPE string, CODES string, CRITICALFLAG int, INSPECTIONSCORE int, GRADE string"
MODEL_INPUT_DDL = (
    "InspectionType string, Codes string, CriticalFlag float, InspectionScore float, Label string"
)

# The model's input record (field names of the model, floats for the two integers).
MODEL_INPUT_SCHEMA = StructType(
    [
        StructField("InspectionType", StringType()),
        StructField("Codes", StringType()),
        StructField("CriticalFlag", FloatType()),
        StructField("InspectionScore", FloatType()),
    ]
)

SNAPSHOT_LINES_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("table_name", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SCORED_ROWS_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("model_name", StringType()),
        StructField("label", StringType()),
        StructField("scores", ArrayType(FloatType())),
        StructField("predicted_label", StringType()),
    ]
)

SEARCH_LOG_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        StructField("experiment_id", LongType()),
        StructField("logged_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "violations": VIOLATIONS_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "scored_rows": SCORED_ROWS_SCHEMA,
    "search_log": SEARCH_LOG_SCHEMA,
}


_SIMPLE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "float": FloatType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def simple_schema(columns: str) -> StructType:
    """A flat schema from ``"name type, name type"`` with scalar types, built
    without a running session (unlike ``StructType.fromDDL``)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[type_name.lower()]))
    return StructType(fields)
