"""Column names and table schemas."""

# Measured cell populations, in the order used by sheets and reports.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Whole days since the first dose; day 0 is the baseline.
DAY = "time_from_treatment_start"

# Labels describe a sample, not a patient: a patient's treatment or response can change.
LABELS = ("condition", "treatment", "response", "sample_type")

# Required sample sheet columns, in their usual order.
SHEET_COLUMNS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    DAY,
    *POPULATIONS,
)
NUMERIC_COLUMNS = ("age", DAY, *POPULATIONS)
TEXT_COLUMNS = tuple(name for name in SHEET_COLUMNS if name not in NUMERIC_COLUMNS)

# Schemas of the normalized store, with parent tables first.
STORE_SCHEMAS = {
    "projects": "project_id bigint, project_code string",
    "patients": "patient_id bigint, project_id bigint, subject_code string, age bigint, sex string",
    "samples": (
        "sample_id string, patient_id bigint, condition string, treatment string, "
        f"response string, sample_type string, {DAY} bigint"
    ),
    "cell_counts": "cell_count_id bigint, sample_id string, population string, count bigint",
}
STORE_TABLES = tuple(STORE_SCHEMAS)

# Schemas of the source data delivered by labs, instruments and study managers.
DELIVERY_SCHEMAS = {
    "sample_sheet": (
        "line_no bigint, source_file string, sent_at timestamp, "
        + "".join(f"{name} string, " for name in SHEET_COLUMNS)
        + "remark string"
    ),
    "lab_uploads": "upload_id bigint, file_name string, uploaded_at timestamp, content string",
    "count_feed": (
        "reading_id bigint, sample_id string, population string, count bigint, "
        "measured_at timestamp, received_at timestamp"
    ),
    "withdrawals": (
        "request_id bigint, project_id bigint, patient_id bigint, sample_id string, "
        "requested_at timestamp"
    ),
}
