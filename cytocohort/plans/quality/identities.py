"""Entity resolution: map codes to IDs and detect conflicting or duplicate patients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.fields import text_or_placeholder, text_or_null
from cytocohort.functions.sql import exprs, named
from cytocohort.operators.components import connected_components
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.rows import first_per_key
from cytocohort.plans.loading.normalize import PATIENT_KEY
from cytocohort.plans.loading.sheet import deduplicate_samples
from cytocohort.runtime.scratch import materialize


def resolve_codes(
    sheet: DataFrame, projects: DataFrame, patients: DataFrame
) -> DataFrame:
    """Look up each sheet row's project and patient IDs; `status` identifies any failed lookup."""
    project_ids = projects.groupBy("project_code").agg(
        expr("min(project_id) AS project_id")
    )
    patient_key = ["project_id", "subject_code"]
    patient_ids = patients.groupBy(*patient_key).agg(
        expr("min(patient_id) AS patient_id")
    )
    df = sheet.selectExpr(
        "line_no",
        f"{text_or_null('project')} AS project_code",
        f"{text_or_placeholder('subject')} AS subject_code",
    )
    df = lookup_join(df, project_ids, ["project_code"], "left", spread_by="line_no")
    df = lookup_join(df, patient_ids, patient_key, "left", spread_by="line_no")
    return df.selectExpr(
        "line_no",
        "project_id",
        "patient_id",
        """CASE WHEN project_code IS NULL THEN 'no_project'
                WHEN project_id IS NULL THEN 'unknown_project'
                WHEN patient_id IS NULL THEN 'unknown_subject'
                ELSE 'resolved'
           END AS status""",
    )


def find_conflicting_patients(sheet: DataFrame) -> DataFrame:
    """Return patients with age or sex conflicts after deduplication, and the values a load keeps."""
    variants = materialize(
        deduplicate_samples(sheet, ("sample", *PATIENT_KEY, "age", "sex"))
        .groupBy(*PATIENT_KEY, "age", "sex")
        .agg(*exprs("min(line_no) AS line_no", "count(*) AS copies"))
    )
    first_variants = (
        first_per_key(variants, PATIENT_KEY, "line_no")
        .where("n_rows > 1")
        .selectExpr(*PATIENT_KEY, "age AS kept_age", "sex AS kept_sex")
    )
    return (
        lookup_join(variants, first_variants, PATIENT_KEY, spread_by="line_no")
        .groupBy(*first_variants.columns)
        .agg(
            *exprs(
                "sum(copies) AS n_rows",
                "sum(if(age <=> kept_age, 0, copies)) AS n_other_age",
                "sum(if(sex <=> kept_sex, 0, copies)) AS n_other_sex",
            )
        )
    )


def link_subjects(sheet: DataFrame) -> DataFrame:
    """Group (project, subject) identities into connected components linked by shared barcodes.

    Identities that share a barcode are linked to a single hub rather than pairwise, so the edge
    count is linear in the row count. Identities with no edges are excluded from the graph.
    """
    code_exprs = {name: text_or_null(name) for name in (*PATIENT_KEY, "sample")}
    identities = (
        sheet.selectExpr("line_no", *named(code_exprs))
        .dropna(subset=list(PATIENT_KEY))
        .selectExpr("*", "to_json(struct(project, subject)) AS node")
    )
    barcoded = identities.where("sample IS NOT NULL").select(
        "sample", "node", "line_no"
    )
    shared_barcodes = materialize(
        barcoded.groupBy("sample")
        .agg(*exprs("min(node) AS hub", "min(node) < max(node) AS is_shared"))
        .where("is_shared")
    )
    edges = lookup_join(barcoded, shared_barcodes, ["sample"], spread_by="line_no")
    components = connected_components(edges.selectExpr("node AS a", "hub AS b"))
    groups = components.groupBy("component").agg(
        expr("min(from_json(node, 'project string, subject string')) AS first"),
        expr("count(*) AS size"),
    )
    members = lookup_join(components, groups, ["component"], spread_by="node")
    return (
        identities.select(*PATIENT_KEY, "node")
        .distinct()
        .join(members, "node", "left")
        .selectExpr(
            *PATIENT_KEY,
            *(
                f"coalesce(first.{column}, {column}) AS group_{column}"
                for column in PATIENT_KEY
            ),
            "coalesce(size, 1) AS group_size",
        )
    )
