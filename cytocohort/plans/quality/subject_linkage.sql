WITH RECURSIVE named AS (
    SELECT DISTINCT struct_pack(project, subject) AS person, sample AS barcode
    FROM ($sheet_fields)
    WHERE project IS NOT NULL AND subject IS NOT NULL
), links AS (
    SELECT DISTINCT a.person AS here, b.person AS there
    FROM named a JOIN named b ON a.barcode = b.barcode
), reachable AS (
    SELECT person, person AS other FROM named
    UNION
    SELECT person, there FROM reachable JOIN links ON other = here
)
SELECT person.project AS project, person.subject AS subject, (min(other)).project AS group_project,
       (min(other)).subject AS group_subject, count(*) AS group_size
FROM reachable
GROUP BY person
