WITH staged AS (
    SELECT DISTINCT lead_id, editado, edit_id, if(borrado, '(deleted)', label(estado)) AS stage
    FROM lead_edits
),
starts AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY lead_id) AS total
    FROM staged
    WINDOW history AS (PARTITION BY lead_id ORDER BY editado, edit_id)
    QUALIFY stage IS DISTINCT FROM lag(stage) OVER history
)
SELECT lead_id, (row_number() OVER stays)::INTEGER AS seq, stage, editado AS valid_from,
       lead(editado) OVER stays AS valid_to,
       coalesce(lead(place) OVER stays, total + 1) - place AS edits
FROM starts
WINDOW stays AS (PARTITION BY lead_id ORDER BY place)
