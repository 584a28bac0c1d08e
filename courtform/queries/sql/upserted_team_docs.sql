-- The team documents after merging in the snapshots.
WITH fresh AS (
    SELECT replace(team, '/', '\') AS team_doc_id, * EXCLUDE team
    FROM team_snapshot
    QUALIFY team = max(team) OVER (PARTITION BY team_doc_id)
)
SELECT *,
    if(team_doc_id IN (SELECT team_doc_id FROM team_docs), 'replaced', 'inserted') AS change_kind
FROM fresh
UNION ALL BY NAME
SELECT *, 'kept' AS change_kind FROM team_docs ANTI JOIN fresh USING (team_doc_id)
