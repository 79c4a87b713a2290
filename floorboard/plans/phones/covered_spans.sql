-- The stretches of time that an extension spent in each state, with overlapping spans joined.
WITH spans AS (SELECT DISTINCT * FROM state_rows WHERE ended_at > started_at),
starts AS (
    SELECT DISTINCT extension, agent_state, started_at FROM spans s
    WHERE NOT EXISTS (
        SELECT * FROM spans o WHERE o.extension = s.extension AND o.agent_state = s.agent_state
        AND o.started_at < s.started_at AND s.started_at <= o.ended_at
    )
),
ends AS (
    SELECT extension, agent_state, ended_at FROM spans s
    WHERE NOT EXISTS (
        SELECT * FROM spans o WHERE o.extension = s.extension AND o.agent_state = s.agent_state
        AND o.started_at <= s.ended_at AND s.ended_at < o.ended_at
    )
)
SELECT extension, agent_state, started_at, min(ended_at) AS ended_at
FROM starts JOIN ends USING (extension, agent_state)
WHERE ends.ended_at > started_at
GROUP BY ALL
