WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, user_session FROM fact_eventos
    WHERE user_id IS NOT NULL AND user_session <> ''
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM holders a JOIN holders b USING (user_session)
),
reached AS (
    SELECT DISTINCT user_id, user_id AS member FROM fact_eventos WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
