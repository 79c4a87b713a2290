-- The points for reaching or missing a level. Other cases earn none.
SELECT * FROM (
    VALUES ('minimum', false, -1), ('minimum', true, 0), ('expectation', true, 1), ('goal', true, 2)
) AS level_points (level, reached, points)
