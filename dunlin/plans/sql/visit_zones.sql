WITH RECURSIVE busy AS (
    SELECT floor(lat * 50)::INT AS cell_y, floor(lon * 50)::INT AS cell_x, count(*) AS visits
    FROM {{visit_rows}}
    WHERE located
    GROUP BY ALL
    HAVING count(*) >= 3
), linked (origin, cell_y, cell_x) AS (
    SELECT [cell_y, cell_x], cell_y, cell_x FROM busy
    UNION
    SELECT origin, busy.cell_y, busy.cell_x
    FROM linked
    JOIN busy
        ON busy.cell_y BETWEEN linked.cell_y - 1 AND linked.cell_y + 1
        AND busy.cell_x BETWEEN linked.cell_x - 1 AND linked.cell_x + 1
), zones AS (
    SELECT cell_y, cell_x, min(origin) AS first_cell FROM linked GROUP BY cell_y, cell_x
)
SELECT
    cell_y, cell_x, visits,
    first_cell[1] AS zone_y,
    first_cell[2] AS zone_x,
    count(*) OVER (PARTITION BY first_cell) AS zone_cells,
    (sum(visits) OVER (PARTITION BY first_cell))::BIGINT AS zone_visits
FROM busy
JOIN zones USING (cell_y, cell_x)
