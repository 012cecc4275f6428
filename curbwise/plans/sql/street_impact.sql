, ends AS (
    SELECT node_id, 111000 * cos(radians(13)) * lon AS x, 111000 * lat AS y FROM road_nodes
), streets AS (
    SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b, min(road_name) AS road_name
    FROM road_edges WHERE src <> dst GROUP BY ALL
), segments AS (
    SELECT s.*, a.x AS ax, a.y AS ay, b.x - a.x AS dx, b.y - a.y AS dy
    FROM streets s JOIN ends a ON s.node_a = a.node_id JOIN ends b ON s.node_b = b.node_id
), points AS (
    SELECT row_id, cis_h, 111000 * cos(radians(13)) * longitude AS x, 111000 * latitude AS y FROM scored
), near AS (
    SELECT p.*, s.*, CASE WHEN dx = 0 AND dy = 0 THEN 0
        ELSE least(1, greatest(0, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))) END AS t
    FROM points p JOIN segments s
        ON x BETWEEN least(ax, ax + dx) - 151 AND greatest(ax, ax + dx) + 151
        AND y BETWEEN least(ay, ay + dy) - 151 AND greatest(ay, ay + dy) + 151
), measured AS (
    SELECT *, round(sqrt((x - ax - t * dx) ^ 2 + (y - ay - t * dy) ^ 2), 2) AS d FROM near
), nearest AS (
    SELECT * FROM measured WHERE d <= 150
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY d, node_a, node_b) = 1
)
SELECT node_a, node_b, any_value(road_name) AS road_name, count(*) AS total_violations,
    CAST(sum(cis_h) AS DOUBLE) / 100.0 AS total_CIS,
    row_number() OVER (ORDER BY sum(cis_h) DESC, node_a, node_b) AS impact_rank
FROM nearest GROUP BY node_a, node_b
