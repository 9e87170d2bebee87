"""DuckDB reference queries for the web graph analytics."""

from gaugeline.plans.standard_sql import DEGREES, WEB

WEB_EDGE_LIST_LOAD = f"""
WITH {WEB}
SELECT src AS src_id, dst AS dst_id, count(*) AS line_count FROM links GROUP BY ALL
"""

WEB_IN_DEGREE_DISTRIBUTION = f"""
WITH {WEB}, {DEGREES}
SELECT in_degree, count(*) AS page_count FROM degrees GROUP BY in_degree
"""

WEB_TOP_DESTINATIONS = f"""
WITH {WEB}, {DEGREES}
SELECT top_rank, id AS page_id, in_degree FROM most_linked
"""

WEB_PAGE_DEGREES = f"""
WITH {WEB}, {DEGREES},
mutual AS (
    SELECT src, dst FROM edges WHERE src <> dst INTERSECT SELECT dst, src FROM edges
)
SELECT id AS page_id, in_degree, out_degree,
    (SELECT count(*) FROM mutual WHERE src = id) AS mutual_count
FROM degrees
"""

WEB_IN_DEGREE_POWER_LAW = f"""
WITH {WEB}, {DEGREES},
tails AS (
    SELECT min_degree, in_degree, count(*) OVER tail AS tail_pages,
        1 + tail_pages / sum(ln(in_degree / (min_degree - 0.5))) OVER tail AS alpha,
        cume_dist() OVER (PARTITION BY min_degree ORDER BY in_degree DESC) AS share_at_least
    FROM (SELECT in_degree, unnest([2, 5, 10, 20, 50]) AS min_degree FROM degrees)
    WHERE in_degree >= min_degree WINDOW tail AS (PARTITION BY min_degree)
)
SELECT min_degree, tail_pages, alpha,
    max(abs(share_at_least - pow((in_degree - 0.5) / (min_degree - 0.5), 1 - alpha)))
        AS fit_distance
FROM tails GROUP BY ALL
"""

_NEIGHBORS = f"""{WEB}, {DEGREES},
neighbors AS (
    SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
)"""

WEB_TRIANGLES = f"""
WITH {_NEIGHBORS},
rising AS (SELECT * FROM neighbors WHERE src < dst),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM rising AS a JOIN rising AS b ON a.dst = b.src
    SEMI JOIN rising AS c ON c.src = a.src AND c.dst = b.dst
),
counts AS (
    SELECT id AS page_id, (SELECT count(*) FROM neighbors WHERE src = id) AS neighbor_count,
        (SELECT count(*) FROM corners WHERE corner = id) AS triangle_count
    FROM vertices
)
SELECT *, if(neighbor_count < 2, 0, 2 * triangle_count / (neighbor_count * (neighbor_count - 1)))
    AS clustering
FROM counts
"""

WEB_WEAK_COMPONENTS = f"""
WITH RECURSIVE {_NEIGHBORS},
labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(changed.label)
    FROM labels AS changed JOIN neighbors ON src = changed.id
    JOIN recurring.labels AS known ON known.id = dst
    WHERE changed.label < known.label GROUP BY dst
)
SELECT id AS page_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

# Exact counts used to validate the approximate heavy hitters.
LINES_PER_DESTINATION = f"WITH {WEB} SELECT dst, count(*) FROM links GROUP BY dst"
