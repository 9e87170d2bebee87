"""DuckDB reference SQL for the citation graph queries."""

from gaugeline.plans.standard_sql import DEGREES

_GRAPH = f"""
complete AS (SELECT * FROM patent_citations WHERE citing_id IS NOT NULL AND cited_id IS NOT NULL),
edges AS (SELECT DISTINCT citing_id AS src, cited_id AS dst FROM complete),
{DEGREES}"""

CITATION_FILE_AUDIT = f"""
WITH {_GRAPH},
judged AS (
    SELECT citing_id, cited_id,
        CASE WHEN citing_id IS NULL OR cited_id IS NULL THEN 'incomplete'
            WHEN citing_id = cited_id THEN 'self' WHEN src IS NOT NULL THEN 'mutual'
            WHEN citing_id < cited_id THEN 'forward' ELSE 'backward' END AS kind
    FROM patent_citations LEFT JOIN edges ON src = cited_id AND dst = citing_id
)
SELECT kind, count(*) AS row_count,
    count(DISTINCT (citing_id, cited_id)) FILTER (kind <> 'incomplete') AS pair_count
FROM judged GROUP BY kind
"""

CITATION_GRAPH_IMPORT = f"""
WITH {_GRAPH}
SELECT id AS patent_id, out_degree AS cites_count, in_degree AS cited_by_count FROM degrees
"""

CITATION_FIRST_EDGES = f"""
WITH {_GRAPH}
SELECT citing_id, cited_id, min(row_id) AS first_row_id, count(*) AS row_count
FROM (SELECT * FROM complete ORDER BY row_id LIMIT 5000) GROUP BY ALL
"""

CITATION_NEIGHBORS = f"""
WITH {_GRAPH}
SELECT lookup_id, patent_id, 'cites' AS relation, dst AS neighbor_id
FROM patent_lookups JOIN edges ON src = patent_id WHERE direction IN ('out', 'both')
UNION ALL
SELECT lookup_id, patent_id, 'cited_by', src
FROM patent_lookups JOIN edges ON dst = patent_id WHERE direction IN ('in', 'both')
"""

CITATION_IN_DEGREE_CENTRALITY = f"""
WITH {_GRAPH}
SELECT top_rank, id AS patent_id, in_degree,
    in_degree / (SELECT nullif(count(*) - 1, 0) FROM vertices) AS centrality
FROM most_linked
"""

CITATION_INFLUENCE_REACH = f"""
WITH RECURSIVE {_GRAPH},
reached(patent_id, id, hops) USING KEY (patent_id, id) AS (
    SELECT DISTINCT patent_id, patent_id, 0 FROM patent_lookups WHERE patent_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT frontier.patent_id, src, frontier.hops + 1
    FROM reached AS frontier JOIN edges ON dst = frontier.id
    ANTI JOIN recurring.reached AS known ON known.patent_id = frontier.patent_id AND known.id = src
)
SELECT patent_id, hops, count(*) AS patent_count FROM reached WHERE hops > 0 GROUP BY ALL
"""

CITATION_CHAIN_DEPTH = f"""
WITH RECURSIVE {_GRAPH},
chains(id, edge_count) AS (
    SELECT id, 0 FROM vertices
    UNION
    SELECT src, edge_count + 1 FROM chains JOIN edges ON dst = id AND dst < src
)
SELECT id AS patent_id, max(edge_count) AS chain_depth FROM chains GROUP BY id
"""

CITATION_COCITED_PATENTS = f"""
WITH {_GRAPH},
cited AS (SELECT * FROM edges WHERE src <> dst)
SELECT a.dst AS patent_id, b.dst AS related_id, count(*) AS shared_citers,
    (row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst))::INT AS related_rank
FROM cited AS a JOIN cited AS b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY related_rank <= 5
"""
