-- For each node of undirected_links(node, neighbour) the least node connected to it.
WITH RECURSIVE labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM undirected_links
    UNION ALL
    SELECT neighbour, min(changed.label)
    FROM labels AS changed
    JOIN undirected_links USING (node)
    JOIN recurring.labels AS current ON current.node = neighbour
    WHERE changed.label < current.label
    GROUP BY neighbour
)
FROM labels
