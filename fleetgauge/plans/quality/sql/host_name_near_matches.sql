-- DuckDB's levenshtein counts bytes, so the names are compared on both sides of each possible place.
WITH pairs AS (
    SELECT ours.short_name AS a, theirs.short_name AS b, greatest(length(a), length(b)) AS longest
    FROM host_source_reconcile ours
    JOIN host_source_reconcile theirs ON abs(length(ours.short_name) - length(theirs.short_name)) <= 1
    WHERE ours.finding = 'inventory_only' AND theirs.finding = 'warehouse_only' AND a <> '' AND b <> ''
), near AS (
    SELECT DISTINCT a AS inventory_name, b AS warehouse_name
    FROM (SELECT *, unnest(range(longest)) AS place FROM pairs)
    WHERE left(a, place) = left(b, place) AND right(a, longest - place - 1) = right(b, longest - place - 1)
)
SELECT *, count(*) OVER (PARTITION BY inventory_name) AS candidates FROM near
